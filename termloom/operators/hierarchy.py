"""Traverse mapping, replacement and hierarchy edges to any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions import ndc
from termloom.functions.catalog import IS_A, MAPS_TO, REPLACED_BY
from termloom.operators import graph
from termloom.operators.drugs import get_package_concepts
from termloom.operators.joins import (
    many_to_many_join,
    skew_join,
    repartition_without_coalescing,
)
from termloom.operators.links import code_links, get_standard_concepts
from termloom.operators.relationships import purge_dangling, get_valid_edges
from termloom.settings import SyncSettings
from termloom.sources.schemas import CODE, LINK, MAPPING
from termloom.sources.scratch import materialize

# Maximum targets per record or person whose ancestors are collected into one row. Does not affect results.
TARGETS_PER_ROW = 4096


def resolve_chains(
    mappings: DataFrame, concept: DataFrame, edges: DataFrame
) -> DataFrame:
    """Follow ``Maps to`` edges from each distinct link's target to the first standard concept on every path."""
    links = mappings.filter(
        "source_code IS NOT NULL AND target_concept_id IS NOT NULL"
    ).selectExpr(*LINK)
    standard_ids = get_standard_concepts(concept, "src")
    nonstandard_edges = skew_join(
        get_valid_edges(edges, MAPS_TO), standard_ids, "src", "left_anti"
    )
    paths = _find_paths_to_goals(
        nonstandard_edges, standard_ids, links.select("target_concept_id")
    )
    lookup = paths.toDF("target_concept_id", "standard_concept_id", "hops")
    return many_to_many_join(
        links.distinct(), lookup, "target_concept_id", "left", probe=links
    ).selectExpr(*LINK, "standard_concept_id", "hops")


def repair_retired_targets(
    mappings: DataFrame, concept: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``status`` and ``new_target_concept_id``, remapping retired targets with exactly one current replacement."""
    retired_ids = concept.filter("invalid_reason IS NOT NULL").selectExpr(
        "concept_id AS src"
    )
    current_ids = concept.filter("invalid_reason IS NULL").select("concept_id")
    replacement_edges = skew_join(
        get_valid_edges(edges, REPLACED_BY), retired_ids, "src", "left_semi"
    )
    replacements = (
        graph.shortest_paths(
            _flag_goals(replacement_edges, current_ids),
            mappings.select("target_concept_id"),
        )
        .groupBy(F.expr("src AS target_concept_id"))
        .agg(F.expr("count(*) AS replacements"), F.expr("min(dst) AS replacement"))
    )
    targets = concept.selectExpr(
        "concept_id AS target_concept_id", "invalid_reason IS NULL AS is_current"
    ).join(replacements, "target_concept_id", "left")
    status_sql = """
        CASE WHEN is_current IS NULL THEN 'unknown_target'
             WHEN is_current THEN 'current'
             WHEN replacements = 1 THEN 'replaced'
             WHEN replacements > 1 THEN 'ambiguous'
             ELSE 'no_replacement' END AS status"""
    return skew_join(mappings, targets, "target_concept_id", "left").selectExpr(
        *MAPPING,
        status_sql,
        "if(replacements = 1, replacement, target_concept_id) AS new_target_concept_id",
    )


def find_mapping_components(edges: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return each id connected to another by ``Maps to``, with its component's lowest id, size and local id count.

    Edges to or from concept 0 are excluded because it only means "no matching concept".
    """
    members = graph.connected_components(
        get_valid_edges(edges, MAPS_TO).filter("src != 0 AND dst != 0")
    )
    components = members.groupBy("label").agg(
        F.expr("min(node) AS component_id"),
        F.expr("count(*) AS component_size"),
        F.expr(f"count_if(node >= {settings.id_floor:d}) AS local_count"),
    )
    return (
        skew_join(members, components, "label")
        .drop("label")
        .withColumnRenamed("node", "concept_id")
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each id on a mapping, replacement or hierarchy cycle, with its component's lowest id and size."""
    valid_edges = edges.filter(
        F.col("relationship_id").isin(MAPS_TO, REPLACED_BY, IS_A)
    ).filter("invalid_reason IS NULL")
    members = graph.strongly_connected_components(
        valid_edges.selectExpr(
            "relationship_id AS graph", "concept_id_1 AS src", "concept_id_2 AS dst"
        )
    )
    components = members.groupBy("graph", "label").agg(
        F.expr("min(node) AS cycle_id"), F.expr("count(*) AS cycle_size")
    )
    return skew_join(
        members, components.filter("cycle_size > 1"), ["graph", "label"]
    ).selectExpr(
        "graph AS relationship_id", "node AS concept_id", "cycle_id", "cycle_size"
    )


def get_ancestors(
    concept: DataFrame, edges: DataFrame, of: DataFrame | None = None
) -> DataFrame:
    """Pair each concept with itself and all its ancestors, with the minimum number of ``Is a`` edges between them.

    ``of`` is a single-column DataFrame of descendant ids. If given, rows for other descendants may be omitted.
    """
    parent_edges = get_valid_edges(
        purge_dangling(edges.filter(f"relationship_id = '{IS_A}'"), concept), IS_A
    )
    paths = graph.shortest_paths(parent_edges.selectExpr("*", "true AS is_goal"), of)
    return paths.selectExpr(
        "dst AS ancestor_concept_id",
        "src AS descendant_concept_id",
        "hops AS min_levels",
    ).union(concept.selectExpr("concept_id", "concept_id", "0"))


def descendant_counts(
    records: DataFrame, mappings: DataFrame, concept: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count each concept's own distinct records, and its distinct records and persons including descendants.

    Counts are rolled up the hierarchy instead of individual ids. An id mapped to several concepts is
    therefore overcounted at their common ancestors, and the overcount is subtracted afterwards.
    """
    mapped = many_to_many_join(
        records.selectExpr(*CODE, "record_id", "person_id"), code_links(mappings), CODE
    )
    # Ids with the same set of targets contribute identically, so the lowest id represents the whole group.
    id_groups = materialize(
        mapped.selectExpr(
            "target_concept_id",
            "stack(2, true, record_id, false, person_id) AS (is_record, id)",
        )
        .filter("id IS NOT NULL")
        .groupBy("id", "is_record")
        .agg(F.expr("sort_array(collect_set(target_concept_id)) AS targets"))
        .groupBy("targets", "is_record")
        .agg(F.expr("min(id) AS id"), F.expr("count(*) AS ids"))
    )
    id_targets = id_groups.selectExpr(
        "* EXCEPT (targets)",
        "size(targets) AS span",
        "explode(targets) AS target_concept_id",
    )
    direct_counts = materialize(
        id_targets.groupBy("target_concept_id").agg(*_record_and_person_aggs())
    )
    lineages = materialize(
        get_ancestors(concept, edges, of=direct_counts.select("target_concept_id"))
        .selectExpr("descendant_concept_id AS target_concept_id", "ancestor_concept_id")
        .join(direct_counts, "target_concept_id")
        .groupBy(*direct_counts.columns)
        .agg(F.expr("sort_array(collect_list(ancestor_concept_id)) AS lineage"))
    )
    ancestor_counts = lineages.selectExpr(
        "*", "explode(lineage) AS concept_id"
    ).selectExpr(
        "concept_id",
        "if(concept_id = target_concept_id, records, 0) AS own",
        "records",
        "persons",
    )
    overcounts = _compute_overcounts(
        id_targets.filter("span > 1"), lineages.select("target_concept_id", "lineage")
    )
    return (
        ancestor_counts.union(
            overcounts.selectExpr("concept_id", "0", "-records", "-persons")
        )
        .groupBy("concept_id")
        .agg(
            F.expr("sum(own) AS own_record_count"),
            F.expr("sum(records) AS total_record_count"),
            F.expr("sum(persons) AS total_person_count"),
        )
    )


def _compute_overcounts(id_targets: DataFrame, lineages: DataFrame) -> DataFrame:
    """Compute each concept's overcount of ``records`` and ``persons`` caused by ids with multiple targets.

    Each id's ancestors are compared in one row. Above ``TARGETS_PER_ROW`` targets, they are exploded
    and grouped by concept instead.
    """
    group_key = "id", "is_record", "ids"
    low_fanout, high_fanout = (
        skew_join(
            id_targets.filter(f"span {operator} {TARGETS_PER_ROW}"),
            lineages,
            "target_concept_id",
        )
        for operator in ("<=", ">")
    )
    duplicates_sql = (
        "filter(reached, (above, place) -> above = get(reached, place + 1))"
    )
    low_fanout_overcounts = (
        repartition_without_coalescing(low_fanout, "id")
        .groupBy(*group_key)
        .agg(F.expr("sort_array(flatten(collect_list(lineage))) AS reached"))
        .selectExpr(f"explode({duplicates_sql}) AS concept_id", "is_record", "ids")
    )
    high_fanout_overcounts = (
        high_fanout.selectExpr(*group_key, "explode(lineage) AS concept_id")
        .groupBy(*group_key, "concept_id")
        .count()
        .filter("count > 1")
        .selectExpr("concept_id", "is_record", "ids * (count - 1)")
    )
    return (
        low_fanout_overcounts.union(high_fanout_overcounts)
        .groupBy("concept_id")
        .agg(*_record_and_person_aggs())
    )


def _record_and_person_aggs() -> list[Column]:
    return [
        F.expr("sum(if(is_record, ids, 0)) AS records"),
        F.expr("sum(if(is_record, 0, ids)) AS persons"),
    ]


def ingredient_rollup(
    drug_records: DataFrame, concept: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count distinct order lines and persons by ingredient and month, resolving ingredients per code, not per record."""
    order_lines = drug_records.withColumn("ndc11", ndc.to_ndc11("ndc")).selectExpr(
        "ndc11",
        "order_id",
        "line_number",
        "person_id",
        "trunc(dispensed_at::date, 'MONTH') AS month_start",
    )
    return (
        many_to_many_join(
            order_lines, _get_package_ingredients(concept, edges), "ndc11"
        )
        .groupBy("ingredient_concept_id", "month_start")
        .agg(
            F.expr("count(DISTINCT order_id, line_number) AS line_count"),
            F.expr("count(DISTINCT person_id) AS person_count"),
        )
    )


def build_ingredient_eras(
    drug_records: DataFrame, concept: DataFrame, edges: DataFrame, max_gap_days: int
) -> DataFrame:
    """Sessionize dispensings into eras per person and ingredient, with start date, end date and line count.

    Order lines are deduplicated to their latest version, then returns and lines without a person or date
    are dropped. Lines are pre-aggregated by day, so each era window has at most one row per calendar day.
    """
    latest_first = "ORDER BY loaded_at DESC, ndc DESC, person_id DESC, dispensed_at DESC, quantity DESC"
    normalized = drug_records.withColumn("ndc11", ndc.to_ndc11("ndc"))
    order_lines = normalized.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY order_id, line_number {latest_first}) AS age",
    ).filter(
        "age = 1 AND person_id IS NOT NULL AND dispensed_at IS NOT NULL AND (quantity < 0) IS NOT TRUE"
    )
    exposure_key = ["person_id", "ingredient_concept_id"]
    window_spec = f"PARTITION BY {', '.join(exposure_key)} ORDER BY day"
    return (
        many_to_many_join(
            order_lines,
            _get_package_ingredients(concept, edges),
            "ndc11",
            probe=normalized,
        )
        .groupBy(*exposure_key, F.expr("dispensed_at::date AS day"))
        .count()
        .selectExpr(
            "*",
            f"datediff(day, lag(day) OVER ({window_spec})) > {max_gap_days:d} AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS era")
        .groupBy(*exposure_key, "era")
        .agg(
            F.expr("min(day) AS era_start"),
            F.expr("max(day) AS era_end"),
            F.expr("sum(count) AS line_count"),
        )
        .drop("era")
    )


def _get_package_ingredients(concept: DataFrame, edges: DataFrame) -> DataFrame:
    """Return distinct (package code, ingredient) pairs from the ancestors of the drugs each package maps to."""
    products = skew_join(
        get_valid_edges(edges, MAPS_TO, "concept_id", "src"),
        get_package_concepts(concept, "concept_id"),
        "concept_id",
    ).selectExpr("ndc11", "src")
    ingredients = concept.filter("concept_class_id = 'Ingredient'").select("concept_id")
    paths = _find_paths_to_goals(
        get_valid_edges(edges, IS_A), ingredients, products.select("src")
    )
    package_ingredients = many_to_many_join(products, paths, "src").selectExpr(
        "ndc11", "dst AS ingredient_concept_id"
    )
    return materialize(package_ingredients.distinct())


def _flag_goals(edges: DataFrame, goal_nodes: DataFrame) -> DataFrame:
    flags = goal_nodes.toDF("dst").selectExpr("dst", "true AS is_goal")
    return skew_join(edges, flags, "dst", "left").fillna(False, ["is_goal"])


def _find_paths_to_goals(
    edges: DataFrame, goal_nodes: DataFrame, start_nodes: DataFrame
) -> DataFrame:
    """Return ``src``, ``dst`` and ``hops`` for shortest paths to ``goal_nodes``, including zero-hop self-paths."""
    self_paths = goal_nodes.toDF("goal").selectExpr("goal", "goal", "0")
    return graph.shortest_paths(_flag_goals(edges, goal_nodes), start_nodes).union(
        self_paths
    )
