"""Read-only data quality checks for the stored catalog and mapping table."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import MAPS_TO, is_managed_vocabulary
from termloom.operators.catalog import Catalog
from termloom.operators.concepts import flag_stale
from termloom.operators.joins import skew_join
from termloom.operators.links import get_concept_codes
from termloom.operators.relationships import join_both_ends, get_valid_edges
from termloom.settings import SyncSettings
from termloom.sources.schemas import CODE, EDGE_KEY, LINK, MAPPING


def audit_mappings(
    mappings: DataFrame, concept: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return one row per distinct mapping and applicable ``finding``, with the mapping's occurrence count."""
    mapping_counts = mappings.groupBy(*MAPPING).agg(F.expr("count(*) AS row_count"))
    ambiguous_codes = (
        mapping_counts.groupBy(*CODE)
        .agg(
            F.expr(
                "min(target_concept_id) < max(target_concept_id) AS several_targets"
            ),
            F.expr(
                "min(source_code_description) < max(source_code_description) AS several_descriptions"
            ),
        )
        .filter("several_targets OR several_descriptions")
    )
    targets = concept.withColumn(
        "owned_target", is_managed_vocabulary("vocabulary_id", settings)
    ).selectExpr(
        "concept_id AS target_concept_id",
        "standard_concept <=> 'S' AS is_standard",
        "owned_target",
    )
    conditions = {
        "null_code": "source_code IS NULL",
        "null_description": "source_code_description IS NULL",
        "repeated_row": "row_count > 1",
        "several_targets": "several_targets",
        "several_descriptions": "several_descriptions",
        "outside_prefix": "NOT has_prefix",
        "missing_target": "is_standard IS NULL",
        "non_standard_target": "NOT is_standard",
        "owned_target": "owned_target",
    }
    finding_exprs = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in conditions.items()
    )
    with_code_flags = skew_join(
        mapping_counts, ambiguous_codes, CODE, "left", probe=mappings
    )
    return (
        skew_join(with_code_flags, targets, "target_concept_id", "left", probe=mappings)
        .withColumn(
            "has_prefix", is_managed_vocabulary("source_vocabulary_id", settings)
        )
        .selectExpr(
            *MAPPING, f"explode(array({finding_exprs})) AS finding", "row_count"
        )
        .filter("finding IS NOT NULL")
    )


def audit_vocabulary_ownership(
    vocabulary: DataFrame,
    concept: DataFrame,
    mappings: DataFrame,
    settings: SyncSettings,
) -> DataFrame:
    """Report marker and prefix matches, and how many concepts a sync would delete, per vocabulary id in any table."""
    has_marker = F.col("vocabulary_reference").eqNullSafe(settings.marker)
    vocabulary_refs = (
        vocabulary.select(
            "vocabulary_id", F.expr("'vocabulary' AS origin"), has_marker.alias("flag")
        )
        .union(
            flag_stale(concept, mappings, settings).selectExpr(
                "vocabulary_id", "'concept'", "is_stale"
            )
        )
        .union(mappings.selectExpr("source_vocabulary_id", "'mapping'", "false"))
    )
    return vocabulary_refs.groupBy("vocabulary_id").agg(
        F.expr("bool_or(origin = 'vocabulary') AS is_registered"),
        F.expr("bool_or(origin = 'vocabulary' AND flag) AS has_marker"),
        is_managed_vocabulary(
            "vocabulary_id", replace(settings, literal_prefix=False)
        ).alias("fits_pattern"),
        is_managed_vocabulary(
            "vocabulary_id", replace(settings, literal_prefix=True)
        ).alias("fits_literal"),
        F.expr("count_if(origin = 'concept') AS concept_count"),
        F.expr("count_if(origin = 'mapping') AS mapping_count"),
        F.expr("count_if(origin = 'concept' AND flag) AS stale_count"),
    )


def audit_integrity(catalog: Catalog, mappings: DataFrame) -> DataFrame:
    """Return one row per key or referential integrity check, with checked and failed row counts.

    Each table is pre-aggregated on the columns its checks need, so duplicates are joined only once.
    """
    vocabulary_counts = catalog.vocabulary.groupBy("vocabulary_id").count()
    vocabulary_lookup = vocabulary_counts.selectExpr(
        "vocabulary_id", "true AS is_registered"
    )
    concept_lookup = catalog.concept.selectExpr(
        "concept_id", "standard_concept <=> 'S' AS is_standard"
    )
    reports = [
        _summarise_checks(
            vocabulary_counts, vocabulary_repeated_id="if(count > 1, count, 0)"
        ),
        _check_concepts(catalog.concept, vocabulary_lookup),
        _check_edges(catalog.edges, concept_lookup),
        _check_mappings(mappings, vocabulary_lookup, concept_lookup),
    ]
    return reduce(DataFrame.union, reports)


def _summarise_checks(group_counts: DataFrame, **failure_exprs: str) -> DataFrame:
    """Build one report row per check from each group's ``count`` and a SQL expression for its failed row count."""
    sum_exprs = (
        f"coalesce(sum({expr}), 0) AS {check}"
        for check, expr in {"rows_checked": "count", **failure_exprs}.items()
    )
    stack_args = ", ".join(
        f"'{check}', rows_checked, {check}" for check in failure_exprs
    )
    return group_counts.selectExpr(*sum_exprs).selectExpr(
        f"stack({len(failure_exprs)}, {stack_args}) AS (check_name, rows_checked, rows_failed)"
    )


def _check_concepts(concept: DataFrame, vocabulary_lookup: DataFrame) -> DataFrame:
    has_null_field = "concept_name IS NULL OR domain_id IS NULL OR concept_class_id IS NULL OR concept_code IS NULL"
    vocabulary_stats = (
        concept.groupBy("vocabulary_id", "concept_code")
        .agg(
            F.expr("count(*) AS concepts"),
            F.expr(f"count_if({has_null_field}) AS incomplete"),
        )
        .groupBy("vocabulary_id")
        .agg(
            F.expr("sum(concepts) AS count"),
            F.expr("sum(incomplete) AS incomplete"),
            F.expr(
                "sum(concepts) FILTER (WHERE concepts > 1 AND concept_code IS NOT NULL) AS repeated"
            ),
        )
        .join(vocabulary_lookup, "vocabulary_id", "left")
    )
    return _summarise_checks(
        vocabulary_stats,
        concept_unknown_vocabulary="if(is_registered, 0, count)",
        concept_missing_field="incomplete",
        concept_repeated_code="repeated",
    )


def _check_edges(edges: DataFrame, concept_lookup: DataFrame) -> DataFrame:
    edge_counts = edges.groupBy(*EDGE_KEY).agg(
        F.expr("count(*) AS count"), F.expr("count_if(invalid_reason IS NULL) AS valid")
    )
    return _summarise_checks(
        join_both_ends(edge_counts, concept_lookup, "left", probe=edges),
        edge_dangling="if(is_standard_1 IS NULL OR is_standard_2 IS NULL, count, 0)",
        edge_repeated="if(count > 1, count, 0)",
        edge_non_standard_target=f"if(relationship_id = '{MAPS_TO}' AND NOT is_standard_2, valid, 0)",
    )


def _check_mappings(
    mappings: DataFrame, vocabulary_lookup: DataFrame, concept_lookup: DataFrame
) -> DataFrame:
    foreign_keys = mappings.selectExpr(
        "source_vocabulary_id AS vocabulary_id", "target_concept_id AS concept_id"
    )
    vocabulary_stats = (
        foreign_keys.groupBy("vocabulary_id", "concept_id")
        .count()
        .join(concept_lookup, "concept_id", "left")
        .groupBy("vocabulary_id")
        .agg(
            F.expr("sum(count) AS count"),
            F.expr("sum(count) FILTER (WHERE is_standard IS NULL) AS unresolved"),
        )
        .join(vocabulary_lookup, "vocabulary_id", "left")
    )
    return _summarise_checks(
        vocabulary_stats,
        mapping_unknown_vocabulary="if(is_registered, 0, count)",
        mapping_unknown_target="unresolved",
    )


def find_edge_drift(
    mappings: DataFrame, concept: DataFrame, edges: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Find links whose row counts differ between the mapping table and the local concepts' ``Maps to`` edges."""
    local_codes = get_concept_codes(concept).filter(
        f"concept_id >= {settings.id_floor:d}"
    )
    stored_links = skew_join(
        get_valid_edges(edges, MAPS_TO, "concept_id", "target_concept_id"),
        local_codes,
        "concept_id",
    )
    drift_expr = """
        CASE WHEN edge_count = 0 THEN 'missing_edge'
             WHEN mapping_count = 0 THEN 'extra_edge'
             ELSE 'count_differs' END AS drift"""
    return (
        mappings.selectExpr(*LINK, "false AS is_edge")
        .union(stored_links.selectExpr(*LINK, "true"))
        .filter("source_code IS NOT NULL AND target_concept_id IS NOT NULL")
        .groupBy(*LINK)
        .agg(
            F.expr("count_if(NOT is_edge) AS mapping_count"),
            F.expr("count_if(is_edge) AS edge_count"),
        )
        .filter("mapping_count != edge_count")
        .selectExpr("*", drift_expr)
    )
