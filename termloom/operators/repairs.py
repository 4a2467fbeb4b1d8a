"""Repair concepts and relationships in the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import MAPS_TO, is_managed_vocabulary
from termloom.operators.concepts import CONCEPT_KEY_COLUMNS, filter_managed_concepts
from termloom.operators.joins import skew_join
from termloom.operators.relationships import join_both_ends
from termloom.settings import SyncSettings
from termloom.sources.schemas import EDGE
from termloom.sources.scratch import materialize

# Forward label -> reverse label.
REVERSE_LABEL = {
    "Maps to": "Mapped from",
    "Is a": "Subsumes",
    "Replaced by": "Replaces",
}
# Reverse label -> forward label. Includes "Maps from", the sync's spelling of "Mapped from".
FORWARD_LABEL = {
    **{reverse: label for label, reverse in REVERSE_LABEL.items()},
    "Maps from": "Maps to",
}


def find_missing_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the edges to add so that every valid edge with a known label has its reverse.

    Edges are first normalized to the forward direction. An edge and its reverse then share a grouping
    key, so a single aggregation finds the edges that exist in only one direction.
    """
    is_forward = F.col("relationship_id").isin(*REVERSE_LABEL)
    return (
        edges.filter("invalid_reason IS NULL")
        .filter(F.col("relationship_id").isin(*REVERSE_LABEL, *FORWARD_LABEL))
        .withColumn("is_forward", is_forward)
        .replace(FORWARD_LABEL, subset="relationship_id")
        .groupBy(
            F.expr("if(is_forward, concept_id_1, concept_id_2) AS src"),
            F.expr("if(is_forward, concept_id_2, concept_id_1) AS dst"),
            "relationship_id",
        )
        .agg(
            F.expr("bool_or(is_forward) AS has_forward"),
            F.expr("bool_or(NOT is_forward) AS has_reverse"),
            F.expr("min(valid_start_date) AS valid_start_date"),
            F.expr("max(valid_end_date) AS valid_end_date"),
        )
        .filter("has_forward != has_reverse")
        .selectExpr("*", "relationship_id AS reverse_label")
        .replace(REVERSE_LABEL, subset="reverse_label")
        .selectExpr(
            "if(has_forward, dst, src) AS concept_id_1",
            "if(has_forward, src, dst) AS concept_id_2",
            "if(has_forward, reverse_label, relationship_id) AS relationship_id",
            "valid_start_date",
            "valid_end_date",
            "CAST(NULL AS string) AS invalid_reason",
        )
    )


def find_duplicate_concepts(concept: DataFrame, settings: SyncSettings) -> DataFrame:
    """Map each duplicate local concept to its ``survivor``: the lowest id with the same vocabulary, code and name."""
    local_concepts = concept.filter(f"concept_id >= {settings.id_floor:d}").selectExpr(
        "concept_id", *CONCEPT_KEY_COLUMNS
    )
    duplicate_groups = (
        local_concepts.groupBy(*CONCEPT_KEY_COLUMNS)
        .agg(F.expr("min(concept_id) AS survivor"), F.expr("count(*) AS members"))
        .filter("members > 1")
    )
    return (
        skew_join(local_concepts, duplicate_groups, CONCEPT_KEY_COLUMNS)
        .filter("concept_id != survivor")
        .selectExpr("concept_id", "survivor")
    )


def remap_and_deduplicate_edges(edges: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap endpoints to their survivor ids and deduplicate; ``row_count`` is the number of input rows per edge."""
    remapped_ids = {
        f"concept_id_{endpoint}": F.coalesce(
            f"survivor_{endpoint}", f"concept_id_{endpoint}"
        )
        for endpoint in (1, 2)
    }
    return (
        join_both_ends(edges, duplicates, "left")
        .withColumns(remapped_ids)
        .groupBy(*EDGE)
        .agg(F.expr("count(*) row_count"))
    )


def find_successors(synced: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return the lowest-id concept per managed vocabulary and code, which replaces any deleted ones."""
    return (
        filter_managed_concepts(synced, settings)
        .groupBy("vocabulary_id", "concept_code")
        .agg(
            F.expr("min(concept_id) AS new_concept_id"),
            F.expr("min_by(concept_name, concept_id) AS new_name"),
        )
    )


def hand_made_edges(
    edges: DataFrame, concept: DataFrame, synced: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the distinct manual (non-mapping) edges on managed concepts, remapped to post-sync ids.

    An endpoint that the sync deletes is replaced by its successor. The edge is dropped if a deleted
    endpoint has no successor, or if either endpoint is missing from ``concept``.
    """
    join_keys = ["vocabulary_id", "concept_code"]
    existing = concept.select(
        "concept_id",
        *join_keys,
        is_managed_vocabulary("vocabulary_id", settings).alias("is_owned"),
    )
    retained = existing.join(synced, "concept_id", "left_semi").withColumn(
        "new_concept_id", F.col("concept_id")
    )
    replaced = skew_join(
        existing.join(synced, "concept_id", "left_anti"),
        find_successors(synced, settings),
        join_keys,
        probe=existing,
    )
    id_lookup = materialize(
        retained.unionByName(replaced.drop("new_name")).drop(*join_keys)
    )
    manual_edges = edges.filter(
        ~F.col("relationship_id").isin(
            MAPS_TO, "Maps from", "Mapped from", settings.reverse_label
        )
    )
    return (
        join_both_ends(manual_edges, id_lookup, "inner")
        .filter("is_owned_1 OR is_owned_2")
        .withColumns(
            {
                f"concept_id_{endpoint}": F.col(f"new_concept_id_{endpoint}")
                for endpoint in (1, 2)
            }
        )
        .selectExpr(*EDGE)
        .distinct()
    )
