"""Preview the changes that a sync would make to a catalog.

New edges are counted rather than generated, so a code with k duplicate mappings costs k rows instead of k^2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import MAPS_TO
from termloom.operators import concepts, relationships
from termloom.operators.catalog import Catalog
from termloom.operators.joins import semi_join, skew_join
from termloom.operators.links import get_concept_codes
from termloom.operators.repairs import find_successors
from termloom.operators.summaries import with_edge_count
from termloom.operators.vocabularies import sync_vocabularies
from termloom.settings import SyncSettings
from termloom.sources.schemas import CODE, CONCEPT, EDGE, EDGE_KEY, LINK, VOCABULARY
from termloom.sources.scratch import materialize


def build_change_report(
    catalog: Catalog, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Report row counts before and after a sync, with its inserts, updates and deletes, by table and group."""
    changes = concepts.concept_changeset(catalog.concept, mappings, settings)
    synced = concepts.merge_concepts(
        concepts.prune_concepts(catalog.concept, mappings, settings), changes
    )
    change_counts = (
        _vocabulary_change_counts(catalog.vocabulary, mappings, settings)
        .union(
            _concept_change_counts(
                catalog.concept,
                concepts.find_stale_concepts(catalog.concept, mappings, settings),
                changes,
            )
        )
        .union(_edge_change_counts(catalog.edges, synced, mappings, settings))
    )
    return change_counts.groupBy("table_name", "group_name").agg(
        F.expr("sum(stored) AS rows_before"),
        F.expr("sum(stored + inserted - deleted) AS rows_after"),
        F.expr("sum(inserted) AS inserted_count"),
        F.expr("sum(updated) AS updated_count"),
        F.expr("sum(deleted) AS deleted_count"),
    )


def _to_change_counts(
    df: DataFrame, table: str, group_key: str, **count_exprs: str
) -> DataFrame:
    """Project rows onto the change report's count columns. Omitted counts default to 0."""
    count_names = ("stored", "inserted", "updated", "deleted")
    count_columns = (
        f"CAST({count_exprs.get(name, 0)} AS bigint) AS {name}" for name in count_names
    )
    return df.selectExpr(
        f"'{table}' AS table_name", f"{group_key} AS group_name", *count_columns
    )


def _multiset_change_counts(
    row_counts: DataFrame, table: str, group_key: str
) -> DataFrame:
    """Count inserts and deletes as the net difference between each distinct row's ``before`` and ``after`` counts."""
    data_columns = [
        column for column in row_counts.columns if column not in ("before", "after")
    ]
    totals = row_counts.groupBy(*data_columns).agg(
        F.expr("sum(before) AS before"), F.expr("sum(after) AS after")
    )
    delta_exprs = {
        "inserted": "greatest(after - before, 0)",
        "deleted": "greatest(before - after, 0)",
    }
    return _to_change_counts(totals, table, group_key, stored="before", **delta_exprs)


def _vocabulary_change_counts(
    vocabulary: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    before = vocabulary.selectExpr(*VOCABULARY, "1L AS before", "0L AS after")
    after = sync_vocabularies(vocabulary, mappings, settings).selectExpr(
        *VOCABULARY, "0L AS before", "1L AS after"
    )
    return _multiset_change_counts(before.union(after), "vocabulary", "vocabulary_id")


def _concept_change_counts(
    concept: DataFrame, stale: DataFrame, changes: DataFrame
) -> DataFrame:
    count_exprs = {
        "inserted": "change_kind = 'insert'",
        "updated": "change_kind = 'update'",
    }
    return (
        _to_change_counts(concept, "concept", "vocabulary_id", stored="1")
        .union(_to_change_counts(stale, "concept", "vocabulary_id", deleted="1"))
        .union(_to_change_counts(changes, "concept", "vocabulary_id", **count_exprs))
    )


def _edge_change_counts(
    edges: DataFrame, synced: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    # Retained edges have no net change, so keep only their relationship_id to aggregate them before the shuffle.
    edge_exprs = (
        name if name == "relationship_id" else f"if(is_purged, {name}, NULL) AS {name}"
        for name in EDGE
    )
    existing_edges = relationships.flag_purged(edges, synced, settings).selectExpr(
        *edge_exprs, "1L AS before", "if(is_purged, 0L, 1L) AS after"
    )
    added_edges = relationships.count_mapping_edges(
        synced, mappings, settings
    ).selectExpr(*EDGE, "0L AS before", "copies AS after")
    return _multiset_change_counts(
        existing_edges.union(added_edges), "concept_relationship", "relationship_id"
    )


def find_lost_edges(
    edges: DataFrame, concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the distinct existing edges that a sync purges and doesn't recreate, each with its ``loss_reason``."""
    synced = concepts.sync_concepts(concept, mappings, settings)
    lost_edges = (
        relationships.flag_purged(edges, synced, settings)
        .filter("is_purged")
        .groupBy(*EDGE_KEY)
        .agg(F.expr("count(*) AS row_count"))
        .join(
            relationships.count_mapping_edges(synced, mappings, settings),
            EDGE_KEY,
            "left_anti",
        )
    )
    stale_flags = concepts.flag_stale(concept, mappings, settings).selectExpr(
        "concept_id", "is_stale"
    )
    reason_sql = """
        CASE WHEN is_stale_1 IS NULL OR is_stale_2 IS NULL THEN 'dangling'
             WHEN is_stale_1 OR is_stale_2 THEN 'concept_deleted'
             ELSE 'not_rebuilt' END AS loss_reason"""
    return relationships.join_both_ends(
        lost_edges, stale_flags, "left", probe=edges
    ).selectExpr(*EDGE_KEY, reason_sql, "row_count")


def build_id_crosswalk(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Map each stale concept to its successor: the synced concept with the same code and the lowest id."""
    code_columns = ["vocabulary_id", "concept_code"]
    deleted = concepts.find_stale_concepts(concept, mappings, settings).selectExpr(
        "concept_id AS old_concept_id", *code_columns, "concept_name AS old_name"
    )
    managed = concepts.filter_managed_concepts(concept, settings)
    successors = find_successors(
        concepts.sync_concepts(concept, mappings, settings), settings
    )
    return skew_join(
        deleted, successors, code_columns, "left", probe=managed
    ).selectExpr(
        "old_concept_id", *code_columns, "old_name", "new_concept_id", "new_name"
    )


def compute_churn(
    old_concept: DataFrame,
    old_edges: DataFrame,
    new_concept: DataFrame,
    new_edges: DataFrame,
) -> DataFrame:
    """Count concept deletes, inserts and updates and net edge growth between two catalogs, per code."""

    def build_snapshot(concept: DataFrame, edges: DataFrame, side: str) -> DataFrame:
        struct_sql = f"struct({', '.join(CONCEPT)}) AS {side}"
        return with_edge_count(concept, edges).selectExpr(
            "concept_id", struct_sql, f"edge_count AS {side}_edges"
        )

    code_columns = (
        F.expr(f"if(new IS NULL, old, new).{name} AS {name}")
        for name in ("vocabulary_id", "concept_code")
    )
    return (
        build_snapshot(old_concept, old_edges, "old")
        .join(build_snapshot(new_concept, new_edges, "new"), "concept_id", "full")
        .filter("NOT (old <=> new AND old_edges <=> new_edges)")
        .groupBy(*code_columns)
        .agg(
            F.expr("count_if(new IS NULL) AS deleted_count"),
            F.expr("count_if(old IS NULL) AS inserted_count"),
            F.expr("count_if(old != new) AS updated_count"),
            F.expr(
                "sum(coalesce(new_edges, 0) - coalesce(old_edges, 0)) AS edge_growth"
            ),
        )
        .filter(
            "deleted_count + inserted_count + updated_count > 0 OR edge_growth != 0"
        )
    )


def find_retargeted_codes(
    edges: DataFrame,
    concept: DataFrame,
    synced: DataFrame,
    mappings: DataFrame,
    settings: SyncSettings,
) -> DataFrame:
    """Return codes whose set of ``Maps to`` targets differs between the existing and synced catalogs."""
    maps_to_edges = relationships.get_valid_edges(
        edges, MAPS_TO, "concept_id", "target_concept_id"
    )
    unmanaged = concepts.filter_unmanaged_concepts(synced, settings)
    unmanaged_source_links = skew_join(
        maps_to_edges, get_concept_codes(unmanaged), "concept_id"
    )
    unmanaged_targets = unmanaged.selectExpr("concept_id AS target_concept_id")
    retained_links = skew_join(
        unmanaged_source_links,
        unmanaged_targets,
        "target_concept_id",
        "left_semi",
        probe=maps_to_edges,
    )
    # A code's new edges point to its mapping targets, regardless of how many concepts share the code.
    added_links = semi_join(
        mappings.filter("target_concept_id IS NOT NULL").selectExpr(*LINK),
        get_concept_codes(synced),
        CODE,
    )
    return (
        skew_join(maps_to_edges, get_concept_codes(concept), "concept_id")
        .selectExpr(*LINK, "true AS is_stored")
        .union(retained_links.selectExpr(*LINK, "false"))
        .union(added_links.selectExpr(*LINK, "false"))
        .groupBy(*LINK)
        .agg(
            F.expr("bool_or(is_stored) AS before"),
            F.expr("bool_or(NOT is_stored) AS after"),
        )
        .groupBy(*CODE)
        .agg(
            F.expr("count_if(NOT after) AS targets_lost"),
            F.expr("count_if(NOT before) AS targets_gained"),
            F.expr("count_if(before AND after) AS targets_kept"),
        )
        .filter("targets_lost + targets_gained > 0")
    )


def join_usage_counts(codes: DataFrame, records: DataFrame) -> DataFrame:
    """Add record and distinct person counts to ``codes`` (one row per code), dropping codes with no records."""
    matched_records = skew_join(
        records.selectExpr(*CODE, "person_id"), materialize(codes), CODE
    )
    return matched_records.groupBy(*codes.columns).agg(
        F.expr("count(*) AS record_count"),
        F.expr("count(DISTINCT person_id) AS person_count"),
    )
