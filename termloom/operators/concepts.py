"""Synchronize the concept table with the mappings.

Concepts and mappings are joined on a composite *concept key* of vocabulary, code and name. Strings must
match exactly and nulls never match, so editing a description deletes one concept and creates another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import build_validity_columns, is_managed_vocabulary
from termloom.operators.joins import (
    semi_join,
    narrowed,
    anti_join,
    skew_join,
    materialize_if_large,
    anti_join_by_id,
)
from termloom.operators.numbering import SortKeys, add_row_numbers
from termloom.session import run_concurrently
from termloom.settings import SyncSettings
from termloom.sources.schemas import CONCEPT, MAPPING
from termloom.sources.scratch import materialize

# Key columns of the mapping table and their equivalents in the concept table.
MAPPING_TO_CONCEPT_COLUMNS = {
    "source_vocabulary_id": "vocabulary_id",
    "source_code": "concept_code",
    "source_code_description": "concept_name",
}
CONCEPT_KEY_COLUMNS = list(MAPPING_TO_CONCEPT_COLUMNS.values())
ID_ORDER = (*MAPPING_TO_CONCEPT_COLUMNS, "target_concept_id")


def next_concept_id(concept: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return a single row with ``next_id``: the maximum id plus one, or the id floor if that is greater."""
    return concept.selectExpr(
        f"greatest(max(concept_id) + 1, {settings.id_floor:d}L) AS next_id"
    )


def get_next_concept_id(concept: DataFrame, settings: SyncSettings) -> int:
    """Return the next id as an integer. Call this before deleting concepts so a run never reuses an id it frees."""
    return next_concept_id(concept, settings).first()["next_id"]


def assign_concept_ids(
    mappings: DataFrame, first_id: int, order_by: SortKeys = ID_ORDER
) -> DataFrame:
    """Assign a unique, consecutive and deterministic ``concept_id`` to every row, including duplicates."""
    return add_row_numbers(mappings, order_by, "concept_id", first_id)


def filter_managed_concepts(concept: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return concepts in managed vocabularies, which the sync may delete."""
    return concept.filter(is_managed_vocabulary("vocabulary_id", settings))


def filter_unmanaged_concepts(concept: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return concepts in unmanaged vocabularies, which the sync never deletes."""
    return concept.filter(~is_managed_vocabulary("vocabulary_id", settings))


def filter_to_mapped_vocabularies(concept: DataFrame, mappings: DataFrame) -> DataFrame:
    """Prefilter concepts to the mappings' vocabularies so joins can skip published ones. May keep extra rows."""
    return narrowed(concept, _select_concept_keys(mappings), "vocabulary_id")


def find_stale_concepts(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return managed concepts whose key matches no mapping."""
    return anti_join(
        filter_managed_concepts(concept, settings),
        _select_concept_keys(mappings),
        CONCEPT_KEY_COLUMNS,
    ).selectExpr(*CONCEPT)


def prune_concepts(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Drop stale concepts. Unmanaged concepts pass through without a shuffle."""
    still_mapped = semi_join(
        filter_managed_concepts(concept, settings),
        _select_concept_keys(mappings),
        CONCEPT_KEY_COLUMNS,
    )
    return filter_unmanaged_concepts(concept, settings).unionByName(still_mapped)


def get_retained_concepts(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Drop stale concepts like ``prune_concepts``, but materialize the semi join for reuse if it is large."""
    still_mapped = semi_join(
        filter_managed_concepts(concept, settings),
        _select_concept_keys(mappings),
        CONCEPT_KEY_COLUMNS,
    )
    return filter_unmanaged_concepts(concept, settings).unionByName(
        materialize_if_large(still_mapped)
    )


def flag_stale(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return all concepts with an ``is_stale`` flag."""
    mapped_keys = (
        _select_concept_keys(mappings).distinct().selectExpr("*", "false AS is_stale")
    )
    managed = skew_join(
        filter_managed_concepts(concept, settings),
        mapped_keys,
        CONCEPT_KEY_COLUMNS,
        "left",
    ).fillna(True, ["is_stale"])
    return (
        filter_unmanaged_concepts(concept, settings)
        .selectExpr("*", "false AS is_stale")
        .unionByName(managed)
    )


def resolve_targets(mappings: DataFrame, concept: DataFrame) -> DataFrame:
    """Add the target concept's domain and class to each mapping, dropping mappings with an unknown target."""
    targets = concept.selectExpr(
        "concept_id AS target_concept_id", "domain_id", "concept_class_id"
    )
    return skew_join(mappings, targets, "target_concept_id").selectExpr(
        *MAPPING, "domain_id", "concept_class_id"
    )


def resolve_required_concepts(
    concept: DataFrame,
    mappings: DataFrame,
    settings: SyncSettings,
    pruned: DataFrame | None = None,
) -> DataFrame:
    """Return the resolved mappings that require a concept.

    Targets are looked up after stale concepts are deleted and before updates are applied: a target
    deleted in this run is not found, and one updated in this run supplies its old values. Pass
    ``pruned`` to avoid recomputing the stale concepts.
    """
    resolved = resolve_targets(
        mappings,
        prune_concepts(concept, mappings, settings) if pruned is None else pruned,
    )
    if not settings.one_concept_per_triple:
        return resolved
    min_target = F.expr(
        "min(struct(target_concept_id, domain_id, concept_class_id)) AS lowest"
    )
    return (
        resolved.groupBy(*MAPPING_TO_CONCEPT_COLUMNS)
        .agg(min_target)
        .selectExpr(*MAPPING_TO_CONCEPT_COLUMNS, "lowest.*")
    )


def build_concept_inserts(
    resolved: DataFrame,
    concept: DataFrame,
    first_id: int,
    settings: SyncSettings,
    is_narrowed: bool = False,
) -> DataFrame:
    """Build a new concept for each resolved mapping row, in any vocabulary, whose key matches no concept.

    Set ``is_narrowed`` to skip the prefilter if ``concept`` already comes from ``filter_to_mapped_vocabularies``.
    """
    incoming = resolved.withColumnsRenamed(MAPPING_TO_CONCEPT_COLUMNS)
    unmatched = anti_join(
        incoming,
        concept if is_narrowed else filter_to_mapped_vocabularies(concept, resolved),
        CONCEPT_KEY_COLUMNS,
    )
    return _to_concept_rows(
        assign_concept_ids(
            unmatched, first_id, [*CONCEPT_KEY_COLUMNS, "target_concept_id"]
        ),
        settings,
    )


def build_concept_updates(
    resolved: DataFrame,
    concept: DataFrame,
    settings: SyncSettings,
    is_narrowed: bool = False,
) -> DataFrame:
    """Build an update, keeping the concept's id, for each distinct target domain and class that differs from its own.

    Changes from or to null do not count as differences. See ``build_concept_inserts`` for ``is_narrowed``.
    """
    incoming = (
        resolved.withColumnsRenamed(MAPPING_TO_CONCEPT_COLUMNS)
        .selectExpr(*CONCEPT_KEY_COLUMNS, "domain_id", "concept_class_id")
        .distinct()
    )
    existing = (
        concept if is_narrowed else filter_to_mapped_vocabularies(concept, resolved)
    ).selectExpr(
        "concept_id",
        *CONCEPT_KEY_COLUMNS,
        "domain_id AS old_domain",
        "concept_class_id AS old_class",
    )
    changed = skew_join(existing, incoming, CONCEPT_KEY_COLUMNS).filter(
        "domain_id != old_domain OR concept_class_id != old_class"
    )
    return _to_concept_rows(changed, settings)


def mark_conflicts(updates: DataFrame) -> DataFrame:
    """Add ``change_kind``: ``update`` if a concept has exactly one row, ``conflict`` if it has several."""
    change_kind_sql = "if(count(*) OVER (PARTITION BY concept_id) = 1, 'update', 'conflict') AS change_kind"
    return updates.selectExpr("*", change_kind_sql)


def concept_changeset(
    concept: DataFrame,
    mappings: DataFrame,
    settings: SyncSettings,
    pruned: DataFrame | None = None,
    first_id: int | None = None,
) -> DataFrame:
    """Compute the inserts and updates for a sync, each labeled with its ``change_kind``.

    Targets are resolved once for both. The result is materialized, so repeated reads are cheap.
    Pass ``first_id`` if it is already known to avoid a scan of the concept table.
    """
    first_id, resolved = run_concurrently(
        concept.sparkSession,
        [
            lambda: (
                get_next_concept_id(concept, settings) if first_id is None else first_id
            ),
            lambda: materialize(
                resolve_required_concepts(concept, mappings, settings, pruned)
            ),
        ],
    )
    candidates = filter_to_mapped_vocabularies(concept, resolved)
    inserts, updates = run_concurrently(
        concept.sparkSession,
        [
            lambda: build_concept_inserts(
                resolved, candidates, first_id, settings, is_narrowed=True
            ),
            lambda: materialize(
                mark_conflicts(
                    build_concept_updates(
                        resolved, candidates, settings, is_narrowed=True
                    )
                )
            ),
        ],
    )
    return inserts.selectExpr("*", "'insert' AS change_kind").unionByName(updates)


def merge_concepts(concept: DataFrame, changeset: DataFrame) -> DataFrame:
    """Upsert a changeset by id. Concepts with conflicting updates are left unchanged."""
    changes = changeset.filter("change_kind != 'conflict'").drop("change_kind")
    return anti_join_by_id(concept, changes, "concept_id").unionByName(changes)


def sync_concepts(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Return the concept table with deletes, inserts and updates applied."""
    pruned = get_retained_concepts(concept, mappings, settings)
    return merge_concepts(
        pruned, concept_changeset(concept, mappings, settings, pruned)
    )


def _select_concept_keys(mappings: DataFrame) -> DataFrame:
    return mappings.selectExpr(
        *(
            f"{column} AS {alias}"
            for column, alias in MAPPING_TO_CONCEPT_COLUMNS.items()
        )
    )


def _to_concept_rows(df: DataFrame, settings: SyncSettings) -> DataFrame:
    constants = {
        "standard_concept": F.expr("CAST(NULL AS string)"),
        **build_validity_columns(settings),
    }
    return df.withColumns(constants).selectExpr(*CONCEPT)
