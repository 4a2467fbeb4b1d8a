"""Apply mappings to coded clinical records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import key_counts, many_to_many_join, semi_join, narrowed
from termloom.operators.links import (
    code_links,
    get_concept_codes,
    join_standard_targets,
    filter_usable_mappings,
)
from termloom.sources.schemas import CODE, LINK
from termloom.sources.scratch import materialize

RECORD_LINK = ["record_id", "target_concept_id"]


def get_latest_versions(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per ``record_id``, ranked by ``order_by``. Only the id and those columns are selected.

    Spark applies the window group limit before the shuffle, so records with many versions don't cause skew.
    """
    row_number_sql = f"row_number() OVER ({latest_first_window_sql(order_by)}) AS age"
    return (
        records.selectExpr("record_id", *order_by, row_number_sql)
        .filter("age = 1")
        .drop("age")
    )


def latest_first_window_sql(order_by: Sequence[str]) -> str:
    """Build a SQL window spec that sorts each record's versions by ``order_by`` descending, nulls last."""
    return "PARTITION BY record_id ORDER BY " + ", ".join(
        f"{column} DESC" for column in order_by
    )


def get_code_targets(
    records: DataFrame, concept: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each code in the records' vocabularies with its minimum concept id and its concepts' standard targets.

    A code without targets has one row, with a null target.
    """
    concept_codes = narrowed(
        get_concept_codes(concept, "source_concept_id"), records, "source_vocabulary_id"
    )
    targets = (
        join_standard_targets(concept_codes, concept, edges, "domain_id")
        .selectExpr(*LINK, "domain_id")
        .distinct()
    )
    min_concept_ids = concept_codes.groupBy(*CODE).agg(
        F.expr("min(source_concept_id) AS source_concept_id")
    )
    return many_to_many_join(
        min_concept_ids, targets, CODE, "left", probe=concept_codes
    )


def standardize(records: DataFrame, concept: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the latest version of each record, one row per standard target. Unmapped records get concept 0."""
    # Value and unit are included only as deterministic tie-breakers.
    order_by = [
        "loaded_at",
        *CODE,
        "event_at",
        "person_id",
        "value_as_number",
        "unit_source_value",
    ]
    code_counts = key_counts(records, CODE)
    # Materialize the lookup so that Spark knows its size and can avoid shuffling the records a second time.
    lookup = materialize(get_code_targets(code_counts, concept, edges))
    mapped = many_to_many_join(
        get_latest_versions(records, order_by), lookup, CODE, "left", probe=code_counts
    )
    return mapped.selectExpr(
        "record_id",
        "coalesce(target_concept_id, 0) AS target_concept_id",
        "coalesce(source_concept_id, 0) AS source_concept_id",
        "domain_id",
        "person_id",
        "event_at::date AS event_date",
        *CODE,
        "value_as_number",
        "unit_source_value",
        "target_concept_id IS NOT NULL AS is_mapped",
    )


def record_links(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the distinct (record, target) pairs across all versions of each record."""
    record_codes = records.selectExpr("record_id", *CODE)
    return (
        many_to_many_join(record_codes, code_links(mappings), CODE)
        .selectExpr(*RECORD_LINK)
        .distinct()
    )


def compute_link_changes(
    records: DataFrame, old_mappings: DataFrame, new_mappings: DataFrame
) -> DataFrame:
    """Return the record links to ``insert`` and ``delete`` when the mapping table changes.

    Only records with a remapped code are reaggregated. All their versions are included, because
    another version may produce the same link before or after the change.
    """
    links = materialize(
        filter_usable_mappings(old_mappings)
        .selectExpr(*LINK, "true AS is_old")
        .union(filter_usable_mappings(new_mappings).selectExpr(*LINK, "false"))
        .groupBy(*LINK)
        .agg(
            F.expr("bool_or(is_old) AS before"), F.expr("bool_or(NOT is_old) AS after")
        )
    )
    record_codes = records.selectExpr("record_id", *CODE)
    affected_records = semi_join(
        record_codes,
        semi_join(record_codes, links.filter("before != after"), CODE),
        "record_id",
    )
    return (
        many_to_many_join(affected_records, links, CODE, probe=record_codes)
        .groupBy(*RECORD_LINK)
        .agg(F.expr("bool_or(before) AS before"), F.expr("bool_or(after) AS after"))
        .filter("before != after")
        .selectExpr(*RECORD_LINK, "if(after, 'insert', 'delete') AS change_kind")
    )


def apply_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts and deletes in ``changes`` to ``links``. The operation is idempotent."""
    inserts = changes.filter("change_kind = 'insert'").selectExpr(*RECORD_LINK)
    return links.join(changes, RECORD_LINK, "left_anti").unionByName(inserts)
