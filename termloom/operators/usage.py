"""Mapping usage and coverage metrics.

For additive metrics, records are pre-aggregated by code before any join, so a hot key costs no
more to join than any other code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import many_to_many_join, anti_join, skew_join
from termloom.operators.links import (
    HAS_CODE,
    code_links,
    get_standard_links,
    filter_usable_mappings,
)
from termloom.operators.numbering import rank_with_cumulative_share
from termloom.sources.schemas import CODE, LINK
from termloom.sources.scratch import materialize


def compute_monthly_coverage(
    records: DataFrame, mappings: DataFrame, concept: DataFrame
) -> DataFrame:
    """Count records and codes by facility, vocabulary and month, and how many of them have a standard target."""
    covered_codes = (
        get_standard_links(mappings, concept)
        .selectExpr(*CODE)
        .distinct()
        .selectExpr("*", "true AS is_covered")
    )
    return (
        records.groupBy(
            "facility", F.expr("trunc(event_at::date, 'MONTH') AS month_start"), *CODE
        )
        .count()
        .join(covered_codes, CODE, "left")
        .groupBy("facility", "source_vocabulary_id", "month_start")
        .agg(
            F.expr("sum(count) AS record_count"),
            F.expr("sum(if(is_covered, count, 0)) AS covered_count"),
            F.expr("count(source_code) AS code_count"),
            F.expr("count(is_covered) AS covered_code_count"),
        )
        .selectExpr("*", "covered_count / record_count AS covered_share")
    )


def build_unmapped_worklist(
    records: DataFrame, mappings: DataFrame, local_codes: DataFrame
) -> DataFrame:
    """Rank all unmapped codes in use by record count, with the cumulative share of unmapped records."""
    coded_records = records.filter(HAS_CODE).selectExpr(*CODE, "person_id")
    descriptions = local_codes.groupBy(*CODE).agg(
        F.expr("min(source_code_description) AS source_code_description")
    )
    unmapped = (
        anti_join(coded_records, filter_usable_mappings(mappings), CODE)
        .groupBy(*CODE)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count(DISTINCT person_id) AS person_count"),
        )
        .join(descriptions, CODE, "left")
        .selectExpr(*CODE, "source_code_description", "record_count", "person_count")
    )
    return rank_with_cumulative_share(
        unmapped,
        [F.desc("record_count"), *CODE],
        "record_count",
        "work_rank",
        "cumulative_share",
    )


def find_dormant_codes(
    mappings: DataFrame, records: DataFrame, run_date: date, idle_days: int
) -> DataFrame:
    """Return mapped codes that have no dated records or were last used more than ``idle_days`` before ``run_date``."""
    usage_by_code = (
        records.filter("event_at IS NOT NULL")
        .groupBy(*CODE)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("max(event_at)::date AS last_used"),
        )
    )
    return (
        mappings.filter(HAS_CODE)
        .groupBy(*CODE)
        .agg(F.expr("count(*) AS mapping_count"))
        .join(usage_by_code, CODE, "left")
        .fillna(0, ["record_count"])
        .selectExpr("*", f"datediff(DATE '{run_date}', last_used) AS days_idle")
        .filter(f"days_idle IS NULL OR days_idle > {idle_days:d}")
    )


def find_unit_mismatches(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return links where the code's most frequent unit differs from the target's across all of its codes."""
    unit_counts = (
        records.filter(f"{HAS_CODE} AND unit_source_value IS NOT NULL")
        .groupBy(*CODE, "unit_source_value")
        .count()
    )
    links = code_links(mappings)
    target_unit_counts = (
        skew_join(links, unit_counts, CODE, probe=mappings)
        .groupBy("target_concept_id", "unit_source_value")
        .agg(F.expr("sum(count) AS count"))
    )
    with_code_unit = skew_join(
        links, _most_frequent_unit(unit_counts, CODE, "code_unit"), CODE, probe=mappings
    )
    top_unit_by_target = _most_frequent_unit(
        target_unit_counts, ["target_concept_id"], "target_unit"
    )
    return (
        skew_join(
            with_code_unit, top_unit_by_target, "target_concept_id", probe=mappings
        )
        .filter("code_unit != target_unit")
        .selectExpr(
            *LINK, "code_unit", "code_unit_count", "target_unit", "target_unit_count"
        )
    )


def _most_frequent_unit(
    unit_counts: DataFrame, keys: list[str], alias: str
) -> DataFrame:
    """Return the most frequent unit per key and its count, breaking ties by the unit that sorts first."""
    top_unit = F.expr(
        "min(struct(-count AS rarity, unit_source_value AS unit)) AS usual"
    )
    return (
        unit_counts.groupBy(*keys)
        .agg(top_unit)
        .selectExpr(*keys, f"usual.unit {alias}", f"-usual.rarity {alias}_count")
    )


def count_with_small_cell_suppression(
    records: DataFrame, mappings: DataFrame, concept: DataFrame, min_cell_size: int
) -> DataFrame:
    """Count distinct records and persons by standard concept and year, suppressed below ``min_cell_size`` persons."""
    events = records.filter(
        "person_id IS NOT NULL AND event_at IS NOT NULL"
    ).selectExpr(*CODE, "record_id", "person_id", "year(event_at) AS event_year")
    is_small_cell = f"persons < {min_cell_size:d}"
    return (
        many_to_many_join(
            events, materialize(get_standard_links(mappings, concept)), CODE
        )
        .groupBy("target_concept_id", "event_year")
        .agg(
            F.expr("count(DISTINCT record_id) AS records"),
            F.expr("count(DISTINCT person_id) AS persons"),
        )
        .selectExpr(
            "target_concept_id AS concept_id",
            "event_year",
            f"if({is_small_cell}, NULL, records) AS record_count",
            f"if({is_small_cell}, NULL, persons) AS person_count",
            f"{is_small_cell} AS is_suppressed",
        )
    )
