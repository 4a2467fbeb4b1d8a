"""Map and monitor clinical records as they arrive.

Rows can arrive months late and must not be dropped, so there is no watermark. State is stored
in published tables, and each micro-batch contributes only its aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.joins import many_to_many_join, skew_join
from termloom.operators.links import HAS_CODE, code_links, get_mapped_codes
from termloom.operators.records import get_latest_versions, latest_first_window_sql
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import CODE
from termloom.sources.scratch import materialize
from termloom.sources.warehouse import Table, Warehouse, open_output, publishing
from termloom.streaming.batches import UpsertTable, process_batches

# Sort key for record versions; the highest value is the latest version.
VERSION_COLUMNS = ["loaded_at", *CODE, "person_id"]


def _get_latest_version_rows(mapped_df: DataFrame) -> DataFrame:
    """Return the rows of each record's latest version. A record has at most two versions: stored and incoming."""
    ranked_df = mapped_df.selectExpr(
        "*", f"rank() OVER ({latest_first_window_sql(VERSION_COLUMNS)}) AS age"
    )
    return ranked_df.filter("age = 1").drop("age").distinct()


def _merge_alerts(alerts_df: DataFrame) -> DataFrame:
    """Deduplicate to one alert per code with the earliest dates. New records can only move the dates earlier."""
    return alerts_df.groupBy(*CODE).agg(
        F.expr("min(first_seen) AS first_seen"), F.expr("min(alerted_on) AS alerted_on")
    )


MAPPED_RECORDS = UpsertTable("mapped_records", ["record_id"], _get_latest_version_rows)
ALERTS = UpsertTable("unmapped_code_alerts", CODE, _merge_alerts)
DAILY_RATES_TABLE = "daily_unmapped_rates"
OCCURRENCES_TABLE = "unmapped_code_sightings"


@publishing
def stream_record_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each record's latest version into ``mapped_records`` with its target concepts, or 0 if unmapped.

    A correction replaces all rows of its record, even if versions arrive out of order.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    links_df = materialize(code_links(inputs.mappings))

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        df = many_to_many_join(
            get_latest_versions(batch_df, VERSION_COLUMNS),
            links_df,
            CODE,
            "left",
            probe=batch_df,
        )
        updates_df = df.selectExpr(
            "record_id",
            "coalesce(target_concept_id, 0) AS target_concept_id",
            *VERSION_COLUMNS,
        )
        return {MAPPED_RECORDS.name: MAPPED_RECORDS.upsert(warehouse, updates_df)}

    stream_df = inputs.stream("source_records", files_per_batch).selectExpr(
        "record_id", *VERSION_COLUMNS
    )
    process_batches(stream_df, warehouse, "record_upsert", stage_batch, poll_seconds)
    return MAPPED_RECORDS.read(warehouse).drop("loaded_at")


@publishing
def stream_unmapped_daily_rate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    late_after_hours: int = 168,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update ``daily_unmapped_rates`` by event date and vocabulary, counting late-arriving records separately."""
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    mapped_codes_df = materialize(get_mapped_codes(inputs.mappings))
    count_columns = ["record_count", "unmapped_count", "late_count"]

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        batch_counts_df = (
            batch_df.groupBy("event_date", *CODE)
            .agg(
                F.expr("count_if(NOT is_late) AS record_count"),
                F.expr("count_if(is_late) AS late_count"),
            )
            .join(mapped_codes_df, CODE, "left")
            .withColumn("unmapped_count", F.expr("if(is_mapped, 0, record_count)"))
            .selectExpr("event_date", "source_vocabulary_id", *count_columns)
        )
        totals_df = (
            _union_with_published(batch_counts_df, warehouse, DAILY_RATES_TABLE)
            .groupBy("event_date", "source_vocabulary_id")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_columns))
            .selectExpr(
                "*", "try_divide(unmapped_count, record_count) AS unmapped_share"
            )
        )
        return {DAILY_RATES_TABLE: warehouse.stage(DAILY_RATES_TABLE, totals_df)}

    is_late_sql = (
        f"loaded_at > event_at + INTERVAL {late_after_hours:d} HOURS AS is_late"
    )
    stream_df = (
        inputs.stream("source_records", files_per_batch)
        .filter("event_at IS NOT NULL")
        .selectExpr("event_at::date AS event_date", *CODE, is_late_sql)
    )
    process_batches(stream_df, warehouse, "daily_rate", stage_batch, poll_seconds)
    return warehouse.read(DAILY_RATES_TABLE)


@publishing
def stream_unmapped_code_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_records: int = 3,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Add one alert to ``unmapped_code_alerts`` for each unmapped code seen in at least ``min_records`` records.

    Each unmapped code's earliest ``min_records`` records are kept as state in ``unmapped_code_sightings``.
    If a file with earlier load times arrives late, the dates of the existing alert are corrected, so the
    result does not depend on file order.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    mapped_codes_df = materialize(get_mapped_codes(inputs.mappings).selectExpr(*CODE))
    partition_sql = f"PARTITION BY {', '.join(CODE)}"

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        unmapped_df = _union_with_published(
            skew_join(batch_df, mapped_codes_df, CODE, "left_anti"),
            warehouse,
            OCCURRENCES_TABLE,
        )
        # Spark applies the window limit within each task first, so a hot key shuffles only a few rows per task.
        earliest_df = (
            unmapped_df.groupBy(*CODE, "record_id")
            .agg(F.expr("min(loaded_at) AS loaded_at"))
            .selectExpr(
                "*",
                f"row_number() OVER ({partition_sql} ORDER BY loaded_at, record_id) AS arrival",
            )
            .filter(f"arrival <= {min_records:d}")
            .selectExpr(
                "* EXCEPT (arrival)", f"count(*) OVER ({partition_sql}) AS records"
            )
        )
        occurrences = warehouse.stage(OCCURRENCES_TABLE, earliest_df)
        alerts_df = (
            warehouse.load(occurrences)
            .filter(f"records = {min_records:d}")
            .groupBy(*CODE)
            .agg(
                F.expr("min(loaded_at)::date AS first_seen"),
                F.expr("max(loaded_at)::date AS alerted_on"),
            )
        )
        updates_df = (
            alerts_df.subtract(ALERTS.read(warehouse))
            if ALERTS.name in warehouse.tables
            else alerts_df
        )
        return {
            OCCURRENCES_TABLE: occurrences,
            ALERTS.name: ALERTS.upsert(warehouse, updates_df),
        }

    stream_df = inputs.stream("source_records", files_per_batch).filter(HAS_CODE)
    process_batches(
        stream_df.selectExpr(*CODE, "record_id", "loaded_at"),
        warehouse,
        "code_alerts",
        stage_batch,
        poll_seconds,
    )
    return ALERTS.read(warehouse)


def _union_with_published(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Union ``df`` with the same columns of the published table, if it exists."""
    return (
        df.union(warehouse.read(name).selectExpr(*df.columns))
        if name in warehouse.tables
        else df
    )
