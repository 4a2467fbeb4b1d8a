"""Streaming ingestion of mapping submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import normalize_source_value
from termloom.operators.submissions import check_submissions
from termloom.session import run_concurrently
from termloom.sources.inputs import Inputs, Source
from termloom.sources.scratch import materialize
from termloom.sources.warehouse import Table, open_output, publishing
from termloom.streaming.batches import AppendOnlyTable, UpsertTable, process_batches


def _get_latest_per_site_and_value(submissions: DataFrame) -> DataFrame:
    return (
        submissions.groupBy("site_name", "value_key")
        .agg(
            F.expr("max(struct(submitted_at, submission_id, concept_id)) AS latest"),
            F.expr("sum(accepted_count) AS accepted_count"),
        )
        .selectExpr("site_name", "value_key", "latest.*", "accepted_count")
    )


SITE_MAPPINGS = UpsertTable(
    "site_mappings", ["site_name", "value_key"], _get_latest_per_site_and_value
)
QUARANTINE = AppendOnlyTable("quarantined_submissions")


@publishing
def stream_submission_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest accepted mapping per site and source value, and quarantine rejected submissions.

    Records are ordered by submission time, not arrival time, so late data never overwrites a newer mapping.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        validated_df = materialize(check_submissions(batch_df, inputs.concept))
        accepted_df = validated_df.filter("status = 'ok'").withColumns(
            {
                "value_key": normalize_source_value("source_value"),
                "accepted_count": F.expr("1L"),
            }
        )
        mappings_table, quarantine_table = run_concurrently(
            spark,
            [
                lambda: SITE_MAPPINGS.upsert(
                    warehouse, _get_latest_per_site_and_value(accepted_df)
                ),
                lambda: QUARANTINE.add(
                    warehouse, validated_df.filter("status != 'ok'")
                ),
            ],
        )
        return {SITE_MAPPINGS.name: mappings_table, QUARANTINE.name: quarantine_table}

    process_batches(
        inputs.stream("submissions", files_per_batch),
        warehouse,
        "submission_intake",
        stage_batch,
        poll_seconds,
    )
    return SITE_MAPPINGS.read(warehouse).drop("submitted_at")
