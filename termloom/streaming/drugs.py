"""Match drug package codes (NDCs) as dispensing records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions import ndc
from termloom.operators.drugs import get_min_package_ids
from termloom.operators.joins import skew_join
from termloom.sources.inputs import Inputs, Source
from termloom.sources.scratch import materialize
from termloom.sources.warehouse import Table, open_output, publishing
from termloom.streaming.batches import AppendOnlyTable, process_batches

MATCHED = AppendOnlyTable("drug_records_matched")
TO_REVIEW = AppendOnlyTable("drug_records_to_review")


@publishing
def stream_ndc_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each incoming record exactly once to either ``drug_records_matched`` or ``drug_records_to_review``."""
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    packages_df = materialize(get_min_package_ids(inputs.concept))
    status_sql = """
        CASE WHEN ndc11 IS NULL THEN 'unconvertible'
             WHEN concept_id IS NULL THEN 'unmatched'
             ELSE 'matched' END AS status"""

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        ndc11_df = batch_df.withColumn("ndc11", ndc.to_ndc11("ndc"))
        df = skew_join(ndc11_df, packages_df, "ndc11", "left").selectExpr(
            *ndc11_df.columns, "concept_id", status_sql
        )
        destination = F.expr(
            f"if(status = 'matched', '{MATCHED.name}', '{TO_REVIEW.name}')"
        )
        staged = warehouse.stage_split(
            "drug_record_batches",
            df,
            destination,
            {MATCHED.name: df.columns, TO_REVIEW.name: df.columns},
        )
        return {
            table.name: table.attach(warehouse, staged[table.name])
            for table in (MATCHED, TO_REVIEW)
        }

    process_batches(
        inputs.stream("drug_records", files_per_batch),
        warehouse,
        "ndc_match",
        stage_batch,
        poll_seconds,
    )
    all_records_df = MATCHED.read(warehouse).union(TO_REVIEW.read(warehouse))
    return all_records_df.selectExpr(
        "order_id", "line_number", "ndc", "ndc11", "concept_id", "status"
    )
