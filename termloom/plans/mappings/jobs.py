"""Jobs that load, track and audit the mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import audits, cleaning, snapshots, uploads
from termloom.settings import DEFAULT_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import MAPPING
from termloom.sources.warehouse import open_output, publish_with_report, publishing


@publishing
def mapping_upload_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines into ``uploaded_mappings``, routing invalid lines to ``quarantined_lines``.

    Returns one row per line, with its status.
    """
    warehouse = open_output(spark, output)
    metadata_cols = ["upload_id", "line_number", "uploaded_at", "status"]
    staged_tables = warehouse.stage_split(
        "upload_lines",
        uploads.parse_lines(Inputs(spark, source).upload_lines.distinct()),
        F.expr("if(status = 'ok', 'uploaded_mappings', 'quarantined_lines')"),
        {
            "uploaded_mappings": [*metadata_cols, *MAPPING],
            "quarantined_lines": [*metadata_cols, "line_text"],
        },
    )
    warehouse.commit(staged_tables)
    valid_df, quarantined_df = map(warehouse.read, staged_tables)
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).drop(
        "uploaded_at", "line_text"
    )


@publishing
def mapping_upload_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert uploads and publish ``source_to_concept_map``; each code's latest upload replaces its rows."""
    inputs = Inputs(spark, source)
    updated_df = uploads.apply_uploads(
        inputs.mappings, uploads.parse_lines(inputs.upload_lines)
    )
    return publish_with_report(
        open_output(spark, output),
        "source_to_concept_map",
        "mapping_origins",
        updated_df,
    )


def mapping_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Diff consecutive full snapshots of the mapping table to build a per-code change log."""
    return snapshots.detect_code_changes(Inputs(spark, source).snapshots)


@publishing
def mapping_history_periods(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain ``mapping_history``, the validity periods of each code-to-target mapping (SCD Type 2).

    If ``output`` already contains a history, only snapshots after its watermark are read.
    """
    warehouse = open_output(spark, output)
    snapshots_df = Inputs(spark, source).snapshots
    history_df = None
    if watermark := warehouse.notes.get("history_until"):
        snapshots_df = snapshots_df.filter(f"snapshot_date > DATE '{watermark}'")
        history_df = warehouse.read("mapping_history")
    dates = snapshots.get_snapshot_dates(snapshots_df)
    if dates or history_df is None:
        staged_history = warehouse.stage(
            "mapping_history", snapshots.extend_history(history_df, snapshots_df, dates)
        )
        warehouse.commit(
            {"mapping_history": staged_history},
            {"history_until": dates[-1].isoformat() if dates else None},
        )
    return warehouse.read("mapping_history")


def mapping_audit(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag mapping rows that would cause a sync to duplicate, renumber, skip or incorrectly link concepts."""
    inputs = Inputs(spark, source)
    return audits.audit_mappings(inputs.mappings, inputs.concept, settings)


@publishing
def mapping_table_clean(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean and publish ``source_to_concept_map`` so that a sync does not duplicate or renumber concepts.

    Deduplicates rows, keeps one description per code, and reverts case or whitespace edits.
    Rows with a null code are written to ``mappings_without_code``.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    return publish_with_report(
        warehouse,
        "source_to_concept_map",
        "cleaned_mappings",
        cleaning.clean_mappings(inputs.mappings, inputs.concept),
        mappings_without_code=inputs.mappings.filter("source_code IS NULL"),
    )


def mapping_edge_drift(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect drift between the mapping table and the mapping edges stored in the catalog."""
    inputs = Inputs(spark, source)
    return audits.find_edge_drift(
        inputs.mappings, inputs.concept, inputs.edges, settings
    )
