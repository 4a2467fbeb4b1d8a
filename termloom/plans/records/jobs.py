"""Jobs that apply mappings to clinical records or measure mapping usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import to_partition_value
from termloom.operators import records, sketches, usage
from termloom.operators.snapshots import (
    extend_history,
    get_latest_snapshot,
    get_snapshot_dates,
    join_targets_as_of,
)
from termloom.settings import default_run_date
from termloom.sources.inputs import Inputs, Source
from termloom.sources.warehouse import open_output, publish_table, publishing


@publishing
def record_standardize(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join the latest version of each record to its mapping edges and publish ``standard_records``.

    The table is partitioned by target domain, e.g. ``route=Drug``. Records without a target are
    written to ``route=_unmapped``, and those whose target has no domain to ``route=_no_domain``.
    """
    inputs = Inputs(spark, source)
    route_col = F.coalesce(
        to_partition_value("domain_id"),
        F.expr("if(is_mapped, '_no_domain', '_unmapped')"),
    )
    standardized_df = records.standardize(
        inputs.records, inputs.concept, inputs.edges
    ).withColumn("route", route_col)
    return publish_table(
        standardized_df.drop("is_mapped"), output, "standard_records", ["route"]
    ).selectExpr(
        "record_id",
        "target_concept_id",
        "source_concept_id",
        "domain_id",
        "person_id",
        "event_date",
    )


@publishing
def record_remap_incremental(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally update ``record_links`` to match the latest mapping snapshot.

    The first run builds the links from ``source_to_concept_map``. The applied mappings are published with
    the links as the baseline for the next run. If the source records have been written since, the links are
    first rebuilt from that baseline. Returns the link changes caused by the snapshot.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    records_version = inputs.stamp("source_records")
    if warehouse.notes.get("linked_records") != records_version:
        baseline_mappings = warehouse.tables.get("linked_mappings") or warehouse.stage(
            "linked_mappings", inputs.mappings
        )
        staged_links = warehouse.stage(
            "record_links",
            records.record_links(inputs.records, warehouse.load(baseline_mappings)),
        )
        warehouse.commit(
            {"record_links": staged_links, "linked_mappings": baseline_mappings},
            {"linked_records": records_version},
        )
    latest_snapshot_df = get_latest_snapshot(inputs.snapshots)
    staged_changes = warehouse.stage(
        "record_link_changes",
        records.compute_link_changes(
            inputs.records, warehouse.read("linked_mappings"), latest_snapshot_df
        ),
    )
    warehouse.publish(
        record_links=records.apply_link_changes(
            warehouse.read("record_links"), warehouse.load(staged_changes)
        ),
        record_link_changes=staged_changes,
        linked_mappings=latest_snapshot_df,
    )
    return warehouse.read("record_link_changes")


@publishing
def record_targets_as_of(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join each record to the mappings valid as of its load date, to reproduce past loads.

    Validity periods are derived from ``mapping_archive`` and published as ``archive_history``.
    """
    inputs = Inputs(spark, source)
    dates = get_snapshot_dates(inputs.archive)
    history_df = publish_table(
        extend_history(None, inputs.archive, dates), output, "archive_history"
    )
    return join_targets_as_of(inputs.records, history_df, dates)


def mapping_coverage_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each facility's standard concept coverage, by vocabulary and month."""
    inputs = Inputs(spark, source)
    return usage.compute_monthly_coverage(
        inputs.records, inputs.mappings, inputs.concept
    )


def unmapped_code_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all unmapped codes by usage so that curators can prioritize those with the most records."""
    inputs = Inputs(spark, source)
    return usage.build_unmapped_worklist(
        inputs.records, inputs.mappings, inputs.local_codes
    )


def dormant_mappings(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    idle_days: int = 180,
) -> DataFrame:
    """Find retirement candidates: mapped codes that never or no longer appear in the records."""
    inputs = Inputs(spark, source)
    return usage.find_dormant_codes(
        inputs.mappings, inputs.records, run_date or default_run_date(), idle_days
    )


def mapping_unit_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes whose unit differs from the rest of the data mapped to the same target."""
    inputs = Inputs(spark, source)
    return usage.find_unit_mismatches(inputs.records, inputs.mappings)


@publishing
def shareable_concept_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    smallest_group: int = 5,
) -> DataFrame:
    """Export ``concept_counts`` by standard concept and year, omitting identifiers and suppressing small cells."""
    inputs = Inputs(spark, source)
    counts_df = usage.count_with_small_cell_suppression(
        inputs.records, inputs.mappings, inputs.concept, smallest_group
    )
    return publish_table(counts_df, output, "concept_counts")


@publishing
def approx_persons_per_target(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``person_sketches`` by target and facility, and estimate distinct persons from the sketches alone."""
    inputs = Inputs(spark, source)
    sketches_df = publish_table(
        sketches.person_sketches(inputs.records, inputs.mappings),
        output,
        "person_sketches",
    )
    return sketches.person_estimates(sketches_df)


def approx_frequent_codes(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent codes (heavy hitters) in a single pass and flag whether each is mapped."""
    inputs = Inputs(spark, source)
    return sketches.frequent_codes(inputs.records, inputs.mappings, min_share)


def approx_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate value quantiles by target and unit, to check that codes sharing a target have a plausible range."""
    inputs = Inputs(spark, source)
    return sketches.value_quantiles(inputs.records, inputs.mappings)
