"""Dry-run jobs that preview the next sync without modifying the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import previews
from termloom.operators.catalog import Catalog
from termloom.operators.concepts import sync_concepts
from termloom.plans.sync.jobs import relationship_rebuild
from termloom.settings import DEFAULT_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.scratch import new_folder
from termloom.sources.warehouse import publish_table, publishing


def sync_change_report(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows a sync would insert, update and delete, by table and by vocabulary or edge label."""
    inputs = Inputs(spark, source)
    return previews.build_change_report(
        Catalog.load(inputs.read), inputs.mappings, settings
    )


def sync_rerun_churn(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check idempotency by syncing twice in scratch directories and listing the codes the second run changes.

    These codes never converge: they are renumbered, switch domains or accumulate edges on every run.
    """
    source_paths = Inputs(spark, source).locations
    first_run_path = new_folder(spark, "first-run").location
    second_run_path = new_folder(spark, "second-run").location
    relationship_rebuild(spark, source_paths, first_run_path, settings)
    relationship_rebuild(
        spark, [first_run_path, *source_paths], second_run_path, settings
    )
    before = Inputs(spark, first_run_path)
    after = Inputs(spark, second_run_path)
    return previews.compute_churn(
        before.concept, before.edges, after.concept, after.edges
    )


@publishing
def sync_lost_edges(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Archive the edges a sync would permanently delete, such as manually curated ones, in ``lost_edges``."""
    inputs = Inputs(spark, source)
    lost_edges_df = previews.find_lost_edges(
        inputs.edges, inputs.concept, inputs.mappings, settings
    )
    return publish_table(lost_edges_df, output, "lost_edges")


@publishing
def concept_id_crosswalk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish ``concept_crosswalk``, mapping each concept a sync would delete to its successor with the same code."""
    inputs = Inputs(spark, source)
    return publish_table(
        previews.build_id_crosswalk(inputs.concept, inputs.mappings, settings),
        output,
        "concept_crosswalk",
    )


def sync_record_impact(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the codes in the records whose targets a sync would change, with affected record and person counts."""
    inputs = Inputs(spark, source)
    synced_concepts_df = sync_concepts(inputs.concept, inputs.mappings, settings)
    retargeted_df = previews.find_retargeted_codes(
        inputs.edges, inputs.concept, synced_concepts_df, inputs.mappings, settings
    )
    return previews.join_usage_counts(retargeted_df, inputs.records)
