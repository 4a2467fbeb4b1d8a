"""Jobs that audit, repair, upgrade and export the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import audits, relationships, releases, repairs
from termloom.operators.catalog import Catalog
from termloom.settings import DEFAULT_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import CONCEPT
from termloom.sources.text_files import read_tab_separated, write_tab_separated
from termloom.sources.warehouse import (
    open_output,
    publish_table,
    publish_with_report,
    publishing,
)


@publishing
def relationship_purge_owned(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish ``concept_relationship`` without the edges that reference a managed concept."""
    inputs = Inputs(spark, source)
    retained_edges = relationships.purge_owned(inputs.edges, inputs.concept, settings)
    return publish_table(retained_edges, output, "concept_relationship")


@publishing
def relationship_purge_dangling(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``concept_relationship`` without the edges that reference a missing concept."""
    inputs = Inputs(spark, source)
    return publish_table(
        relationships.purge_dangling(inputs.edges, inputs.concept),
        output,
        "concept_relationship",
    )


def relationship_local_range(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the edges with an endpoint in the id range reserved for local concepts."""
    return relationships.filter_local_range(Inputs(spark, source).edges, settings)


def relationship_missing_reverse(spark: SparkSession, source: Source) -> DataFrame:
    """Build the missing reverse of each edge that exists in one direction only."""
    return repairs.find_missing_reverse_edges(Inputs(spark, source).edges)


@publishing
def duplicate_concept_collapse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate local concepts by vocabulary, code and name, then remap and deduplicate the edges.

    Publishes ``concept``, ``concept_relationship`` and ``folded_concepts``, which maps each removed id to
    its survivor for downstream tables. Returns ``folded_edges``: the edges with their input row counts.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    staged_duplicates = warehouse.stage(
        "folded_concepts", repairs.find_duplicate_concepts(inputs.concept, settings)
    )
    duplicates = warehouse.load(staged_duplicates)
    return publish_with_report(
        warehouse,
        "concept_relationship",
        "folded_edges",
        repairs.remap_and_deduplicate_edges(inputs.edges, duplicates),
        concept=inputs.concept.join(duplicates, "concept_id", "left_anti"),
        folded_concepts=staged_duplicates,
    )


def catalog_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Check the keys and referential integrity of the four tables, before or after a sync."""
    inputs = Inputs(spark, source)
    return audits.audit_integrity(Catalog.load(inputs.read), inputs.mappings)


def ownership_audit(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether marker and prefix agree on each vocabulary's ownership, and what a sync would delete from it."""
    inputs = Inputs(spark, source)
    return audits.audit_vocabulary_ownership(
        inputs.vocabulary, inputs.concept, inputs.mappings, settings
    )


@publishing
def concept_release_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the pending releases into ``concept`` by id; ``merged_concepts`` also has each row's ``merge_action``."""
    inputs = Inputs(spark, source)
    merged = releases.merge_releases(inputs.concept, inputs.releases)
    return publish_with_report(
        open_output(spark, output), "concept", "merged_concepts", merged
    )


def release_mapping_impact(spark: SparkSession, source: Source) -> DataFrame:
    """List mappings whose targets the pending releases add, make non-standard or reclassify, with record counts."""
    inputs = Inputs(spark, source)
    return releases.compute_mapping_impact(
        inputs.mappings, inputs.concept, inputs.releases, inputs.records
    )


@publishing
def concept_files_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the concepts as tab-separated files partitioned by vocabulary, then read them back.

    ``output`` must not exist yet.
    """
    write_tab_separated(
        Inputs(spark, source).concept, output, folder_by="vocabulary_id"
    )
    return read_tab_separated(spark, output, CONCEPT)
