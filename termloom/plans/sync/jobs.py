"""Jobs that sync the catalog, or one of its tables, and publish the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termloom.operators import concepts, relationships, summaries
from termloom.operators.vocabularies import sync_vocabularies
from termloom.plans.sync.run import SyncRun
from termloom.settings import DEFAULT_SETTINGS, SAFE_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import EDGE_KEY
from termloom.sources.warehouse import Warehouse, open_output, publish_table, publishing

log = logging.getLogger(__name__)


@publishing
def sync_all(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sync the vocabulary, concept and relationship tables with the full mapping table.

    The mapping table is the source of truth: entries missing from it are deleted. The three tables and
    ``concept_changes`` are published together and can be the source of the next run. The job is
    idempotent: calling it again resumes an interrupted run and leaves a completed run unchanged.

    Returns each owned concept with its targets and vocabulary version.
    """
    run = SyncRun.of_stored_tables(
        Inputs(spark, source), open_output(spark, output), settings
    )
    return summaries.get_owned_mappings(run.finish(), settings)


@publishing
def sync_with_safe_settings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = SAFE_SETTINGS,
) -> DataFrame:
    """Run a full sync with a literal prefix, reserved ids and one concept per (vocabulary, code, description).

    Returns the edges added by the run, each with the code and domain of its local concept.
    """
    run = SyncRun.of_stored_tables(
        Inputs(spark, source), open_output(spark, output), settings
    )
    concept_cols = ["vocabulary_id", "concept_code", "domain_id"]
    return relationships.build_mapping_edges(
        run.finish().concept, run.mappings, settings, *concept_cols
    ).select(*EDGE_KEY, *concept_cols)


@publishing
def sync_keep_hand_made_edges(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a full sync, preserving manually curated edges on local concepts.

    If a concept is renumbered, its manual edges are remapped to its successor. Returns the preserved edges.
    """
    warehouse = open_output(spark, output)
    SyncRun.of_stored_tables(
        Inputs(spark, source), warehouse, settings, keep_hand_made_edges=True
    ).finish()
    return warehouse.read("hand_made_edges")


@publishing
def sync_resume_after_stop(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Simulate failure recovery by stopping a sync after its concepts are staged and then restarting it.

    The attempts share only the output directory. The second completes and publishes the run, and
    the third is a no-op. Returns each published local concept with its outgoing and incoming
    edge counts.
    """
    location = open_output(spark, output).location

    def create_attempt() -> SyncRun:
        return SyncRun.of_stored_tables(
            Inputs(spark, source), Warehouse(spark, location), settings
        )

    create_attempt().write_concepts()
    create_attempt().finish()
    return summaries.local_concept_degrees(create_attempt().finish(), settings)


@publishing
def release_upgrade_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge pending vocabulary releases, sync the mappings against them and publish in a single commit.

    Returns each owned concept with its total and standard target counts.
    """
    run = SyncRun.of_stored_tables(
        Inputs(spark, source), open_output(spark, output), settings, with_releases=True
    )
    return summaries.count_owned_concept_targets(run.finish(), settings)


@publishing
def vocabulary_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop generated vocabularies that no mapping uses, register the new ones and publish ``vocabulary``."""
    inputs = Inputs(spark, source)
    return publish_table(
        sync_vocabularies(inputs.vocabulary, inputs.mappings, settings),
        output,
        "vocabulary",
    )


@publishing
def concept_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Delete, insert and update local concepts to match the mappings, and publish ``concept``.

    A concept whose targets produce conflicting updates is left unchanged. Those updates are
    published alongside it in ``concept_conflicts``.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    retained_df = concepts.get_retained_concepts(
        inputs.concept, inputs.mappings, settings
    )
    changes_df = concepts.concept_changeset(
        inputs.concept, inputs.mappings, settings, retained_df
    )
    observation = Observation()
    warehouse.publish(
        concept=concepts.merge_concepts(retained_df, changes_df),
        concept_conflicts=changes_df.filter("change_kind = 'conflict'").observe(
            observation, F.expr("count(*) AS conflicts")
        ),
    )
    if conflict_count := observation.get["conflicts"]:
        log.warning(
            "%d conflicting updates were left out; see concept_conflicts in %s",
            conflict_count,
            warehouse.location,
        )
    return warehouse.read("concept")


@publishing
def relationship_rebuild(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Delete local and dangling edges, then write forward and reverse edges for every mapping.

    The edges reference the synced concepts, so ``concept`` is published with ``concept_relationship``.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    staged_concepts = warehouse.stage(
        "concept", concepts.sync_concepts(inputs.concept, inputs.mappings, settings)
    )
    edges_df = relationships.rebuild_edges(
        inputs.edges, warehouse.load(staged_concepts), inputs.mappings, settings
    )
    warehouse.publish(concept=staged_concepts, concept_relationship=edges_df)
    return warehouse.read("concept_relationship")
