"""Standalone jobs for each sync step, using the same table versions the step receives in a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import concepts, relationships, vocabularies
from termloom.settings import DEFAULT_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.warehouse import publish_table, publishing


def next_concept_id(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first id that the next sync can assign to a local concept."""
    return concepts.next_concept_id(Inputs(spark, source).concept, settings)


def assign_concept_ids(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign new concept ids to all mapping rows, ordered by vocabulary, code, description and target."""
    inputs = Inputs(spark, source)
    return concepts.assign_concept_ids(
        inputs.mappings, concepts.get_next_concept_id(inputs.concept, settings)
    )


def vocabulary_prune(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the vocabulary table without the generated rows that no mapping uses."""
    inputs = Inputs(spark, source)
    return vocabularies.prune_vocabularies(inputs.vocabulary, inputs.mappings, settings)


def vocabulary_register(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pruned vocabulary table with a generated row for each unregistered vocabulary."""
    inputs = Inputs(spark, source)
    pruned_df = vocabularies.prune_vocabularies(
        inputs.vocabulary, inputs.mappings, settings
    )
    return vocabularies.register_vocabularies(pruned_df, inputs.mappings, settings)


def concept_stale(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the local concepts that the next sync will delete."""
    inputs = Inputs(spark, source)
    return concepts.find_stale_concepts(inputs.concept, inputs.mappings, settings)


def concept_prune(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the concept table with stale concepts removed."""
    inputs = Inputs(spark, source)
    return concepts.prune_concepts(inputs.concept, inputs.mappings, settings)


def mapping_resolve_targets(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich mappings with their target's domain and class, dropping those whose target is missing or stale."""
    inputs = Inputs(spark, source)
    return concepts.resolve_targets(
        inputs.mappings,
        concepts.prune_concepts(inputs.concept, inputs.mappings, settings),
    )


def concept_inserts(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the concepts that the next sync will insert, with the ids they will be assigned."""
    inputs = Inputs(spark, source)
    required_df = concepts.resolve_required_concepts(
        inputs.concept, inputs.mappings, settings
    )
    return concepts.build_concept_inserts(
        required_df,
        inputs.concept,
        concepts.get_next_concept_id(inputs.concept, settings),
        settings,
    )


def concept_updates(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return updated rows for concepts whose domain or class differs from their target's."""
    inputs = Inputs(spark, source)
    required_df = concepts.resolve_required_concepts(
        inputs.concept, inputs.mappings, settings
    )
    return concepts.build_concept_updates(required_df, inputs.concept, settings)


@publishing
def concept_changeset(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the next sync's inserts, updates and conflicts as ``concept_changes`` without applying them."""
    inputs = Inputs(spark, source)
    changes_df = concepts.concept_changeset(inputs.concept, inputs.mappings, settings)
    return publish_table(changes_df, output, "concept_changes")


def concept_merge(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pruned concept table with the changeset merged in, without publishing it."""
    inputs = Inputs(spark, source)
    return concepts.sync_concepts(inputs.concept, inputs.mappings, settings)


def relationship_forward(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``Maps to`` edges that the next sync will write."""
    inputs = Inputs(spark, source)
    synced_concepts_df = concepts.sync_concepts(
        inputs.concept, inputs.mappings, settings
    )
    return relationships.build_forward_edges(
        synced_concepts_df, inputs.mappings, settings
    )


def relationship_reverse(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reverse edges (target to local concept) that the next sync will write."""
    inputs = Inputs(spark, source)
    synced_concepts_df = concepts.sync_concepts(
        inputs.concept, inputs.mappings, settings
    )
    return relationships.build_reverse_edges(
        synced_concepts_df, inputs.mappings, settings
    )
