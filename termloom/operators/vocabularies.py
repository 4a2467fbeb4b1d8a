"""Sync the vocabulary table with the mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.settings import SyncSettings, default_run_date


def prune_vocabularies(
    vocabulary: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Drop rows that have the sync's marker and aren't referenced by any mapping. Keep all other rows."""
    used = _get_used_vocabularies(mappings).withColumn("is_used", F.lit(True))
    is_generated = F.col("vocabulary_reference").eqNullSafe(settings.marker)
    return (
        vocabulary.join(used, "vocabulary_id", "left")
        .filter(~is_generated | F.col("is_used"))
        .drop("is_used")
    )


def register_vocabularies(
    vocabulary: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Add a row for each vocabulary in the mappings, unless a row already has it as both id and name.

    A manually renamed vocabulary therefore gets a second row; later runs add no more.
    """
    return vocabulary.unionByName(_build_missing_rows(vocabulary, mappings, settings))


def sync_vocabularies(
    vocabulary: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Prune and register vocabularies. Pruning keeps ids that are in use, so the two steps are independent."""
    return prune_vocabularies(vocabulary, mappings, settings).unionByName(
        _build_missing_rows(vocabulary, mappings, settings)
    )


def _build_missing_rows(
    vocabulary: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    registered = vocabulary.filter("vocabulary_name = vocabulary_id").selectExpr(
        "vocabulary_id", "true AS is_known"
    )
    # Avoid an anti join: Spark may push it below the aggregate and shuffle all mappings by vocabulary.
    missing = (
        _get_used_vocabularies(mappings)
        .join(registered, "vocabulary_id", "left")
        .filter("is_known IS NULL")
    )
    return missing.select(
        "vocabulary_id",
        F.expr("vocabulary_id AS vocabulary_name"),
        F.lit(settings.marker).alias("vocabulary_reference"),
        F.lit((settings.run_date or default_run_date()).isoformat()).alias(
            "vocabulary_version"
        ),
        F.expr("0L AS vocabulary_concept_id"),
    )


def _get_used_vocabularies(mappings: DataFrame) -> DataFrame:
    return (
        mappings.selectExpr("source_vocabulary_id AS vocabulary_id")
        .filter("vocabulary_id IS NOT NULL")
        .distinct()
    )
