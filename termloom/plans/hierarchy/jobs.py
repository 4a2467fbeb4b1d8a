"""Jobs that recursively traverse the catalog's relationship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import hierarchy
from termloom.settings import DEFAULT_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import LOCAL_CODE
from termloom.sources.warehouse import open_output, publish_table, publishing


def mapping_chain_resolve(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve mappings that target local, billing or retired concepts to a standard concept."""
    inputs = Inputs(spark, source)
    return hierarchy.resolve_chains(inputs.mappings, inputs.concept, inputs.edges)


@publishing
def retired_target_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remap retired targets to their current replacements, following replacement chains of any length.

    Publishes the repaired ``source_to_concept_map``, ``mappings_to_review`` (mappings with no replacement
    or more than one) and ``target_repairs``. Returns ``target_repairs``: every row with its repair status.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    staged_repairs = warehouse.stage(
        "target_repairs",
        hierarchy.repair_retired_targets(inputs.mappings, inputs.concept, inputs.edges),
    )
    repairs_df = warehouse.load(staged_repairs)
    warehouse.publish(
        source_to_concept_map=repairs_df.selectExpr(
            *LOCAL_CODE, "new_target_concept_id AS target_concept_id"
        ),
        mappings_to_review=repairs_df.filter(
            "status IN ('ambiguous', 'no_replacement')"
        ).drop("new_target_concept_id"),
        target_repairs=staged_repairs,
    )
    return repairs_df


def mapping_components(
    spark: SparkSession, source: Source, settings: SyncSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the mapping graph's connected components; each must be reviewed as a unit when a mapping changes."""
    return hierarchy.find_mapping_components(Inputs(spark, source).edges, settings)


def relationship_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find concepts that are part of a cycle of mapping, replacement or hierarchy edges."""
    return hierarchy.find_cycles(Inputs(spark, source).edges)


@publishing
def concept_ancestors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``concept_ancestor`` so that queries for a concept can include all of its descendants."""
    inputs = Inputs(spark, source)
    return publish_table(
        hierarchy.get_ancestors(inputs.concept, inputs.edges),
        output,
        "concept_ancestor",
    )


def descendant_record_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count records and persons per concept, including its descendants, to show the site's data coverage."""
    inputs = Inputs(spark, source)
    return hierarchy.descendant_counts(
        inputs.records, inputs.mappings, inputs.concept, inputs.edges
    )


def drug_ingredient_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up dispensing records from raw package codes to drug ingredients, by month."""
    inputs = Inputs(spark, source)
    return hierarchy.ingredient_rollup(
        inputs.drug_records, inputs.concept, inputs.edges
    )


@publishing
def drug_eras(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_gap_days: int = 30,
) -> DataFrame:
    """Publish ``drug_era``: each person's periods of continuous exposure to each drug ingredient."""
    inputs = Inputs(spark, source)
    eras_df = hierarchy.build_ingredient_eras(
        inputs.drug_records, inputs.concept, inputs.edges, max_gap_days
    )
    return publish_table(eras_df, output, "drug_era")
