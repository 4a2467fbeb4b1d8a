"""Jobs that validate, aggregate, adopt and contribute shared mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import submissions
from termloom.sources.inputs import Inputs, Source
from termloom.sources.warehouse import open_output, publish_table, publishing


@publishing
def mapping_submission_check(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate that each submission has a source value and a standard concept.

    Publishes ``accepted_submissions`` and ``rejected_submissions``, both with all columns.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    validated_df = submissions.check_submissions(inputs.submissions, inputs.concept)
    staged_tables = warehouse.stage_split(
        "checked_submissions",
        validated_df,
        F.expr("if(status = 'ok', 'accepted_submissions', 'rejected_submissions')"),
        {
            "accepted_submissions": validated_df.columns,
            "rejected_submissions": validated_df.columns,
        },
    )
    warehouse.commit(staged_tables)
    accepted_df, rejected_df = map(warehouse.read, staged_tables)
    return accepted_df.union(rejected_df).selectExpr(
        "submission_id", "source_value", "concept_id", "status"
    )


@publishing
def submission_consensus(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``mapping_knowledge_base``: for each source value, the standard concept that most sites chose."""
    inputs = Inputs(spark, source)
    return publish_table(
        submissions.consensus(inputs.submissions, inputs.concept),
        output,
        "mapping_knowledge_base",
    )


def submission_site_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often each pair of sites maps the same source value to the same concept."""
    inputs = Inputs(spark, source)
    return submissions.site_agreement(inputs.submissions, inputs.concept)


def submission_site_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per site, how many submissions are valid and how many populate the optional fields."""
    inputs = Inputs(spark, source)
    return submissions.site_scorecard(inputs.submissions, inputs.concept)


@publishing
def submission_adopt_mappings(
    spark: SparkSession, source: Source, output: str | None = None, min_votes: int = 2
) -> DataFrame:
    """Add consensus mappings from other sites for codes missing from the mapping table.

    Publishes ``source_to_concept_map`` with the new rows appended, and returns the new rows.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    consensus_df = submissions.settled_values(
        inputs.submissions, inputs.concept, min_votes
    )
    staged_mappings = warehouse.stage(
        "adopted_mappings",
        submissions.adopted_mappings(consensus_df, inputs.local_codes, inputs.mappings),
    )
    combined_df = inputs.mappings.unionByName(
        warehouse.load(staged_mappings).drop("vote_count")
    )
    warehouse.publish(
        source_to_concept_map=combined_df, adopted_mappings=staged_mappings
    )
    return warehouse.read("adopted_mappings")


@publishing
def mapping_contribution_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export this site's mappings as ``contribution`` for other sites, with usage counts but no person-level data."""
    inputs = Inputs(spark, source)
    contribution_df = submissions.contribution(
        inputs.mappings, inputs.concept, inputs.records
    )
    return publish_table(contribution_df, output, "contribution")
