"""Jobs that process drug package codes (NDC) in dispensing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import drugs
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import DRUG_RECORD
from termloom.sources.warehouse import publish_table, publishing

ORDER_LINE = ["order_id", "line_number"]


def ndc_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Detect each record's NDC format, which determines the segment to zero-pad."""
    return drugs.add_ndc_format(Inputs(spark, source).drug_records).selectExpr(
        *ORDER_LINE, "ndc", "ndc_format"
    )


def ndc_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each record's code to the 5-4-2 format, with and without dashes."""
    normalized = drugs.normalize(Inputs(spark, source).drug_records)
    return normalized.selectExpr(*ORDER_LINE, "ndc", "ndc_format", "ndc_542", "ndc11")


@publishing
def ndc_match_concepts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    code_column: str = "ndc",
    vocabulary: str = drugs.NDC_VOCABULARY,
) -> DataFrame:
    """Convert all records' codes to eleven digits, match them to concepts and publish ``matched_drug_records``.

    Unmatched records are kept, and a code that matches two concepts produces two rows.
    """
    inputs = Inputs(spark, source)
    schema = {
        code_column if name == "ndc" else name: data_type
        for name, data_type in DRUG_RECORD.items()
    }
    records = inputs.read("drug_records", schema, required=[code_column])
    matched = drugs.match_concepts(records, inputs.concept, code_column, vocabulary)
    return publish_table(matched, output, "matched_drug_records").selectExpr(
        *ORDER_LINE,
        f"`{code_column}`",
        "ndc_format",
        "ndc11",
        "concept_id",
        "concept_name",
    )


def ndc_format_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile NDC formats by feed and month to find feeds whose codes can't be converted."""
    return drugs.profile_ndc_formats(Inputs(spark, source).drug_records)


def ndc_ambiguous_resolve(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve ten-digit codes without dashes by looking up each zero-padded candidate in the vocabulary."""
    inputs = Inputs(spark, source)
    return drugs.resolve_ambiguous(inputs.drug_records, inputs.concept)


def ndc_invalid_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Repair invalid codes with typos, such as spaces, non-standard dashes or the letter O instead of a zero."""
    inputs = Inputs(spark, source)
    return drugs.repair_invalid(inputs.drug_records, inputs.concept)


def ndc_unmatched_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List well-formed codes missing from the vocabulary, with another package of the same product as a fallback."""
    inputs = Inputs(spark, source)
    return drugs.build_unmatched_worklist(inputs.drug_records, inputs.concept)


@publishing
def drug_record_standardize(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Map the records' raw codes to standard drug concepts, disambiguating reused codes by date.

    The published table ``standard_drug_records`` keeps all input columns.
    """
    inputs = Inputs(spark, source)
    standardized = drugs.standardize(inputs.drug_records, inputs.concept, inputs.edges)
    return publish_table(standardized, output, "standard_drug_records").selectExpr(
        *ORDER_LINE, "ndc11", "source_concept_id", "in_date", "drug_concept_id"
    )
