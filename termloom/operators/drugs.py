"""Normalize drug package codes (NDCs) and match them to concepts.

Lookup tables are built on the concept side, so the records are joined only once. Per-code
reports aggregate the records first and normalize only the distinct codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import ndc
from termloom.functions.evaluation import computed_once
from termloom.operators.joins import many_to_many_join, skew_join
from termloom.operators.links import join_standard_targets
from termloom.session import run_concurrently
from termloom.sources.scratch import materialize

NDC_VOCABULARY = "NDC"

# Sentinel epoch days outside the date range, for missing dates and open-ended validity intervals.
_NO_DAY = -(2**40)
_OPEN_START = -(2**39)
_OPEN_END = 2**39


def add_ndc_format(records: DataFrame, column: str = "ndc") -> DataFrame:
    """Add an ``ndc_format`` column with the detected format of each code."""
    return records.withColumn("ndc_format", ndc.ndc_format(column))


def normalize(records: DataFrame, column: str = "ndc") -> DataFrame:
    """Add ``ndc_format`` and the 5-4-2 code with dashes (``ndc_542``) and without (``ndc11``)."""
    normalized = add_ndc_format(records, column).withColumn(
        "ndc11", ndc.to_ndc11(column)
    )
    return normalized.withColumn("ndc_542", ndc.format_with_dashes("ndc11"))


def get_package_concepts(
    concept: DataFrame, *columns: str, vocabulary: str = NDC_VOCABULARY
) -> DataFrame:
    """Select each package concept's code as ``ndc11``, along with ``columns``."""
    packages = concept.filter(F.col("vocabulary_id") == vocabulary).filter(
        "concept_code IS NOT NULL"
    )
    return packages.selectExpr("concept_code AS ndc11", *columns)


def get_min_package_ids(concept: DataFrame) -> DataFrame:
    """Return one ``concept_id`` per ``ndc11``, taking the lowest if a code was reused."""
    return (
        get_package_concepts(concept, "concept_id")
        .groupBy("ndc11")
        .agg(F.expr("min(concept_id) AS concept_id"))
    )


def match_concepts(
    records: DataFrame,
    concept: DataFrame,
    column: str = "ndc",
    vocabulary: str = NDC_VOCABULARY,
) -> DataFrame:
    """Normalize the records and add the id and name of every matching concept. Unmatched records are kept."""
    packages = get_package_concepts(
        concept, "concept_id", "concept_name", vocabulary=vocabulary
    )
    return many_to_many_join(
        normalize(records, column), packages, "ndc11", "left"
    ).selectExpr(
        *(f"`{name}`" for name in records.columns),
        "ndc_format",
        "ndc_542",
        "ndc11",
        "concept_id",
        "concept_name",
    )


def profile_ndc_formats(records: DataFrame) -> DataFrame:
    """Count records and distinct codes per source system, month and format, with each format's share of records."""
    month = F.expr("trunc(dispensed_at::date, 'MONTH') AS month_start")
    return (
        add_ndc_format(records.groupBy("source_system", month, "ndc").count())
        .groupBy("source_system", "month_start", "ndc_format")
        .agg(F.expr("sum(count) AS record_count"), F.expr("count(ndc) AS code_count"))
        .selectExpr(
            "*",
            "record_count / sum(record_count) OVER (PARTITION BY source_system, month_start) format_share",
        )
    )


def count_records_by_ndc(records: DataFrame) -> DataFrame:
    """Return each distinct code with its ``record_count`` and ``ndc_format``."""
    code_counts = records.groupBy("ndc").agg(F.expr("count(*) AS record_count"))
    return code_counts.withColumn("ndc_format", computed_once(ndc.ndc_format("ndc")))


def get_ten_digit_codes(records: DataFrame) -> DataFrame:
    """Return the distinct ten-digit codes without dashes, each with its ``record_count``."""
    return (
        count_records_by_ndc(records.filter("length(ndc) = 10"))
        .filter("ndc_format = 'ambiguous10'")
        .drop("ndc_format")
    )


def resolve_ambiguous(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Resolve each ten-digit code if exactly one of its distinct zero-padded candidates matches a package."""
    candidates = F.array_distinct(
        F.array(
            *(
                ndc.pad_to_ndc11("ndc", ndc_format)
                for ndc_format in ndc.ZERO_PAD_POSITIONS
            )
        )
    )
    return (
        get_ten_digit_codes(records)
        .withColumn("ndc11", F.explode(candidates))
        .join(get_min_package_ids(concept), "ndc11", "left")
        .groupBy("ndc", "record_count")
        .agg(
            F.expr("count(concept_id) AS match_count"),
            F.expr("max_by(ndc11, concept_id) AS ndc11"),
            F.expr("max(concept_id) AS concept_id"),
        )
        .selectExpr(
            "ndc",
            "match_count",
            "CASE match_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status",
            "if(match_count = 1, ndc11, NULL) AS ndc11",
            "if(match_count = 1, concept_id, NULL) AS concept_id",
            "record_count",
        )
    )


def repair_invalid(records: DataFrame, concept: DataFrame) -> DataFrame:
    """Clean and normalize each distinct invalid code. A repair is confirmed only if it matches a known package."""
    status_sql = """
        CASE WHEN concept_id IS NOT NULL THEN 'repaired'
             WHEN ndc11 IS NOT NULL THEN 'unconfirmed'
             ELSE 'beyond_repair' END AS status"""
    invalid_codes = materialize(
        count_records_by_ndc(records)
        .filter("ndc IS NOT NULL AND ndc_format = 'invalid'")
        .withColumn("retyped", ndc.clean_ndc("ndc"))
        .withColumn("ndc11", ndc.to_ndc11("retyped"))
    )
    return skew_join(
        invalid_codes, get_min_package_ids(concept), "ndc11", "left"
    ).selectExpr("ndc", "record_count", "ndc11", "concept_id", status_sql)


def build_unmatched_worklist(records: DataFrame, concept: DataFrame) -> DataFrame:
    """List normalized codes that match no package, with a summary of packages for the same labeler and product."""
    packages = get_package_concepts(concept, "concept_id").filter("length(ndc11) = 11")
    siblings = packages.groupBy(F.expr("left(ndc11, 9) AS product")).agg(
        F.expr("count(*) AS sibling_count"),
        F.expr("min(concept_id) AS sibling_concept_id"),
    )
    return (
        records.groupBy("ndc")
        .agg(F.expr("count(*) AS uses"), F.expr("max(dispensed_at) AS latest"))
        .withColumn("ndc11", computed_once(ndc.to_ndc11("ndc")))
        .filter("ndc11 IS NOT NULL")
        .groupBy("ndc11")
        .agg(
            F.expr("sum(uses) AS record_count"),
            F.expr("count(*) AS spelling_count"),
            F.expr("max(latest)::date AS last_dispensed"),
        )
        .join(packages.select("ndc11").distinct(), "ndc11", "left_anti")
        .selectExpr("*", "left(ndc11, 9) AS product")
        .join(siblings, "product", "left")
        .drop("product")
        .fillna(0, ["sibling_count"])
    )


def build_package_timeline(concept: DataFrame) -> DataFrame:
    """Return each code's validity boundaries, with the ``source_concept_id`` and ``in_date`` effective from each.

    Picks the highest concept id valid on that day, falling back to the highest id for the code. Each
    code's boundaries are indexed, and ranges of 1, 2, 4, ... of them form the nodes of a segment tree.
    A validity interval is stored in at most two nodes per level and each boundary queries one node
    per level, so k intervals produce O(k log k) rows.
    """
    intervals = materialize(
        get_package_concepts(
            concept,
            "concept_id",
            f"coalesce(unix_date(valid_start_date)::bigint, {_OPEN_START}) AS first_day",
            f"coalesce(unix_date(valid_end_date)::bigint + 1, {_OPEN_END}) AS day_after",
        )
        .groupBy("ndc11", "first_day", "day_after")
        .agg(F.expr("max(concept_id) AS concept_id"))
    )
    endpoints_sql = f"posexplode(array(first_day, day_after, {_NO_DAY})) AS (side, day)"
    endpoints = intervals.selectExpr("ndc11", "concept_id", endpoints_sql)
    # Window partitions are bounded: each code has at most one row per calendar day.
    boundaries = (
        endpoints.groupBy("ndc11", "day")
        .agg(F.expr("max(concept_id) AS highest"))
        .selectExpr(
            "ndc11",
            "day",
            "row_number() OVER (PARTITION BY ndc11 ORDER BY day) - 1 AS turn",
            "sequence(0, int(log2(count(*) OVER (PARTITION BY ndc11)))) AS levels",
            "max(highest) OVER (PARTITION BY ndc11) AS highest",
        )
    )
    first_node = "shiftright(low + shiftleft(1, level) - 1, level)"
    last_node = "shiftright(high, level) - 1"
    segment_tree = (
        skew_join(endpoints.filter("side < 2"), boundaries, ["ndc11", "day"])
        .groupBy("ndc11", "concept_id", "levels")
        .agg(
            F.expr("max(turn) FILTER (WHERE side = 0) AS low"),
            F.expr("max(turn) FILTER (WHERE side = 1) AS high"),
        )
        .selectExpr("*", "explode(levels) AS level")
        .filter(f"{first_node} <= {last_node}")
        .selectExpr(
            "ndc11",
            "concept_id",
            "level",
            f"explode(array({first_node}, {last_node})) AS node",
        )
        .groupBy("ndc11", "level", "node")
        .agg(F.expr("max(concept_id) AS valid"))
    )
    return (
        boundaries.selectExpr("*", "explode(levels) AS level")
        .selectExpr("*", "shiftright(turn, level) AS node")
        .join(segment_tree, ["ndc11", "level", "node"], "left")
        .groupBy("ndc11", "day")
        .agg(
            F.expr("coalesce(max(valid), max(highest)) AS source_concept_id"),
            F.expr("count(valid) > 0 AS in_date"),
        )
    )


def resolve_packages_as_of(code_days: DataFrame, concept: DataFrame) -> DataFrame:
    """As-of join each distinct ``ndc11`` and ``day`` to the package timeline, dropping unknown codes."""
    timeline = build_package_timeline(concept).selectExpr(
        "ndc11", "day", "struct(source_concept_id, in_date) AS entry"
    )
    as_of_sql = "last(entry, true) OVER (PARTITION BY ndc11 ORDER BY day, entry IS NULL ROWS UNBOUNDED PRECEDING)"
    return (
        timeline.unionByName(
            code_days.select("ndc11", "day").dropna().distinct(),
            allowMissingColumns=True,
        )
        .selectExpr("*", f"{as_of_sql} AS meant")
        .filter("entry IS NULL AND meant IS NOT NULL")
        .select("ndc11", "day", "meant.*")
    )


def standardize(records: DataFrame, concept: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per record and standard drug, resolving the package as of the dispensing date.

    Each (code, day) pair is resolved once, so the join fans out only to the rows in the output.
    """
    package_ids = get_package_concepts(concept, "concept_id AS source_concept_id").drop(
        "ndc11"
    )
    epoch_day_sql = f"coalesce(unix_date(dispensed_at::date)::bigint, {_NO_DAY})"
    keyed_records = records.withColumns(
        {"ndc11": ndc.to_ndc11("ndc"), "day": F.expr(epoch_day_sql)}
    )
    resolved_packages, targets = run_concurrently(
        records.sparkSession,
        [
            lambda: materialize(resolve_packages_as_of(keyed_records, concept)),
            lambda: materialize(
                join_standard_targets(package_ids, concept, edges).distinct()
            ),
        ],
    )
    # Each package has at most one row per calendar day, so neither side of this join has a hot key.
    drug_lookup = resolved_packages.join(targets, "source_concept_id", "left")
    return skew_join(keyed_records, drug_lookup, ["ndc11", "day"], "left").selectExpr(
        *records.columns,
        "ndc11",
        "coalesce(source_concept_id, 0) AS source_concept_id",
        "coalesce(in_date, false) AS in_date",
        "coalesce(target_concept_id, 0) AS drug_concept_id",
    )
