"""Deduplicate and normalize the mapping table so a sync avoids duplicates and unnecessary id reassignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import is_blank
from termloom.operators.concepts import (
    CONCEPT_KEY_COLUMNS,
    filter_to_mapped_vocabularies,
)
from termloom.operators.joins import skew_join
from termloom.sources.schemas import CODE, LINK, MAPPING


def clean_mappings(mappings: DataFrame, concept: DataFrame) -> DataFrame:
    """Deduplicate mappings by code and target, with one description per code and the original ``row_count``.

    An existing concept name is kept if it matches a description ignoring case and whitespace, so a
    cosmetic edit doesn't change the concept id. Otherwise the most frequent description is used (ties go
    to the first in sort order), or the code itself if all are blank. ``description_source`` records the
    choice. Rows with a null code are dropped; a null target is kept only if the code has no other target.
    """
    mappings_with_code = mappings.filter("source_code IS NOT NULL")
    description_counts = mappings_with_code.groupBy(
        *CODE, F.expr("source_code_description AS text")
    ).agg(
        F.expr("count(*) AS count"),
        F.expr("bool_or(target_concept_id IS NOT NULL) AS has_target"),
    )
    existing_names = (
        filter_to_mapped_vocabularies(concept, mappings)
        .withColumnsRenamed(dict(zip(CONCEPT_KEY_COLUMNS, [*CODE, "text"])))
        .groupBy(*CODE, _normalized_text())
        .agg(F.expr("min(struct(concept_id, text)) AS stored"))
    )
    preferred_descriptions = (
        description_counts.select(
            "*", _normalized_text(), is_blank("text").alias("is_blank")
        )
        .join(existing_names, [*CODE, "gist"], "left")
        .groupBy(*CODE)
        .agg(
            F.expr("(min(stored) FILTER (WHERE NOT is_blank)).text AS stored"),
            F.expr(
                "(min(struct(-count, text)) FILTER (WHERE NOT is_blank)).text AS usual"
            ),
            F.expr("bool_or(has_target) AS has_target"),
        )
    )
    link_counts = mappings_with_code.groupBy(*LINK).agg(F.expr("count(*) AS row_count"))
    source_expr = "CASE WHEN stored IS NOT NULL THEN 'concept' WHEN usual IS NOT NULL THEN 'mapping' ELSE 'code' END"
    return (
        skew_join(link_counts, preferred_descriptions, CODE, probe=mappings_with_code)
        .filter("target_concept_id IS NOT NULL OR NOT has_target")
        .withColumn(
            "source_code_description", F.coalesce("stored", "usual", "source_code")
        )
        .selectExpr(*MAPPING, "row_count", f"{source_expr} AS description_source")
    )


def _normalized_text() -> Column:
    return F.expr(r"lower(translate(text, ' \t\r\n', '')) AS gist")
