"""Shared lookups for standard concepts, mapped codes and code usage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import MAPS_TO
from termloom.operators.joins import skew_join
from termloom.operators.relationships import get_valid_edges
from termloom.sources.schemas import CODE, LINK

HAS_CODE = "source_vocabulary_id IS NOT NULL AND source_code IS NOT NULL"


def get_standard_concepts(
    concept: DataFrame, id_column: str = "concept_id", *columns: str
) -> DataFrame:
    """Return the standard concept ids, aliased as ``id_column``, with any additional ``columns``."""
    return concept.filter("standard_concept = 'S'").selectExpr(
        f"concept_id AS {id_column}", *columns
    )


def get_concept_codes(concept: DataFrame, id_column: str = "concept_id") -> DataFrame:
    """Return non-null concept codes under the mapping table's column names, with the concept id as ``id_column``."""
    return concept.filter("concept_code IS NOT NULL").selectExpr(
        f"concept_id AS {id_column}",
        "vocabulary_id AS source_vocabulary_id",
        "concept_code AS source_code",
    )


def filter_usable_mappings(mappings: DataFrame) -> DataFrame:
    """Keep mappings that have a code and a target. Target 0 means "no matching concept" and is excluded."""
    return mappings.filter(f"{HAS_CODE} AND target_concept_id != 0")


def code_links(mappings: DataFrame) -> DataFrame:
    """Return the distinct (code, target) pairs of the usable mappings."""
    return filter_usable_mappings(mappings).selectExpr(*LINK).distinct()


def get_mapped_codes(mappings: DataFrame) -> DataFrame:
    """Return the distinct codes of the usable mappings, with an ``is_mapped`` flag for use after a left join."""
    return (
        filter_usable_mappings(mappings)
        .selectExpr(*CODE)
        .distinct()
        .selectExpr("*", "true AS is_mapped")
    )


def get_standard_links(
    mappings: DataFrame, concept: DataFrame, *target_columns: str
) -> DataFrame:
    """Return the distinct (code, target) pairs whose target is a standard concept, with its ``target_columns``."""
    targets = get_standard_concepts(concept, "target_concept_id", *target_columns)
    links = skew_join(
        mappings.filter(HAS_CODE).selectExpr(*LINK), targets, "target_concept_id"
    )
    return links.selectExpr(*LINK, *target_columns).distinct()


def join_standard_targets(
    sources: DataFrame, concept: DataFrame, edges: DataFrame, *target_columns: str
) -> DataFrame:
    """Join ``sources``, unique on ``source_concept_id``, to their standard targets via valid ``Maps to`` edges."""
    maps_to_edges = get_valid_edges(
        edges, MAPS_TO, "source_concept_id", "target_concept_id"
    )
    targets = get_standard_concepts(concept, "target_concept_id", *target_columns)
    return skew_join(
        skew_join(maps_to_edges, sources, "source_concept_id"),
        targets,
        "target_concept_id",
        probe=maps_to_edges,
    )


def count_records_by_code(records: DataFrame) -> DataFrame:
    """Return the ``record_count`` per code. Map-side aggregation reduces hot codes before any join."""
    return (
        records.filter(HAS_CODE).groupBy(*CODE).agg(F.expr("count(*) AS record_count"))
    )
