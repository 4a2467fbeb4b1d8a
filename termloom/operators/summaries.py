"""Denormalized summary views of a synced catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import MAPS_TO
from termloom.operators.catalog import Catalog
from termloom.operators.concepts import filter_managed_concepts
from termloom.operators.joins import skew_join
from termloom.settings import SyncSettings


def get_owned_mappings(catalog: Catalog, settings: SyncSettings) -> DataFrame:
    """Return one row per combination of managed concept, outgoing ``Maps to`` edge and matching vocabulary row."""
    managed = filter_managed_concepts(catalog.concept, settings).selectExpr(
        "concept_id", "vocabulary_id", "concept_code", "domain_id"
    )
    mapped = skew_join(_get_mapping_targets(catalog.edges), managed, "concept_id")
    versions = catalog.vocabulary.selectExpr("vocabulary_id", "vocabulary_version")
    return skew_join(mapped, versions, "vocabulary_id", probe=managed).selectExpr(
        "vocabulary_id",
        "vocabulary_version",
        "concept_code",
        "concept_id",
        "domain_id",
        "target_concept_id",
    )


def local_concept_degrees(catalog: Catalog, settings: SyncSettings) -> DataFrame:
    """Return the out-degree and in-degree of each concept in the local id range, across all edge labels."""
    is_local = f"concept_id >= {settings.id_floor:d}"
    degrees = (
        catalog.edges.selectExpr(
            "stack(2, concept_id_1, true, concept_id_2, false) AS (concept_id, leaves)"
        )
        .filter(is_local)
        .groupBy("concept_id")
        .agg(
            F.expr("count_if(leaves) AS edges_out"),
            F.expr("count_if(NOT leaves) AS edges_in"),
        )
    )
    local_concepts = catalog.concept.filter(is_local).selectExpr(
        "concept_id", "vocabulary_id", "concept_code", "concept_name"
    )
    return local_concepts.join(degrees, "concept_id", "left").fillna(
        0, ["edges_out", "edges_in"]
    )


def count_owned_concept_targets(catalog: Catalog, settings: SyncSettings) -> DataFrame:
    """Count each managed concept's distinct targets and how many of them are standard."""
    targets = _get_mapping_targets(catalog.edges)
    standard_concepts = catalog.concept.filter("standard_concept = 'S'").selectExpr(
        "concept_id AS target_concept_id", "true AS is_standard"
    )
    counts = (
        skew_join(
            targets.distinct(),
            standard_concepts,
            "target_concept_id",
            "left",
            probe=targets,
        )
        .groupBy("concept_id")
        .agg(
            F.expr("count(*) AS target_count"),
            F.expr("count(is_standard) AS standard_target_count"),
        )
    )
    managed = filter_managed_concepts(catalog.concept, settings).selectExpr(
        "concept_id",
        "vocabulary_id",
        "concept_code",
        "concept_name",
        "domain_id",
        "concept_class_id",
    )
    return managed.join(counts, "concept_id", "left").fillna(
        0, ["target_count", "standard_target_count"]
    )


def with_edge_count(concept: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``edge_count``: the number of outgoing ``Maps to`` edges per concept, including duplicates."""
    counts = (
        _get_mapping_targets(edges)
        .groupBy("concept_id")
        .agg(F.expr("count(*) AS edge_count"))
    )
    return concept.join(counts, "concept_id", "left").fillna(0, ["edge_count"])


def _get_mapping_targets(edges: DataFrame) -> DataFrame:
    return edges.filter(f"relationship_id = '{MAPS_TO}'").selectExpr(
        "concept_id_1 AS concept_id", "concept_id_2 AS target_concept_id"
    )


def build_vocabulary_overview(catalog: Catalog, run_date: date) -> DataFrame:
    """Count rows, rows dated ``run_date``, concepts and edges per vocabulary that is registered or has concepts."""
    degrees = (
        catalog.edges.selectExpr(
            "stack(2, concept_id_1, true, concept_id_2, false) AS (concept_id, leaves)"
        )
        .groupBy("concept_id")
        .agg(
            F.expr("count_if(leaves) AS leaving"),
            F.expr("count_if(NOT leaves) AS arriving"),
        )
    )
    concepts = catalog.concept.select("vocabulary_id", "concept_id").join(
        degrees, "concept_id", "left"
    )
    registered = catalog.vocabulary.selectExpr(
        "vocabulary_id", f"vocabulary_version <=> '{run_date}' AS is_of_today"
    )
    return (
        concepts.unionByName(registered, allowMissingColumns=True)
        .groupBy("vocabulary_id")
        .agg(
            F.expr("count(is_of_today) AS vocabulary_rows"),
            F.expr("count_if(is_of_today) AS rows_dated_today"),
            F.expr("count(concept_id) AS concept_count"),
            F.expr("max(concept_id) AS max_concept_id"),
            F.expr("coalesce(sum(leaving), 0) AS edges_out"),
            F.expr("coalesce(sum(arriving), 0) AS edges_in"),
        )
    )
