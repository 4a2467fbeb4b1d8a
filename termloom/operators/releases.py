"""Merge published vocabulary releases into the concept table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import skew_join
from termloom.operators.links import count_records_by_code
from termloom.sources.schemas import CODE, CONCEPT, LINK

_ATTRIBUTES = [column for column in CONCEPT if column != "concept_id"]
_VERSION = f"struct({', '.join(_ATTRIBUTES)})"


def get_latest_versions(releases: DataFrame) -> DataFrame:
    """Return the most recently released row for each concept id."""
    latest = releases.groupBy("concept_id").agg(
        F.expr(f"max_by({_VERSION}, release_date) AS version")
    )
    return latest.selectExpr("concept_id", "version.*")


def upgrade_concepts(concept: DataFrame, releases: DataFrame) -> DataFrame:
    """Upsert the releases by id. Nothing is deleted."""
    released = get_latest_versions(releases)
    return concept.join(released, "concept_id", "left_anti").unionByName(released)


def merge_releases(concept: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the rows of ``upgrade_concepts`` with a ``merge_action`` of inserted, updated or unchanged."""
    existing = concept.selectExpr("concept_id", f"{_VERSION} AS old")
    released = get_latest_versions(releases).selectExpr(
        "concept_id", f"{_VERSION} AS new"
    )
    action_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN old != new THEN 'updated' ELSE 'unchanged' END"
    return (
        existing.join(released, "concept_id", "full")
        .selectExpr(
            "concept_id",
            "coalesce(new, old) AS version",
            f"{action_sql} AS merge_action",
        )
        .selectExpr("concept_id", "version.*", "merge_action")
    )


def compute_mapping_impact(
    mappings: DataFrame, concept: DataFrame, releases: DataFrame, records: DataFrame
) -> DataFrame:
    """Return links whose target a release adds, makes non-standard or reclassifies, with record counts per code."""
    comparison_sql = "struct(standard_concept, domain_id, concept_class_id)"
    impact_sql = """
        CASE WHEN old IS NULL THEN 'target_added'
             WHEN old.standard_concept = 'S' AND NOT new.standard_concept <=> 'S' THEN 'lost_standard'
             WHEN NOT old.domain_id <=> new.domain_id THEN 'domain_changed'
             WHEN NOT old.concept_class_id <=> new.concept_class_id THEN 'class_changed' END AS impact"""
    affected_targets = (
        releases.groupBy("concept_id")
        .agg(F.expr(f"max_by({comparison_sql}, release_date) AS new"))
        .join(
            concept.selectExpr("concept_id", f"{comparison_sql} AS old"),
            "concept_id",
            "left",
        )
        .selectExpr(
            "concept_id AS target_concept_id",
            impact_sql,
            "old.domain_id AS old_domain_id",
            "new.domain_id AS new_domain_id",
        )
        .filter("impact IS NOT NULL")
    )
    links = skew_join(
        mappings.selectExpr(*LINK), affected_targets, "target_concept_id"
    ).distinct()
    return skew_join(
        links, count_records_by_code(records), CODE, "left", probe=mappings
    ).selectExpr(
        *LINK,
        "impact",
        "old_domain_id",
        "new_domain_id",
        "coalesce(record_count, 0) AS record_count",
    )
