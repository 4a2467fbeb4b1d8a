"""Purge concept relationships and build edges from the mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.catalog import MAPS_TO, build_validity_columns
from termloom.operators.concepts import (
    filter_unmanaged_concepts,
    filter_managed_concepts,
)
from termloom.operators.joins import (
    expanding_join,
    narrowed,
    precompute_hot_keys,
    skew_join,
)
from termloom.settings import SyncSettings
from termloom.sources.schemas import EDGE


def get_valid_edges(
    edges: DataFrame, label: str, src_col: str = "src", dst_col: str = "dst"
) -> DataFrame:
    """Return the endpoints of valid edges with the given label, aliased to ``src_col`` and ``dst_col``."""
    valid_edges = edges.filter(F.col("relationship_id") == label).filter(
        "invalid_reason IS NULL"
    )
    return valid_edges.selectExpr(
        f"concept_id_1 AS {src_col}", f"concept_id_2 AS {dst_col}"
    )


def join_both_ends(
    edges: DataFrame, lookup: DataFrame, how: str, probe: DataFrame | None = None
) -> DataFrame:
    """Join both edge endpoints to a lookup table with one row per ``concept_id``.

    The lookup's other columns are added twice, with the suffixes ``_1`` and ``_2``. Two equi-joins
    avoid the nested loop join that a single condition on both endpoints would require.
    """
    joined = edges
    for endpoint in (1, 2):
        suffixed = lookup.toDF(*(f"{column}_{endpoint}" for column in lookup.columns))
        joined = skew_join(
            joined,
            suffixed,
            f"concept_id_{endpoint}",
            how,
            probe=edges if probe is None else probe,
        )
    return joined


def purge_owned(
    edges: DataFrame, concept: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Drop edges of any label that have a managed concept at either endpoint."""
    managed_ids = filter_managed_concepts(concept, settings).select("concept_id")
    return join_both_ends(edges, managed_ids, "left_anti").selectExpr(*EDGE)


def purge_dangling(edges: DataFrame, concept: DataFrame) -> DataFrame:
    """Drop edges with an endpoint that is missing from ``concept``."""
    return join_both_ends(edges, concept.select("concept_id"), "left_semi").selectExpr(
        *EDGE
    )


def filter_local_range(edges: DataFrame, settings: SyncSettings) -> DataFrame:
    """Return edges with an endpoint at or above the id floor."""
    return edges.filter(
        f"concept_id_1 >= {settings.id_floor:d} OR concept_id_2 >= {settings.id_floor:d}"
    )


def build_forward_edges(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Build a ``Maps to`` edge from each concept to the target of every mapping row with its vocabulary and code.

    Descriptions and ownership are ignored, and the target concept does not have to exist.
    """
    return _as_edges(
        _join_concepts_to_links(concept, _get_links(mappings, settings)),
        [_forward_edge_struct()],
        settings,
    )


def build_reverse_edges(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Build the reverse of each forward edge, using the configured reverse label."""
    return _as_edges(
        _join_concepts_to_links(concept, _get_links(mappings, settings)),
        [_reverse_edge_struct(settings)],
        settings,
    )


def build_mapping_edges(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings, *extra_cols: str
) -> DataFrame:
    """Build forward and reverse edges from a single join, appending the mapped concept's ``extra_cols``."""
    matches = _join_concepts_to_links(
        concept, _get_links(mappings, settings), *extra_cols
    )
    return _as_edges(
        matches,
        [_forward_edge_struct(), _reverse_edge_struct(settings)],
        settings,
        *extra_cols,
    )


def count_mapping_edges(
    concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Count the ``copies`` of each distinct edge of ``build_mapping_edges`` without generating the duplicates."""
    links = _get_links(mappings, settings)
    link_counts = links.groupBy(*links.columns).agg(F.expr("count(*) AS copies"))
    return _as_edges(
        _join_concepts_to_links(concept, link_counts),
        [_forward_edge_struct(), _reverse_edge_struct(settings)],
        settings,
        "copies",
    )


def rebuild_edges(
    edges: DataFrame, concept: DataFrame, mappings: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Purge managed and dangling edges, then add the mapping edges. ``concept`` must already be synced."""
    # An edge passes both purges if and only if both endpoints are existing, unmanaged concepts.
    unmanaged = filter_unmanaged_concepts(concept, settings)
    precompute_hot_keys(
        edges, ["concept_id_1", "concept_id_2"], unmanaged.select("concept_id")
    )
    retained_edges = purge_dangling(edges, unmanaged)
    return retained_edges.unionByName(build_mapping_edges(concept, mappings, settings))


def flag_purged(
    edges: DataFrame, concept: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Add ``is_purged``, which is true for edges that ``rebuild_edges`` removes before adding the mapping edges."""
    unmanaged = filter_unmanaged_concepts(concept, settings).selectExpr(
        "concept_id", "true AS safe"
    )
    return join_both_ends(edges, unmanaged, "left").selectExpr(
        *EDGE, "safe_1 IS NULL OR safe_2 IS NULL AS is_purged"
    )


def _get_links(mappings: DataFrame, settings: SyncSettings) -> DataFrame:
    links = mappings.filter(
        "source_code IS NOT NULL AND target_concept_id IS NOT NULL"
    ).selectExpr(
        "source_vocabulary_id AS vocabulary_id",
        "source_code AS concept_code",
        "target_concept_id",
    )
    return links.distinct() if settings.one_concept_per_triple else links


def _join_concepts_to_links(
    concept: DataFrame, links: DataFrame, *extra_cols: str
) -> DataFrame:
    join_keys = ["vocabulary_id", "concept_code"]
    candidates = narrowed(concept, links, "vocabulary_id").selectExpr(
        *dict.fromkeys(["concept_id", *join_keys, *extra_cols])
    )
    return expanding_join(candidates, links, join_keys)


def _forward_edge_struct() -> Column:
    return _edge_struct("concept_id", "target_concept_id", MAPS_TO)


def _reverse_edge_struct(settings: SyncSettings) -> Column:
    return _edge_struct("target_concept_id", "concept_id", settings.reverse_label)


def _edge_struct(src_col: str, dst_col: str, label: str) -> Column:
    endpoints = F.expr(f"{src_col} AS concept_id_1"), F.expr(
        f"{dst_col} AS concept_id_2"
    )
    return F.struct(*endpoints, F.lit(label).alias("relationship_id"))


def _as_edges(
    matches: DataFrame,
    edge_structs: list[Column],
    settings: SyncSettings,
    *extra_cols: str,
) -> DataFrame:
    edges = matches.select(F.inline(F.array(*edge_structs)), *extra_cols)
    return edges.withColumns(build_validity_columns(settings)).selectExpr(
        *EDGE, *extra_cols
    )
