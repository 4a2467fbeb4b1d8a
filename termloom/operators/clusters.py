"""Cluster unmapped local codes by description similarity to find synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.graph import connected_components
from termloom.operators.joins import anti_join, skew_join
from termloom.operators.links import HAS_CODE, get_mapped_codes
from termloom.operators.text_match import similar_texts, term_vectors, with_terms
from termloom.sources.schemas import CODE
from termloom.sources.scratch import materialize

# Description words that carry no information about a code's meaning.
PLACEHOLDER_WORDS = [
    "a",
    "comment",
    "misc",
    "miscellaneous",
    "n",
    "na",
    "none",
    "null",
    "other",
    "see",
    "unknown",
]


def cluster_unmapped_codes(
    local_codes: DataFrame, mappings: DataFrame, min_similarity: float
) -> DataFrame:
    """Return one row per unmapped code, with its cluster's id, size and longest description.

    A code can be linked to other codes through any of its descriptions. A code with no description,
    or only placeholders such as "Other", forms a singleton cluster.
    """
    longest_description_expr = "max(struct(length(source_code_description), source_code_description)).source_code_description"
    unmapped = materialize(
        anti_join(
            local_codes.filter(HAS_CODE), get_mapped_codes(mappings), CODE
        ).distinct()
    )
    codes = unmapped.groupBy(*CODE).agg(
        F.expr(f"{longest_description_expr} AS source_code_description")
    )
    tokenized = with_terms(unmapped, "source_code_description").filter(
        F.size(F.array_except("words", F.lit(PLACEHOLDER_WORDS))) > 0
    )
    code_nodes = tokenized.groupBy(*CODE).agg(F.expr("min(text_id) AS node"))
    same_code_edges = skew_join(tokenized, code_nodes, CODE).selectExpr(
        "text_id AS src", "node AS dst"
    )
    components = connected_components(
        _find_parent_edges(tokenized, min_similarity).union(same_code_edges)
    )
    assignments = skew_join(code_nodes, components, "node", "left").selectExpr(
        *CODE, "coalesce(label, node) AS cluster_id"
    )
    members = materialize(
        codes.join(assignments, CODE, "left").withColumn(
            "cluster_id", F.coalesce("cluster_id", F.xxhash64(*CODE))
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size"),
        F.expr(f"{longest_description_expr} AS cluster_description"),
    )
    return skew_join(members, clusters, "cluster_id").selectExpr(
        *CODE,
        "source_code_description",
        "cluster_id",
        "cluster_size",
        "cluster_description",
    )


def _find_parent_edges(tokenized: DataFrame, min_similarity: float) -> DataFrame:
    """Return an edge from each text (``src``) to its parent text (``dst``), if it has one.

    The parent is the most similar text with a larger vector norm (ties broken by id), so a vague description
    can't connect two specific ones. Texts with conflicting numbers, such as two doses, never share an edge.
    """
    numeric_tokens = tokenized.selectExpr(
        "text_id", "filter(words, word -> word RLIKE '^[0-9]+$') AS numbers"
    ).distinct()
    vectors = materialize(term_vectors(tokenized).join(numeric_tokens, "text_id"))
    parent_condition = """(norm < other_norm OR norm = other_norm AND text_id < other_id)
        AND size(array_intersect(numbers, other_numbers)) = least(size(numbers), size(other_numbers))"""
    return similar_texts(
        vectors, vectors, min_similarity, 1, parent_condition
    ).selectExpr("text_id AS src", "other_id AS dst")
