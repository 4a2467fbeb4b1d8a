"""Suggest standard concepts for local codes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import skew_join
from termloom.operators.links import HAS_CODE, get_standard_concepts, get_standard_links
from termloom.operators.text_match import similar_texts, term_vectors, with_terms
from termloom.session import run_concurrently
from termloom.sources.schemas import CODE
from termloom.sources.scratch import materialize

# Minimum description similarity for another code's mapping to count as a precedent.
MIN_PRECEDENT_SIMILARITY = 0.3
# Smoothing term added to the code count: a single-code precedent gets 80% of the weight of a name match.
PRECEDENT_PENALTY = 0.25

_BY_CODE = f"PARTITION BY {', '.join(CODE)}"


def suggest_targets(
    local_codes: DataFrame, concept: DataFrame, mappings: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` best standard concepts for each code with a description, ranked and scored.

    The score is the similarity between the code's description and either the concept's name or, with
    a lower weight, the descriptions of other codes mapped to it (precedents). Precedents come from the
    same description and its ``top`` nearest neighbours. A code's own mappings are excluded from
    scoring, so the suggestions are an independent check on them.
    """
    tokenized_codes, tokenized_names = run_concurrently(
        concept.sparkSession,
        [
            partial(
                with_terms, local_codes.filter(HAS_CODE), "source_code_description"
            ),
            partial(
                with_terms,
                get_standard_concepts(concept, "concept_id", "concept_name"),
                "concept_name",
            ),
        ],
    )
    current_links = get_standard_links(mappings, concept).withColumnRenamed(
        "target_concept_id", "concept_id"
    )
    code_texts, vectors = run_concurrently(
        concept.sparkSession,
        [
            lambda: materialize(_with_unique_target(tokenized_codes, current_links)),
            lambda: term_vectors(tokenized_codes, tokenized_names),
        ],
    )
    query_vectors = vectors.filter("is_description")

    def find_neighbours(
        candidate_vectors: DataFrame, min_similarity: float
    ) -> DataFrame:
        return materialize(
            similar_texts(query_vectors, candidate_vectors, min_similarity, top)
        )

    name_matches, precedent_matches = run_concurrently(
        concept.sparkSession,
        [
            partial(find_neighbours, vectors.filter("is_name"), 0),
            partial(find_neighbours, query_vectors, MIN_PRECEDENT_SIMILARITY),
        ],
    )
    neighbours = name_matches.union(precedent_matches).union(
        query_vectors.selectExpr("text_id", "text_id", "1D")
    )
    candidates = skew_join(
        neighbours, _get_candidate_targets(tokenized_names, code_texts, top), "other_id"
    )
    own_targets = code_texts.filter("own_target IS NOT NULL").withColumnRenamed(
        "text_id", "other_id"
    )
    other_support_sql = "codes_for - if(concept_id <=> own_target, 1, 0)"
    other_total_sql = "codes_in_all - if(own_target IS NULL, 0, 1)"
    weight_sql = f"coalesce(({other_support_sql}) / ({other_total_sql} + {PRECEDENT_PENALTY}D), 1)"
    ranked = (
        skew_join(code_texts.drop("own_target"), candidates, "text_id")
        .join(own_targets, [*CODE, "other_id"], "left")
        .groupBy(*CODE, "concept_id")
        .agg(F.expr(f"max(similarity * {weight_sql}) AS score"))
        .filter("score > 0")
        .selectExpr(
            "*",
            f"row_number() OVER ({_BY_CODE} ORDER BY score DESC, concept_id) AS suggestion_rank",
        )
        .filter(f"suggestion_rank <= {top:d}")
    )
    return (
        code_texts.selectExpr(*CODE)
        .distinct()
        .join(ranked, CODE, "left")
        .join(
            current_links.selectExpr("*", "true AS is_current_target"),
            [*CODE, "concept_id"],
            "left",
        )
        .fillna({"suggestion_rank": 1, "is_current_target": False})
        .selectExpr(
            *CODE, "suggestion_rank", "concept_id", "score", "is_current_target"
        )
    )


def _with_unique_target(
    tokenized_codes: DataFrame, current_links: DataFrame
) -> DataFrame:
    """Return distinct code-text pairs, setting ``own_target`` on precedents: codes with exactly one standard target."""
    unique_targets = current_links.groupBy(*CODE).agg(
        F.expr("if(count(*) = 1, min(concept_id), NULL) AS own_target")
    )
    return skew_join(
        tokenized_codes.selectExpr(*CODE, "text_id").distinct(),
        unique_targets,
        CODE,
        "left",
        probe=tokenized_codes,
    )


def _get_candidate_targets(
    tokenized_names: DataFrame, code_texts: DataFrame, top: int
) -> DataFrame:
    """Return candidates per text (``other_id``): concepts with that name and targets of codes with that description.

    A text's candidates rank the same for every query code, except that a code's own target is
    down-weighted. Only the first ``top + 1`` can therefore be among a code's best ``top``.
    """
    name_candidates = tokenized_names.selectExpr(
        "text_id",
        "concept_id",
        "NULL::bigint AS codes_for",
        "NULL::bigint AS codes_in_all",
    )
    mapped_codes = code_texts.filter("own_target IS NOT NULL").withColumnRenamed(
        "own_target", "concept_id"
    )
    totals = mapped_codes.groupBy("text_id").agg(F.expr("count(*) AS codes_in_all"))
    precedents = mapped_codes.groupBy("text_id", "concept_id").agg(
        F.expr("count(*) AS codes_for")
    )

    def keep_top_candidates(df: DataFrame) -> DataFrame:
        rank_sql = "row_number() OVER (PARTITION BY text_id ORDER BY codes_for DESC, concept_id) AS place"
        return (
            df.selectExpr("*", rank_sql).filter(f"place <= {top + 1:d}").drop("place")
        )

    candidates = keep_top_candidates(name_candidates).unionByName(
        keep_top_candidates(precedents).join(totals, "text_id")
    )
    return candidates.withColumnRenamed("text_id", "other_id")
