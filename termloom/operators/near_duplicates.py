"""Find near-duplicate descriptions that are mapped to different concepts.

Descriptions are compared as word sets using prefix filtering, with no false negatives at any length.
Words are sorted by ascending frequency. A set can lack at most a fifth of a similar set's words, so
their first two shared words fall within a short prefix of both. These word pairs are the signatures
that sets are joined on, so frequent words only produce candidates among sets with few other words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import many_to_many_join, skew_join
from termloom.operators.text_match import with_words
from termloom.sources.scratch import materialize

# Similar sets share at least this many words per word found in only one of them: a Jaccard threshold of 0.8.
SHARED_WORDS_PER_MISMATCH = 4


def find_conflicting_descriptions(mappings: DataFrame) -> DataFrame:
    """Return pairs of similar descriptions with no common target, with their similarity and minimum target ids."""
    links = mappings.filter(
        "source_code_description IS NOT NULL AND target_concept_id != 0"
    ).selectExpr(
        "source_code_description AS description", "target_concept_id AS target"
    )
    target_aggs = F.expr("min(target) AS target"), F.expr(
        "count(DISTINCT target) AS targets"
    )
    descriptions = materialize(
        with_words(links.groupBy("description").agg(*target_aggs), "description")
    )
    pairs = candidates = materialize(
        _generate_candidate_pairs(
            descriptions.select("text_id", "words", "target").distinct()
        )
    )
    for side in "ab":
        side_descriptions = descriptions.toDF(
            *(f"{column}_{side}" for column in descriptions.columns)
        )
        pairs = many_to_many_join(
            pairs,
            side_descriptions,
            [f"text_id_{side}", f"target_{side}"],
            probe=candidates,
        )
    similar_pairs = materialize(
        pairs.selectExpr("*", "size(array_intersect(words_a, words_b)) AS shared")
        .selectExpr(
            "* EXCEPT (words_a, words_b)",
            "size(words_a) + size(words_b) - shared AS in_either",
        )
        .filter(f"shared >= {SHARED_WORDS_PER_MISMATCH} * (in_either - shared)")
    )
    return _drop_pairs_with_common_target(similar_pairs, links.distinct()).selectExpr(
        "least(description_a, description_b) AS description_a",
        "greatest(description_a, description_b) AS description_b",
        "shared / in_either AS similarity",
        "if(description_a < description_b, target_a, target_b) AS target_a",
        "if(description_a < description_b, target_b, target_a) AS target_b",
    )


def _generate_candidate_pairs(word_sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of word sets that share a signature and have different minimum target ids.

    Each set is joined to a signature's other targets first, then to their sets. This avoids pairing
    the many variants of a single target with each other.
    """
    signatures = materialize(_generate_signatures(word_sets))
    side_a, side_b = (
        signatures.toDF(
            "signature", *(f"{column}_{side}" for column in signatures.columns[1:])
        )
        for side in "ab"
    )
    # The signature and the words after it give an upper bound on the overlap of two sets.
    max_overlap_sql = "least(left_a, left_b)"
    positional_filter = f"{max_overlap_sql} >= {SHARED_WORDS_PER_MISMATCH} * (size_a + size_b - 2 * {max_overlap_sql})"
    candidate_targets = many_to_many_join(
        side_a, side_b.drop("text_id_b").distinct(), "signature"
    )
    pairs = many_to_many_join(
        candidate_targets.filter(f"target_a < target_b AND {positional_filter}"),
        side_b,
        ["signature", "target_b", "size_b", "left_b"],
    )
    return pairs.select("target_a", "target_b", "text_id_a", "text_id_b").distinct()


def _generate_signatures(word_sets: DataFrame) -> DataFrame:
    """Hash each word pair that could be the first shared with a similar set, and count the remaining words.

    A single-word set is similar only to an identical set, and its signature uses that word twice.
    """
    tokens = word_sets.selectExpr("text_id", "target", "explode(words) AS word")
    sorted_sets = (
        skew_join(tokens, tokens.groupBy("word").count(), "word")
        .groupBy("text_id", "target")
        .agg(F.expr("sort_array(collect_list(struct(count, word))).word AS words"))
    )
    prefix_end_sql = f"int(size(words) DIV {SHARED_WORDS_PER_MISMATCH + 1}) + 1"
    return (
        sorted_sets.selectExpr("*", f"explode(sequence(1, {prefix_end_sql})) AS second")
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr(
            "xxhash64(words[first], words[least(second, size(words) - 1)]) AS signature",
            "text_id",
            "target",
            "size(words) AS size",
            "size(words) - second + 1 AS left",
        )
    )


def _drop_pairs_with_common_target(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Drop pairs that share a target, by looking up each target of the description that has fewer."""
    oriented_pairs = pairs.selectExpr(
        "*",
        "if(targets_a <= targets_b, description_a, description_b) AS narrow",
        "if(targets_a <= targets_b, description_b, description_a) AS broad",
    )
    multi_target_pairs = oriented_pairs.filter("targets_a > 1 OR targets_b > 1").select(
        "narrow", "broad"
    )
    pair_targets = many_to_many_join(
        multi_target_pairs, links.toDF("narrow", "target"), "narrow"
    )
    common_targets = skew_join(
        pair_targets, links.toDF("broad", "target"), ["broad", "target"], "left_semi"
    )
    return oriented_pairs.join(common_targets, ["narrow", "broad"], "left_anti")
