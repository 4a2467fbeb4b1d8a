"""Test nearest-neighbour search against a brute-force NumPy implementation."""

import numpy as np
import pytest

from termloom.llm.dimension_scan import (
    to_column_blocks,
    plausible_shares,
    normalize_and_rotate,
    find_candidate_pairs,
)
from termloom.llm.neighbours import build_index, measure_recall, search
from tests.llm.support import make_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k=5):
    """Return each query's top-k cosine similarities, keyed by (query ID, rank, neighbour ID)."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ranked = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        ranked |= {
            (query_id, rank, vec_id): scores[vec_id]
            for rank, vec_id in enumerate(neighbour_ids, 1)
        }
    return ranked


def test_recall_on_random_vectors_with_small_training_sample(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 50)) * rng.uniform(0.1, 9, (4000, 1))
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, sample_rows=1500)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    assert index.list_sizes.sum() == 4000 and index.quantizer.probes < len(
        index.list_sizes
    )
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in search(index, queries_df).collect()
    }
    expected = {
        (query_id, vec_id): score
        for (query_id, _, vec_id), score in brute_force(
            vectors, range(0, 4000, 25)
        ).items()
    }
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert [actual[hit] for hit in hits] == pytest.approx(
        [expected[hit] for hit in hits], abs=1e-14
    )
    assert measure_recall(index, queries_df) == pytest.approx(len(hits) / len(expected))


def test_splits_large_duplicate_group_and_breaks_ties_by_lowest_id(shuffling_spark):
    vectors = np.random.default_rng(2).standard_normal((1800, 20))
    vectors[::3] = vectors[0]
    vectors_df = make_df(shuffling_spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, segment_values=2000)
    assert index.segments.selectExpr("max(length(ids)) / 8").first()[0] < 150
    actual = search(index, vectors_df.filter("vec_id % 3 = 0")).collect()
    assert {row[:3] for row in actual} == set(brute_force(vectors, range(0, 1800, 3)))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = [[1.0, 0.0], [3e200, 3e200], [-2e-200, 0.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_df(
        spark,
        SCHEMA,
        [
            *enumerate(valid_vectors + invalid_vectors),
            (0, valid_vectors[0]),
            (2, [5.0, 5.0]),
            (None, [1.0, 1.0]),
        ],
    )
    actual = {
        row[:3]: row.score
        for row in search(build_index(vectors_df), vectors_df).collect()
    }
    assert actual == pytest.approx(
        brute_force(np.array([[1.0, 0], [1, 1], [-1, 0]]), range(3))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert search(build_index(empty_df), empty_df).collect() == []


def test_prunes_most_candidates_early_with_few_false_negatives():
    rng = np.random.default_rng(3)
    points = normalize_and_rotate(
        rng.standard_normal((3000, 128)),
        np.linalg.qr(rng.standard_normal((128, 128)))[0],
    )
    neighbours = normalize_and_rotate(
        points[:1] + 0.08 * rng.standard_normal((3000, 128)), np.eye(128)
    )
    distance_bound = np.square(neighbours - points[0]).sum(axis=1).max(keepdims=True)
    distance_fractions = plausible_shares(128, 0.001)
    query = to_column_blocks(points[:1])
    assert (
        len(
            find_candidate_pairs(
                query, to_column_blocks(neighbours), distance_bound, distance_fractions
            )[0]
        )
        >= 2990
    )
    assert (
        len(
            find_candidate_pairs(
                query[:4],
                to_column_blocks(points)[:4],
                distance_bound,
                distance_fractions,
            )[0]
        )
        < 30
    )
