"""Approximate nearest neighbour search by cosine similarity, using inverted lists (IVF) and an adaptive dimension scan.

Centroids are fitted on a bounded sample, which is also used to calibrate how many lists a query must
probe to reach the target recall. Each vector is then assigned to its nearest list. Lists are split into
segments and each list's queries into blocks, so a task holds one segment and one block at a time
regardless of skew. Neither the vectors nor the queries are broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    Segment,
    to_column_blocks,
    normalize_and_rotate,
    scan_segment,
)
from termloom.llm.runtime import Columns, map_chunks, map_groups, prepare_tasks
from termloom.llm.words import list_array, lengths_to_offsets
from termloom.sources.scratch import materialize

# Target number of vector components per segment and queries per block.
SEGMENT_VALUES = 2**18
BLOCK_QUERIES = 512
# Minimum ratio of sample vectors to lists, which caps the number of lists.
SAMPLE_PER_LIST = 32
KMEANS_PASSES = 10
# Number of sample queries, and neighbours per query, used to calibrate the probe count.
TRIAL_QUERIES, TRIAL_NEIGHBOURS = 400, 10

HIT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: a rotation matrix, the list centroids in rotated space, and the number of lists to probe."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_and_rotate(vectors, self.rotation) @ self.centroids.T


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the materialized vector ``segments``, with vector and segment counts for each list."""

    quantizer: Quantizer
    segments: DataFrame
    list_sizes: np.ndarray
    list_segments: np.ndarray


def build_index(
    vectors: DataFrame,
    sample_rows: int = 16_384,
    recall: float = 0.97,
    seed: int = 0,
    segment_values: int = SEGMENT_VALUES,
) -> VectorIndex:
    """Build an index from the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A row is dropped if its ID is null, or if its vector is null, empty, all zeros, has a null or
    non-finite component, or differs from the most common length. Duplicate IDs keep the lexicographically
    smallest vector. Other columns are ignored, and empty input produces an empty index.

    Args:
        sample_rows: Maximum number of vectors sampled to fit the centroids. The index has about
            sqrt(n) / 2 lists, capped at one per 32 sampled vectors.
        recall: Target fraction of true neighbours contained in the probed lists.
        segment_values: Segment size in vector components. Bounds memory usage per task.
    """
    valid_df = materialize(_filter_valid_vectors(vectors))
    dimension_counts_df = valid_df.groupBy(F.size("vector").alias("dimensions")).count()
    dimensions, num_vectors = dimension_counts_df.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dimensions)
    sampling_key = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit(seed)), 11) / 2**53
    sample_df = (
        valid_df.filter(sampling_key < 2 * sample_rows / max(num_vectors, 1))
        .orderBy(sampling_key, "vec_id")
        .limit(sample_rows)
    )
    quantizer = _fit_quantizer(
        _to_matrix(sample_df.toArrow()["vector"], dimensions),
        num_vectors,
        recall,
        np.random.default_rng(seed),
    )

    assigned_df = materialize(
        map_chunks(
            valid_df,
            partial(_assign_lists, quantizer),
            "vec_id long, vector array<double>, list int",
        )
    )
    list_sizes = _count_rows_by_list(assigned_df, quantizer)
    segment_counts = -(-list_sizes // max(segment_values // dimensions, 1))
    segments_df = map_groups(
        assigned_df.selectExpr(
            "*", f"pmod(hash(vec_id), {_list_lookup_sql(segment_counts)}) AS segment"
        ),
        ["list", "segment"],
        partial(_pack_segment, quantizer.rotation),
        "list int, segment int, ids binary, originals binary, blocks binary",
    )
    return VectorIndex(quantizer, materialize(segments_df), list_sizes, segment_counts)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, significance: float = 0.001
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid row of ``queries`` (``vec_id``, ``embedding``).

    A query never matches its own ID, and returns fewer than ``k`` rows only if the index has too few vectors.
    The nearest list is scanned first, and its k-th best score is the pruning threshold for the remaining lists.

    Args:
        significance: Probability, at each column block, of pruning a borderline true neighbour.
            With 0, the search is exact within the probed lists.

    Returns:
        A DataFrame with ``query_id``; one-based ``rank``, with ties broken by ascending ID; ``vec_id``; and
        ``score``, the cosine similarity of the original vectors in double precision.
    """
    valid_df = _filter_valid_vectors(queries).filter(
        F.size("vector") == len(index.quantizer.rotation)
    )
    route = partial(_route_queries, index.quantizer, index.list_sizes, k)
    routed_df = materialize(
        map_chunks(
            valid_df, route, "query_id long, vector array<double>, lists array<int>"
        )
    )
    probes_df = routed_df.selectExpr(
        "query_id", "vector", "posexplode(lists) AS (turn, list)"
    )
    first_probes_df = probes_df.filter("turn = 0").withColumn(
        "floor", F.lit(None).cast("double")
    )
    first_hits_df = materialize(
        _select_top_k(
            _scan_lists(index, first_probes_df, first_probes_df, k, significance), k
        )
    )
    thresholds_df = first_hits_df.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS floor"
    )
    remaining_probes_df = routed_df.join(thresholds_df, "query_id", "left").selectExpr(
        "query_id", "vector", "floor", "explode(slice(lists, 2, size(lists))) AS list"
    )
    return _select_top_k(
        first_hits_df.drop("rank").unionByName(
            _scan_lists(index, remaining_probes_df, probes_df, k, significance)
        ),
        k,
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> float:
    """Measure the recall@k of ``search``. Computing the ground truth requires an exact scan of all lists."""
    exhaustive_index = replace(
        index, quantizer=replace(index.quantizer, probes=len(index.list_sizes))
    )
    ground_truth_df = search(exhaustive_index, queries, k, significance=0).select(
        "query_id", "vec_id"
    )
    joined_df = ground_truth_df.join(
        search(index, queries, k), ["query_id", "vec_id"], "left"
    )
    return joined_df.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(
            "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _count_rows_by_list(rows: DataFrame, quantizer: Quantizer) -> np.ndarray:
    counts = dict(rows.groupBy("list").count().collect())
    return np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
    )


def _list_lookup_sql(values: np.ndarray) -> str:
    """Build SQL that indexes ``values`` by the row's ``list`` column, clamped to a minimum of 1."""
    return "array({})[list]".format(", ".join(map(str, np.maximum(values, 1))))


def _scan_lists(
    index: VectorIndex,
    probes_df: DataFrame,
    sizing_df: DataFrame,
    k: int,
    significance: float,
) -> DataFrame:
    """Scan each segment of a list against each of its query blocks, using ``sizing_df`` to count queries cheaply."""
    num_blocks_sql = _list_lookup_sql(
        -(-_count_rows_by_list(sizing_df, index.quantizer) // BLOCK_QUERIES)
    )
    group_keys = ["list", "segment", "block"]
    segments_df = index.segments.selectExpr(
        "*", f"explode(sequence(0, {num_blocks_sql} - 1)) AS block"
    )
    queries_df = probes_df.selectExpr(
        "query_id",
        "vector",
        "coalesce(floor, -2D) AS floor",
        "list",
        f"explode(sequence(0, {_list_lookup_sql(index.list_segments)} - 1)) AS segment",
        f"pmod(hash(query_id), {num_blocks_sql}) AS block",
    )
    to_batch = prepare_tasks(probes_df.sparkSession, HIT_SCHEMA)
    scan_cell = partial(_scan_cell, index.quantizer.rotation, k, significance)
    cogrouped = queries_df.groupBy(*group_keys).cogroup(
        segments_df.groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(
        lambda queries, segment: pa.table(to_batch(scan_cell(queries, segment))),
        HIT_SCHEMA,
    )


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits_df.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _fit_quantizer(
    sample: np.ndarray, num_vectors: int, recall: float, rng: np.random.Generator
) -> Quantizer:
    """Fit centroids with spherical k-means and find the fewest probes that reach the target recall on the sample."""
    rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))
    num_lists = min(math.isqrt(num_vectors) // 2, len(sample) // SAMPLE_PER_LIST)
    if num_lists < 2:
        return Quantizer(rotation, rotation[:1].astype(np.float32), 1)
    points = normalize_and_rotate(sample, rotation)
    distinct = np.unique(points, axis=0)
    centroids = distinct[rng.permutation(len(distinct))[:num_lists]]
    for _ in range(KMEANS_PASSES):
        # Start from a small multiple of the previous centroids so that empty clusters keep their position.
        sums = 1e-3 * centroids
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)

    # Calibrate on distinct vectors: duplicates match in the first probed list and would inflate recall.
    queries = distinct[rng.permutation(len(distinct))[:TRIAL_QUERIES]]
    k = min(TRIAL_NEIGHBOURS, len(distinct) - 1)
    neighbours = np.array(
        [np.argpartition(-scores, [0, k])[1 : k + 1] for scores in queries @ distinct.T]
    )
    list_ranks = (-(queries @ centroids.T)).argsort(axis=1).argsort(axis=1)
    required_probes = 1 + np.take_along_axis(
        list_ranks, (distinct @ centroids.T).argmax(axis=1)[neighbours], axis=1
    )
    return Quantizer(
        rotation,
        centroids,
        int(np.quantile(required_probes, recall, method="higher")) if k else 1,
    )


def _assign_lists(quantizer: Quantizer, batch: pa.RecordBatch) -> Columns:
    similarities = quantizer.closeness(
        _to_matrix(batch["vector"], len(quantizer.rotation))
    )
    return batch["vec_id"], batch["vector"], similarities.argmax(axis=1)


def _route_queries(
    quantizer: Quantizer, list_sizes: np.ndarray, k: int, batch: pa.RecordBatch
) -> Columns:
    """Select the non-empty lists to probe for each query, nearest first.

    Goes beyond ``quantizer.probes`` lists if needed to cover more than ``k`` vectors.
    """
    nearest_lists = (
        -quantizer.closeness(_to_matrix(batch["vector"], len(quantizer.rotation)))
    ).argsort(axis=1, kind="stable")
    sizes = list_sizes[nearest_lists]
    probe_mask = (
        (np.arange(len(list_sizes)) < quantizer.probes)
        | (sizes.cumsum(axis=1) - sizes <= k)
    ) & (sizes > 0)
    return (
        batch["vec_id"],
        batch["vector"],
        list_array(
            lengths_to_offsets(probe_mask.sum(axis=1)), nearest_lists[probe_mask]
        ),
    )


def _pack_segment(rotation: np.ndarray, rows: pa.Table) -> Columns:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"], len(rotation))
    arrays = (
        rows["vec_id"].to_numpy(),
        vectors,
        to_column_blocks(normalize_and_rotate(vectors, rotation)),
    )
    return (
        [rows["list"][0].as_py()],
        [rows["segment"][0].as_py()],
        *([array.tobytes()] for array in arrays),
    )


def _scan_cell(
    rotation: np.ndarray,
    k: int,
    significance: float,
    queries: pa.Table,
    stored: pa.Table,
) -> Columns:
    if not len(queries) or not len(stored):
        return [], [], []
    ids = np.frombuffer(stored["ids"][0].as_py(), np.int64)
    segment = Segment(
        ids,
        np.frombuffer(stored["originals"][0].as_py()).reshape(len(ids), -1),
        np.frombuffer(stored["blocks"][0].as_py(), np.float32).reshape(
            -1, len(ids), BLOCK_DIMENSIONS
        ),
    )
    vectors = _to_matrix(queries["vector"], len(rotation))
    query_block = Segment(
        queries["query_id"].to_numpy(),
        vectors,
        to_column_blocks(normalize_and_rotate(vectors, rotation)),
    )
    return scan_segment(
        query_block, queries["floor"].to_numpy(), segment, k, significance
    )
