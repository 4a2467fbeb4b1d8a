"""Top-k search over one vector segment for a batch of queries, with pruning on partial distances.

After a random rotation, the fraction of a squared distance contributed by the first d of D dimensions
follows a Beta(d / 2, (D - d) / 2) distribution. After each column block, a candidate is pruned if
its partial distance makes it statistically unlikely to beat the query's current k-th best result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

BLOCK_DIMENSIONS = 16
# Candidates are processed in tiles that double in size, so that the bounds tighten early.
FIRST_TILE, LARGEST_TILE = 32, 1024
# Absorbs float32 rounding error in squared distances, so that rounding never breaks a tie.
PRUNING_TOLERANCE = 1e-4
# A dense matrix product is faster than gathering pairs while more than this fraction remains unpruned.
DENSE_THRESHOLD = 0.1
# Number of vector components gathered per batch for exact scoring.
SCORING_BATCH_VALUES = 2**20


@dataclass(frozen=True)
class Segment:
    """Vector ids, original vectors, and rotated unit vectors indexed by (block, vector, dimension)."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines stay bit-exact."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_and_rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """L2-normalize and rotate vectors. At unit length, squared distance equals 2 - 2 * cosine."""
    vectors = rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation).astype(
        np.float32
    )


def to_column_blocks(vectors: np.ndarray) -> np.ndarray:
    """Lay out vectors so that each block of dimensions is contiguous. The last block is zero-padded."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % BLOCK_DIMENSIONS)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, BLOCK_DIMENSIONS).transpose(1, 0, 2)
    )


@cache
def plausible_shares(total_dims: int, significance: float) -> list[float]:
    """Return the ``1 - significance`` quantile of the cumulative fraction of squared distance after each block."""
    grid = np.linspace(0, 1, 20_001)
    midpoints = (grid[1:] + grid[:-1]) / 2
    quantiles = []
    for dims in range(BLOCK_DIMENSIONS, total_dims, BLOCK_DIMENSIONS):
        log_density = (dims / 2 - 1) * np.log(midpoints) + (
            (total_dims - dims) / 2 - 1
        ) * np.log1p(-midpoints)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        quantiles.append(
            float(grid[1 + np.searchsorted(cdf, (1 - significance) * cdf[-1])])
            if significance
            else 1.0
        )
    return [*quantiles, 1.0]


def scan_segment(
    queries: Segment,
    min_scores: np.ndarray,
    segment: Segment,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and exact cosine similarities for each query's top ``k`` neighbors.

    Neighbors must meet the query's minimum score. Ties are broken by id, and self-matches (same id) are excluded.
    """
    quantiles = plausible_shares(segment.originals.shape[1], significance)
    min_scores = min_scores.copy()
    query_rows = np.empty(0, np.int64)
    neighbor_ids = np.empty(0, np.int64)
    scores = np.empty(0)
    for tile in _iter_tiles(len(segment.ids)):
        query_idx, vector_idx = find_candidate_pairs(
            queries.blocks, segment.blocks[:, tile], 2 - 2 * min_scores, quantiles
        )
        vector_idx += tile.start
        tile_scores = _cosine_similarities(
            queries.originals, query_idx, segment.originals, vector_idx
        )
        is_match = (tile_scores >= min_scores[query_idx]) & (
            queries.ids[query_idx] != segment.ids[vector_idx]
        )
        query_rows = np.concatenate([query_rows, query_idx[is_match]])
        neighbor_ids = np.concatenate([neighbor_ids, segment.ids[vector_idx[is_match]]])
        scores = np.concatenate([scores, tile_scores[is_match]])
        order = np.lexsort((neighbor_ids, -scores, query_rows))
        rank = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth_best = order[rank == k - 1]
        top_k = order[rank < k]
        min_scores[query_rows[kth_best]] = scores[kth_best]
        query_rows = query_rows[top_k]
        neighbor_ids = neighbor_ids[top_k]
        scores = scores[top_k]
    return queries.ids[query_rows], neighbor_ids, scores


def find_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    bounds: np.ndarray,
    quantiles: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose squared distance may be within the query's bound."""
    num_pairs = queries.shape[1] * candidates.shape[1]
    query_idx, vector_idx = np.divmod(np.arange(num_pairs), candidates.shape[1])
    partial_dists = np.zeros(num_pairs, np.float32)
    for left, right, quantile in zip(queries, candidates, quantiles):
        if len(query_idx) > DENSE_THRESHOLD * num_pairs:
            squared_dists = (
                (left * left).sum(axis=1)[:, None]
                + (right * right).sum(axis=1)
                - 2 * left @ right.T
            )
            partial_dists += squared_dists[query_idx, vector_idx]
        else:
            partial_dists += np.square(left[query_idx] - right[vector_idx]).sum(axis=1)
        in_bounds = (
            partial_dists
            <= (quantile * bounds + PRUNING_TOLERANCE).astype(np.float32)[query_idx]
        )
        query_idx = query_idx[in_bounds]
        vector_idx = vector_idx[in_bounds]
        partial_dists = partial_dists[in_bounds]
    return query_idx, vector_idx


def _iter_tiles(count: int) -> Iterator[slice]:
    start, size = 0, FIRST_TILE
    while start < count:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, LARGEST_TILE)


def _cosine_similarities(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's cosine with row-wise sums, so scores don't depend on batching and duplicates tie exactly."""
    scores = np.empty(len(query_idx))
    batch_size = max(SCORING_BATCH_VALUES // queries.shape[1], 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_idx), batch_size)
    ):
        left = rescale_vectors(queries[query_idx[batch]])
        right = rescale_vectors(vectors[vector_idx[batch]])
        norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
            (right * right).sum(axis=1)
        )
        scores[batch] = (left * right).sum(axis=1) / norm_products
    return scores
