"""Exact Jaccard similarity join within one size-bounded cell of sets, using a prefix tree.

Each set is an array of tokens sorted in a global order. Sets with a common prefix share a path in
the tree, so the prefix's overlap with a probe set is computed only once. All probes traverse the
tree together, and a probe is pruned from a subtree as soon as it can no longer reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from termloom.llm.words import offsets_to_item_indices


@dataclass(slots=True)
class Node:
    """A node of a path-compressed prefix tree. Each set has its own leaf.

    Attributes:
        edge: The tokens on the edge from the parent to this node.
        longest_rest: The maximum number of tokens after this node for any set in the subtree.
        smallest_size: The size of the smallest set in the subtree.
        last_set: The highest set index in the subtree; for a leaf, the index of its set.
    """

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    last_set: int
    children: list[Node] = field(default_factory=list)


class Cell:
    """An indexed collection of sets, with tokens replaced by their ranks within the cell.

    Args:
        tokens: The sorted tokens of each set, concatenated.
        offsets: The start offset of each set in ``tokens``.
        sizes: The full size of each set. Tokens unique to one set may be omitted from ``tokens``.
        owned_tokens: If given, a pair is reported only if its first common token is one of these.
            Cells with disjoint owned tokens therefore never report the same pair.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        owned_tokens: np.ndarray | None,
    ):
        vocab, ranks = np.unique(tokens, return_inverse=True)
        self.sets = np.split(ranks, offsets[1:-1])
        self.sizes, self._ends = sizes, offsets[1:]
        words_per_row = len(vocab) // 64 + 1
        self._row_bits = 64 * words_per_row
        self._entries = offsets_to_item_indices(offsets) * self._row_bits + ranks
        self._holds = _to_bitmap(self._entries, len(sizes) * words_per_row).reshape(
            len(sizes), words_per_row
        )
        owned_ranks = (
            np.arange(len(vocab))
            if owned_tokens is None
            else np.searchsorted(vocab, np.sort(owned_tokens))
        )
        self._foreign = ~_to_bitmap(owned_ranks, words_per_row)

    def prefix_tree(self, members: np.ndarray) -> Node:
        """Build a prefix tree over the sets in ``members``, which must not be empty."""
        sorted_members = np.array(
            sorted(
                members, key=lambda member: self.sets[member].astype(">u4").tobytes()
            )
        )
        paths = [self.sets[member] for member in sorted_members]
        lengths = np.array([len(path) for path in paths])
        lcp = np.array([_common_prefix_length(*pair) for pair in pairwise(paths)])
        roots: list[Node] = []
        stack = [(roots, 0, len(sorted_members), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            subtree_members = sorted_members[low:high]
            subtree_lcp = lcp[low : high - 1]
            depth = subtree_lcp.min() if len(subtree_lcp) else lengths[low]
            edge = paths[low][parent_depth:depth]
            siblings.append(
                Node(
                    edge,
                    lengths[low:high].max() - depth,
                    self.sizes[subtree_members].min(),
                    subtree_members.max(),
                )
            )
            if len(subtree_lcp):
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(subtree_lcp == depth)),
                    high,
                ]
                stack += [
                    (siblings[-1].children, *child_range, depth)
                    for child_range in pairwise(child_bounds)
                ]
        return roots[0]

    def join(
        self, members: np.ndarray, probes: np.ndarray | None, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member with the probes whose Jaccard similarity to it is at least ``threshold_pct`` percent.

        Members with no matches are skipped. If ``probes`` is None, self-join the members and report each pair once.
        """
        is_self_join = probes is None
        probes = members if is_self_join else probes
        if not len(members) or not len(probes):
            return
        stack = [
            (
                self.prefix_tree(members),
                probes,
                np.zeros(len(probes), np.int64),
                self.sizes[probes],
            )
        ]
        while stack:
            node, probes, overlap, remaining = stack.pop()
            is_candidate = (
                probes < node.last_set if is_self_join else np.ones(len(probes), bool)
            )
            if len(node.edge):
                edge_overlap, first_match_unowned = self._overlap(probes, node.edge)
                is_candidate &= ~(first_match_unowned & (overlap == 0))
                overlap = overlap + edge_overlap
                if node.children:
                    suffix_starts = np.searchsorted(
                        self._entries, probes * self._row_bits + node.edge[-1], "right"
                    )
                    remaining = self._ends[probes] - suffix_starts
            # Check overlap / (a + b - overlap) >= threshold_pct / 100 with the largest possible overlap and smallest b.
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            is_candidate &= (100 + threshold_pct) * max_overlap >= threshold_pct * (
                self.sizes[probes] + node.smallest_size
            )
            if not is_candidate.any():
                continue
            if node.children:
                state = (
                    probes[is_candidate],
                    overlap[is_candidate],
                    remaining[is_candidate],
                )
                stack += [(child, *state) for child in node.children]
            else:
                yield node.last_set, probes[is_candidate]

    def _overlap(
        self, probes: np.ndarray, edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap with ``edge`` and whether the first common token is not owned by this cell."""
        word_indices, masks = _to_sparse_bitmap(edge)
        intersection = self._holds[probes[:, None], word_indices] & masks
        first_nonzero = (intersection != 0).argmax(axis=1)
        bits = intersection[np.arange(len(probes)), first_nonzero]
        return (
            np.bitwise_count(intersection).sum(axis=1, dtype=np.int64),
            bits & -bits & self._foreign[word_indices[first_nonzero]] != 0,
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _to_sparse_bitmap(sorted_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the non-zero 64-bit words in a bitmap with the given bits set."""
    word_indices = sorted_positions >> 6
    run_starts = np.flatnonzero(
        word_indices != np.concatenate(([-1], word_indices[:-1]))
    )
    return word_indices[run_starts], np.bitwise_or.reduceat(
        np.uint64(1) << (sorted_positions & 63).astype(np.uint64), run_starts
    )


def _to_bitmap(sorted_positions: np.ndarray, length: int) -> np.ndarray:
    bitmap = np.zeros(length, np.uint64)
    word_indices, masks = _to_sparse_bitmap(sorted_positions)
    bitmap[word_indices] = masks
    return bitmap
