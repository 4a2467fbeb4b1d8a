"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import jaccard
from termloom.llm.columns import WORD_PATTERN
from termloom.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from termloom.llm.prefix_tree import Cell
from termloom.llm.words import lengths_to_offsets
from tests.llm.support import make_documents_df, make_edge_case_rows, prose
from tests.support import to_multiset


def is_similar(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def brute_force(rows, width=5, percent=80):
    """Return each row's shingle count, the rows in its connected component, and its degree in the similarity graph."""
    shingle_sets = []
    for _, text, _ in rows:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], percent):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if groups[a] is not groups[b]:
                for member in (merged := groups[a] | groups[b]):
                    groups[member] = merged
    return zip(
        map(len, shingle_sets),
        ([rows[member] for member in group] for group in groups),
        degrees,
    )


def smallest_id(group):
    return min((doc_id for doc_id, _, _ in group if doc_id is not None), default=None)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", prose(rng, 1)])
    return " ".join(words)


def make_corpus():
    rng = random.Random(2)
    texts = []
    for length in (6, 12, 30, 60, 150):
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(12)
        ]
    frequent_text = prose(rng, 110)
    shared_prefix = prose(rng, 60)
    chain_words = prose(rng, 400).split()
    texts += [
        apply_random_edits(rng, frequent_text, rng.choice([1, 1, 2, 3]))
        for _ in range(120)
    ] + [frequent_text.upper()] * 40
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(1, 30))}" for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Boundary cases: similarity at and just below 80%, short texts, and non-ASCII letters, which aren't lowercased.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += ["X y", "x  Y", "y x", "É", "é"]
    rng.shuffle(texts)
    edge_case_rows = make_edge_case_rows()
    edge_case_rows += [
        (-5, apply_random_edits(rng, edge_case_rows[5][1], 50), "s"),
        (None, frequent_text, "s"),
    ]
    return [(doc_id, text, "s") for doc_id, text in enumerate(texts)] + edge_case_rows


@pytest.mark.parametrize(
    "width, percent, block_tokens", [(5, 80, 4000), (2, 55, 2**18)]
)
def test_groups_and_degrees_match_brute_force(
    shuffling_spark, width, percent, block_tokens
):
    rows = make_corpus()
    actual_df = find_jaccard_groups(
        make_documents_df(shuffling_spark, rows),
        width,
        percent,
        block_tokens=block_tokens,
    )
    expected = zip(rows, brute_force(rows, width, percent))
    assert to_multiset(actual_df) == to_multiset(
        (row[0], size, smallest_id(group), degree)
        for row, (size, group, degree) in expected
    )


def test_deduplication_keeps_one_row_per_group_with_pruned_comparisons(spark):
    rows = make_corpus()
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, block_tokens=4000)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row
        for row, (_, group, _) in zip(rows, brute_force(rows))
        if row[0] == smallest_id(group)
    }
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "source")
    ) == to_multiset(expected)


def test_dense_group_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original = prose(rng, 130)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)] + [
        apply_random_edits(rng, original, 2) for _ in range(8)
    ]
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    cell_assignments = []
    original_cells = jaccard._cells
    monkeypatch.setattr(
        jaccard,
        "_cells",
        lambda *args: cell_assignments.append(original_cells(*args))
        or cell_assignments[0],
    )
    actual_df = find_jaccard_groups(make_documents_df(spark, rows), block_tokens=4000)
    expected = zip(rows, brute_force(rows))
    assert to_multiset(actual_df) == to_multiset(
        (row[0], size, smallest_id(group), degree)
        for row, (size, group, degree) in expected
    )
    # The group spans about 30 blocks, so a full grid would replicate each set to about 30 cells.
    assert cell_assignments[0].count() < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_groups(make_documents_df(spark, [])).collect() == []


def make_cell(token_sets, owned_tokens=None):
    sizes = np.array(list(map(len, token_sets)))
    return Cell(
        np.concatenate([sorted(tokens) for tokens in token_sets]),
        lengths_to_offsets(sizes),
        sizes,
        owned_tokens,
    )


def matches_to_pairs(matches):
    return [
        (min(member, probe), max(member, probe))
        for member, probes in matches
        for probe in probes
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=14),
    st.integers(1, 100),
)
def test_cells_owning_disjoint_tokens_emit_each_pair_once(small_sets, percent):
    token_sets = [
        {token * 20 + offset for token in tokens for offset in range(11 + token)}
        for tokens in small_sets
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if is_similar(token_sets[a], token_sets[b], percent)
    ]
    set_ids = np.arange(len(token_sets))
    tokens = np.array(sorted(set().union(*token_sets)))
    assert (
        sorted(matches_to_pairs(make_cell(token_sets).join(set_ids, None, percent)))
        == expected
    )
    actual = []
    for owned_tokens in (tokens[tokens // 20 % 2 == parity] for parity in (0, 1)):
        for members, probes in [
            (set_ids[::2], None),
            (set_ids[1::2], None),
            (set_ids[::2], set_ids[1::2]),
        ]:
            actual += matches_to_pairs(
                make_cell(token_sets, owned_tokens).join(members, probes, percent)
            )
    assert sorted(actual) == expected


def test_sets_with_common_prefix_share_tree_path():
    root = make_cell([{1, 2, 3, 4}, {1, 2, 3, 5, 6}, {1, 2}]).prefix_tree(np.arange(3))
    assert (len(root.edge), root.longest_rest, root.smallest_size) == (2, 3, 2)
    assert sorted(
        (len(child.edge), len(child.children)) for child in root.children
    ) == [(0, 0), (1, 2)]
