"""Test text matching against brute force and evaluate models on held-out labels.

The misspelt and truncated descriptions are synthetic.
"""

import random
import re
from collections import Counter
from itertools import combinations, permutations
from statistics import mean

import pytest

from termloom.operators import clusters, models, suggestions
from termloom.sources.inputs import Inputs
from termloom.sources.schemas import MAPPING
from tests.odd_tables import make_edge_case_tables
from tests.support import concept, run_query, write_tables

STANDARD_LINKS_SQL = """
    SELECT DISTINCT source_vocabulary_id, source_code, target_concept_id, domain_id
    FROM source_to_concept_map JOIN concept ON concept_id = target_concept_id AND standard_concept = 'S'"""
LOCAL_CODES_SQL = "SELECT DISTINCT source_vocabulary_id, source_code FROM local_codes WHERE source_code IS NOT NULL"


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7))


def group_by_code(rows):
    grouped = {}
    for row in rows:
        grouped.setdefault(row[:2], []).append(row)
    return grouped


def brute_force_conflicts(mappings):
    targets = {}
    for _, _, description, target in mappings:
        if description is not None and target:
            targets.setdefault(description, set()).add(target)
    words = {
        text: {word.lower() for word in re.findall("[A-Za-z0-9]+", text)}
        for text in targets
    }
    return {
        (
            a,
            b,
            len(words[a] & words[b]) / len(words[a] | words[b]),
            min(targets[a]),
            min(targets[b]),
        )
        for a, b in combinations(sorted(filter(words.get, targets), key=str.encode), 2)
        if 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b])
        and not targets[a] & targets[b]
    }


def pairwise_cosine_similarities(vectors_df):
    """Return the cosine similarity of every ordered pair of texts that share a term."""
    inverted_index = {}
    dot_products = Counter()
    norms = {}
    for row in vectors_df.collect():
        norms[row.text_id] = row.norm
        for term in row.terms:
            inverted_index.setdefault(term, []).append(row.text_id)
    for term, text_ids in inverted_index.items():
        dot_products.update(dict.fromkeys(permutations(text_ids, 2), (term >> 54) ** 2))
    return [
        (a, b, round(dot_product / (norms[a] * norms[b]), 6))
        for (a, b), dot_product in dot_products.items()
    ]


@pytest.fixture
def equally_alike(tmp_path):
    """Write 500 mapped codes, each equally similar to all 500 concept names."""
    mappings = [(str(i), "CH_LAB", f"Glucose a{i}", i) for i in range(1, 501)]
    concepts = [concept(i, f"Glucose b{i}") for i in range(1, 501)]
    codes = [row[:3] for row in mappings]
    return write_tables(
        tmp_path, concept=concepts, source_to_concept_map=mappings, local_codes=codes
    )


def test_suggestions_use_other_mappings_without_label_leakage(spark, tmp_path):
    concepts = [
        concept(1, "Glucose level in serum"),
        concept(2, "Sodium level in serum"),
        concept(3, "Smoker"),
    ]
    mappings = [
        ("GLU", "CH_LAB", "SERU GLUCSOE", 2),
        ("BS1", "CH_LAB", "blood sugar", 1),
        ("BS2", "CH_LAB", "Sugar, blood", 3),
        ("TOB", "CH_LAB", "tobacco", 3),
    ]
    codes = [row[:3] for row in mappings]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            concept=concepts,
            source_to_concept_map=mappings,
            local_codes=codes,
        ),
    )

    def get_suggestions(mappings_df):
        rows = suggestions.suggest_targets(
            inputs.local_codes, inputs.concept, mappings_df, top=5
        ).collect()
        return {
            code: sorted(row[2:5] for row in rows)
            for (_, code), rows in group_by_code(rows).items()
        }

    with_all_mappings = get_suggestions(inputs.mappings)
    with_one_mapping = get_suggestions(inputs.mappings.filter("source_code = 'BS1'"))
    assert {code: rows[0][1] for code, rows in with_all_mappings.items()} == {
        "GLU": 1,
        "BS1": 3,
        "BS2": 1,
        "TOB": None,
    }
    assert all(
        with_all_mappings[code] == with_one_mapping[code]
        for code in ("GLU", "BS2", "TOB")
    )


def test_domain_prediction_has_no_label_leakage(spark, sample):
    inputs = Inputs(spark, sample)
    predictions = models.predict_domains(
        inputs.local_codes, inputs.mappings, inputs.concept
    ).collect()
    least_confident = min(
        (row for row in predictions if row.known_domain), key=lambda row: row.confidence
    )
    code_filter = f"source_vocabulary_id = '{least_confident[0]}' AND source_code = '{least_confident[1]}'"
    duplicated_codes_df = inputs.local_codes.union(inputs.local_codes)
    holdout_predictions_df = models.predict_domains(
        duplicated_codes_df,
        inputs.mappings.filter(f"NOT ({code_filter})"),
        inputs.concept,
    )
    assert holdout_predictions_df.filter(code_filter).first()[2:] == (
        None,
        *least_confident[3:],
    )


def test_clusters_recover_held_out_targets(spark, sample):
    inputs = Inputs(spark, sample)
    actual = clusters.cluster_unmapped_codes(
        inputs.local_codes, inputs.mappings.limit(0), 0.6
    ).collect()
    targets = {
        code: rows[0][2]
        for code, rows in group_by_code(run_query(sample, STANDARD_LINKS_SQL)).items()
        if len(rows) == 1
    }
    members = [
        (row.cluster_id, targets[row[:2]]) for row in actual if row[:2] in targets
    ]
    joint_counts, cluster_counts, target_counts = Counter(members), *map(
        Counter, zip(*members)
    )
    assert (
        mean(joint_counts[member] / cluster_counts[member[0]] for member in members)
        > 0.8
    )
    shared_target_members = [
        member for member in members if target_counts[member[1]] > 1
    ]
    assert (
        mean(
            (joint_counts[member] - 1) / (target_counts[member[1]] - 1)
            for member in shared_target_members
        )
        > 0.6
    )


def make_transposition_typos(word):
    return [
        word[:i] + word[i + 1] + word[i] + word[i + 2 :]
        for i in range(8, len(word) - 1)
    ]
