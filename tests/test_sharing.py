"""Tests for submission agreement and consensus across sites."""

import random

from termloom.plans.submissions.jobs import (
    submission_consensus,
    submission_site_agreement,
)
from tests.support import to_multiset, concept, run_sql_spec, write_tables

CONCEPTS = [concept(concept_id, "term") for concept_id in range(4)]


def make_submission_rows(submissions):
    return [
        (submission_id, *submission, None, None, None)
        for submission_id, submission in enumerate(submissions)
    ]


def test_site_agreement_with_more_than_64_sites(spark, tmp_path):
    rng = random.Random(11)
    values = ["hot"] * 20 + [f"value {n}" for n in range(40)]
    submissions = [
        (rng.choice(values), rng.randrange(5), f"site {rng.randrange(150)}")
        for _ in range(900)
    ]
    source = write_tables(
        tmp_path, concept=CONCEPTS, submissions=make_submission_rows(submissions)
    )
    assert to_multiset(submission_site_agreement(spark, source)) == run_sql_spec(
        "submission_site_agreement", source
    )


def test_consensus_ignores_case_and_surrounding_whitespace(spark, tmp_path):
    submissions = [
        ("ΟΔΟΣ\r\n", 2, "a"),
        ("\tοδος", 2, "a"),
        ("Οδος", 1, None),
        ("οδος", 1, None),
        ("οδος\xa0", 3, "b"),
    ]
    source = write_tables(
        tmp_path, concept=CONCEPTS, submissions=make_submission_rows(submissions)
    )
    assert to_multiset(submission_consensus(spark, source)) == to_multiset(
        [("οδος", 1, 1, 2, 2, 0.5), ("οδος\xa0", 3, 1, 1, 1, 1.0)]
    )
