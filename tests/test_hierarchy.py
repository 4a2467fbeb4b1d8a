"""Tests for rolling up record and person counts through a concept hierarchy."""

import random
from datetime import datetime

from termloom.operators import hierarchy
from termloom.plans.hierarchy import jobs
from tests.support import (
    to_multiset,
    concept,
    edge,
    run_sql_spec,
    collect_with_max_shuffle_rows,
    write_tables,
)


def make_source_record(record_id, person_id, source_code):
    return (
        record_id,
        person_id,
        None,
        "CH_LAB",
        source_code,
        None,
        None,
        None,
        datetime(2024, 1, 1),
    )


def test_records_are_not_shuffled_once_per_ancestor(spark, tmp_path):
    source = write_tables(
        tmp_path,
        concept=[concept(concept_id, "Level") for concept_id in range(1, 16)],
        concept_relationship=[
            edge(concept_id, concept_id + 1, "Is a") for concept_id in range(1, 15)
        ],
        source_to_concept_map=[("0", "CH_LAB", None, 1), ("1", "CH_LAB", None, 2)],
        source_records=[
            make_source_record(100 * n, 100 * (n // 2), str(n % 2)) for n in range(2000)
        ],
    )
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        lambda: jobs.descendant_record_counts(spark, source)
    )
    assert to_multiset(rows) == to_multiset(
        [
            (1, 1000, 1000, 1000),
            (2, 1000, 2000, 1000),
            *((n, 0, 2000, 1000) for n in range(3, 16)),
        ]
    )
    assert max_shuffle_rows <= 4000


def test_branches_cycles_and_multiple_targets_are_not_double_counted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hierarchy, "TARGETS_PER_ROW", 5)
    rng = random.Random(3)
    codes = [str(n) for n in range(40)]
    source = write_tables(
        tmp_path,
        concept=[concept(concept_id, "Level") for concept_id in range(50)],
        concept_relationship=[
            edge(rng.randrange(52), rng.randrange(52), "Is a") for _ in range(55)
        ]
        + [edge(1, 2, "Is a"), edge(2, 1, "Is a")],
        source_to_concept_map=[
            (rng.choice(codes), "CH_LAB", None, rng.randrange(55)) for _ in range(70)
        ],
        source_records=[
            make_source_record(
                rng.randrange(-100, 200),
                rng.choice([None, 7, rng.randrange(100)]),
                rng.choice([*codes, None]),
            )
            for _ in range(500)
        ],
    )
    assert to_multiset(jobs.descendant_record_counts(spark, source)) == run_sql_spec(
        "descendant_record_counts", source
    )
