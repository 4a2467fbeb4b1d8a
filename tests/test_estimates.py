"""Test approximate aggregates against exact results, on tables large enough to cause sketch estimation error."""

import math
import random
from datetime import datetime

import pytest

from termloom import sql_specs
from termloom.plans.records.jobs import (
    approx_frequent_codes,
    approx_persons_per_target,
    approx_value_quantiles,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import run_query, write_tables

LINKED_RECORDS_SQL = f"source_records JOIN ({sql_specs.load_statement('code_links')}) USING (source_vocabulary_id, source_code)"


@pytest.fixture(scope="module", params=["sample", "odd", "large"])
def source(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    if request.param == "odd":
        return write_tables(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=5)
        )
    rng = random.Random(6)
    codes = (
        ["hot"] * 100_000
        + [f"near {n}" for n in range(100) for _ in range(220 + n)]
        + [*map(str, range(170_000))]
    )
    rng.shuffle(codes)
    loaded_at = datetime(2024, 1, 1)
    records = [
        (
            record_id,
            rng.randrange(60_000),
            rng.choice("ab"),
            "CH_LAB",
            code,
            rng.expovariate(1),
            "mg",
            None,
            loaded_at,
        )
        for record_id, code in enumerate(codes)
    ]
    mappings = [
        ("hot", "CH_LAB", None, 1),
        *((f"near {n}", "CH_LAB", None, n % 5) for n in range(100)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        source_records=records,
        source_to_concept_map=mappings * 2,
    )


def test_person_estimates(spark, source):
    exact = run_query(
        source,
        f"""SELECT target_concept_id, facility, count(*), count(DISTINCT person_id)
            FROM {LINKED_RECORDS_SQL}
            WHERE person_id IS NOT NULL AND facility IS NOT NULL
            GROUP BY target_concept_id, ROLLUP (facility)""",
    )
    actual = approx_persons_per_target(spark, source).collect()
    estimates = {row[:2]: row for row in actual}
    assert len(actual) == len(exact) > 0
    for *key, record_count, person_count in exact:
        assert estimates[tuple(key)].record_count == record_count
        assert abs(estimates[tuple(key)].person_estimate - person_count) <= max(
            0.05 * person_count, 2
        )


def test_frequent_codes(spark, source):
    sql = "SELECT source_vocabulary_id, source_code, count(*) FROM source_records GROUP BY ALL"
    exact = {row[:2]: row[2] for row in run_query(source, sql) if None not in row}
    mapped_codes = {
        row[:2] for row in run_query(source, sql_specs.load_statement("code_links"))
    }
    total = sum(exact.values())
    actual = approx_frequent_codes(spark, source).collect()
    codes = {row[:2] for row in actual}
    assert len(codes) == len(actual)
    assert codes >= {code for code, count in exact.items() if count >= 0.001 * total}
    for row in actual:
        assert exact[row[:2]] >= 0.0008 * total
        assert abs(row.count_estimate - exact[row[:2]]) <= 0.0002 * total
        assert row.is_mapped is (row[:2] in mapped_codes)


def test_value_quantiles(spark, source):
    exact = run_query(
        source,
        f"""SELECT target_concept_id, unit_source_value, list_sort(list(value_as_number))
            FROM {LINKED_RECORDS_SQL} WHERE isfinite(value_as_number) GROUP BY ALL""",
    )
    actual = approx_value_quantiles(spark, source).collect()
    profiles = {row[:2]: row for row in actual}
    assert len(actual) == len(exact) > 0
    for target, unit, values in exact:
        profile = profiles[target, unit]
        count = len(values)
        assert (profile.value_count, profile.min_value, profile.max_value) == (
            count,
            values[0],
            values[-1],
        )
        assert profile.p05 <= profile.p50 <= profile.p95
        for column, quantile in [("p05", 0.05), ("p50", 0.5), ("p95", 0.95)]:
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert values[min_rank - 1] <= profile[column] <= values[max_rank - 1]
