"""Tests for joins and row numbering under skew: one key or duplicate group holds a third of the rows."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from termloom import DEFAULT_SETTINGS
from termloom.operators import drugs, joins
from termloom.operators.joins import (
    expanding_join,
    many_to_many_join,
    semi_join,
    narrowed,
    anti_join,
    skew_join,
)
from termloom.operators.numbering import (
    add_row_numbers,
    rank_with_cumulative_share,
    add_exclusive_running_total,
)
from termloom.operators.records import get_latest_versions
from termloom.operators.relationships import build_mapping_edges
from termloom.operators.snapshots import extend_history, join_targets_as_of
from termloom.sources.inputs import Inputs
from termloom.sources.scratch import materialize
from tests.support import (
    LOCAL,
    to_multiset,
    max_join_output_rows,
    local_concept,
    run_sql_spec,
    make_file_backed_df,
    collect_with_max_shuffle_rows,
    write_tables,
)

ROWS = (
    [("hot", 0)] * 3000
    + [(None, 1)] * 1500
    + [(f"key {n % 900}", n) for n in range(4500)]
)
LOOKUP = [
    ("hot", -1),
    ("hot", -2),
    (None, -3),
    *((f"key {n}", n) for n in range(0, 900, 2)),
]
# The non-null hot keys in this lookup have only a few rows on the other side of the join.
SKEWED_LOOKUP = (
    LOOKUP
    + [("key 1", n) for n in range(600)]
    + [("key 3", 0)] * 600
    + [(None, 0)] * 600
)


def expected_join_rows(rows, lookup, how):
    values_by_key = {}
    for key, value in lookup:
        if key is not None:
            values_by_key.setdefault(key, []).append(value)
    if how in ("left_semi", "left_anti"):
        return to_multiset(
            row for row in rows if (row[0] in values_by_key) == (how == "left_semi")
        )
    return to_multiset(
        (*row, value)
        for row in rows
        for value in values_by_key.get(row[0], [None] * (how == "left"))
    )


def collect_with_max_partition_fraction(df):
    rows = df.select("*", F.spark_partition_id()).collect()
    return to_multiset(row[:-1] for row in rows), max(
        Counter(row[-1] for row in rows).values()
    ) / len(rows)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins and AQE disabled so they cannot mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.files.minPartitionNum", "24")
    return session


@pytest.fixture(scope="module")
def frames(session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skew")
    return (
        make_file_backed_df(
            session, folder / "rows", {"key": "string", "n": "bigint"}, ROWS, files=24
        ),
        make_file_backed_df(
            session, folder / "lookup", {"key": "string", "value": "bigint"}, LOOKUP
        ),
        make_file_backed_df(
            session,
            folder / "hot",
            {"key": "string", "value": "bigint"},
            SKEWED_LOOKUP,
            files=24,
        ),
    )


def test_plain_join_is_skewed(frames):
    assert (
        collect_with_max_partition_fraction(frames[0].join(frames[1], "key", "left"))[1]
        > 0.5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_is_correct_and_balanced(frames, how):
    actual, max_fraction = collect_with_max_partition_fraction(
        skew_join(frames[0], frames[1], "key", how)
    )
    assert actual == expected_join_rows(ROWS, LOOKUP, how)
    assert max_fraction < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_is_correct_and_balanced(frames, how):
    actual, max_fraction = collect_with_max_partition_fraction(
        many_to_many_join(frames[0], frames[2], "key", how)
    )
    assert actual == expected_join_rows(ROWS, SKEWED_LOOKUP, how)
    assert max_fraction < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "lookup", [LOOKUP, SKEWED_LOOKUP], ids=["few partners", "hot partners"]
)
def test_distinct_join_is_correct_and_balanced(session, frames, tmp_path, how, lookup):
    rows = [(key, n) for key in ("hot", None) for n in [None, *range(1500)]] + ROWS[
        4500:
    ]
    left_df = make_file_backed_df(
        session,
        tmp_path / "rows",
        {"key": "string", "n": "bigint"},
        rows + rows[::3],
        files=7,
    )
    right_df = frames[1] if lookup is LOOKUP else frames[2]
    actual, max_fraction = collect_with_max_partition_fraction(
        joins.distinct_join(left_df, right_df, "key", how)
    )
    assert actual == expected_join_rows(rows, lookup, how)
    assert max_fraction < 0.2


def test_distinct_join_deduplicates_before_shuffling(frames):
    actual, max_shuffle_rows = collect_with_max_shuffle_rows(
        lambda: joins.distinct_join(frames[0], frames[1], "key", "left")
    )
    assert to_multiset(actual) == expected_join_rows(set(ROWS), LOOKUP, "left")
    assert max_shuffle_rows < 0.6 * len(ROWS)


def test_as_of_join_shuffles_and_sorts_records_once(session, tmp_path, monkeypatch):
    jan, feb, mar = dates = [date(2024, month, 1) for month in (1, 2, 3)]
    mappings = [
        (jan, "A", 1),
        (jan, "A", 1),
        (feb, "A", 2),
        (mar, "A", 1),
        (mar, "A", 2),
        (mar, "A", 0),
    ]
    mappings += [(jan, None, 3), (jan, "B", None)]
    archive = [
        (snapshot_date, code, "CH_LAB", None, target)
        for snapshot_date, code, target in mappings
    ]
    records = [
        (
            n,
            None,
            None,
            vocabulary,
            code,
            None,
            None,
            None,
            datetime(2023, 12, 1, hour) + timedelta(days=n),
        )
        for n in range(120)
        for vocabulary, code in [
            ("CH_LAB", "A"),
            ("CH_LAB", "B"),
            ("CH_LAB", None),
            (None, "A"),
        ]
        for hour in (1, 1, 2)
    ]
    folder = write_tables(tmp_path, mapping_archive=archive, source_records=records)
    inputs = Inputs(session, folder)
    # Disable salting: with so few periods, every key would be detected as hot.
    monkeypatch.setattr(joins, "_salts_of_hot_keys", lambda hashes: {})
    targets_df = join_targets_as_of(
        inputs.records, materialize(extend_history(None, inputs.archive, dates)), dates
    )
    plan = targets_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Sort [") == 2
    assert to_multiset(targets_df) == run_sql_spec("record_targets_as_of", folder)


def test_expanding_join_is_correct(frames):
    assert to_multiset(
        expanding_join(frames[0], frames[2], "key")
    ) == expected_join_rows(ROWS, SKEWED_LOOKUP, "inner")


def test_hot_code_edges_are_balanced_even_when_both_sides_are_broadcastable(
    spark, tmp_path
):
    concepts = [local_concept(LOCAL + n, "hot", "CH_LAB", "HOT") for n in range(2000)]
    folder = write_tables(
        tmp_path,
        concept=concepts,
        source_to_concept_map=[("HOT", "CH_LAB", "hot", 1)] * 2000,
    )
    edges_df = build_mapping_edges(
        Inputs(spark, folder).concept, Inputs(spark, folder).mappings, DEFAULT_SETTINGS
    )
    partition_sizes = [
        count for _, count in edges_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000_000 and max(partition_sizes) < 1_300_000


def test_package_with_many_validity_windows_avoids_join_explosion(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2020, 1, 1)
    days = [start + timedelta(days=n) for n in range(3000)]
    windows = [
        (day.date(), day.date() + timedelta(days=rng.randrange(-2, 9)))
        for day in rng.choices(days, k=1000)
    ]
    windows[500] = (None, days[700].date())
    packages = [
        (n, None, None, "NDC", None, None, "12345678901", *window, None)
        for n, window in enumerate(windows, 1)
    ]
    records = [
        (n, 1, "12345678901", 1, None, 1.0, rng.choice([*days, None]), start)
        for n in range(20_000)
    ]
    folder = write_tables(tmp_path, concept=packages, drug_records=records)
    inputs = Inputs(spark, folder)
    result_df = drugs.standardize(inputs.drug_records, inputs.concept, inputs.edges)
    assert (
        max_join_output_rows(result_df) == len(records)
        and max_join_output_rows(drugs.build_package_timeline(inputs.concept)) < 25_000
    )
    assert to_multiset(
        (*row[:2], *row[-4:]) for row in result_df.collect()
    ) == run_sql_spec("drug_record_standardize", folder)


@pytest.fixture
def sampled(monkeypatch):
    """Record the query plans that are sampled for hot keys."""
    plans = []
    original_sampler = joins._salts_of_hot_keys

    def record_plan_and_sample(hashes):
        plans.append(hashes._jdf.queryExecution().analyzed().toString())
        return original_sampler(hashes)

    joins.clear_hot_key_cache()
    monkeypatch.setattr(joins, "_salts_of_hot_keys", record_plan_and_sample)
    return plans


def test_hot_key_sampling_is_cached_and_skips_upstream_joins(frames, sampled):
    joined_df = skew_join(frames[0], frames[1], "key")
    semi_join(frames[0], frames[2], "key")
    assert len(sampled) == 1
    assert to_multiset(semi_join(joined_df, frames[1], "key")) == expected_join_rows(
        ROWS, LOOKUP, "inner"
    )
    assert len(sampled) == 2 and "Join" not in sampled[1]


@pytest.mark.parametrize("column", ["a", "b"])
def test_precomputed_hot_keys_balance_joins_on_either_column(
    session, tmp_path, sampled, column
):
    # Each column has its own hot key, covering 10% of the rows.
    pairs = [(n if n % 10 else -1, -2 if n % 10 == 1 else n) for n in range(8000)] + [
        (None, None)
    ]
    pairs_df = make_file_backed_df(
        session, tmp_path / "rows", {"a": "bigint", "b": "bigint"}, pairs, files=8
    )
    ids_df = make_file_backed_df(
        session, tmp_path / "ids", {"id": "bigint"}, [(n,) for n in range(-2, 8000)]
    )
    joins.precompute_hot_keys(pairs_df, ["a", "b"], ids_df)
    actual, max_fraction = collect_with_max_partition_fraction(
        skew_join(pairs_df, ids_df.toDF(column), column, "left_semi").select("a", "b")
    )
    assert actual == to_multiset(pairs[:-1]) and max_fraction < 0.1 and not sampled


def test_skew_join_defers_to_aqe_only_when_it_can_split_partitions(
    spark, frames, sampled
):
    aqe_session = spark.newSession()
    aqe_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    aqe_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    aqe_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = aqe_session.range(60_000, numPartitions=24).selectExpr(
        "if(id % 4 > 0, 'hot', string(id)) AS key", "id"
    )
    lookup_df = aqe_session.read.parquet(*frames[1].inputFiles())
    assert (
        collect_with_max_partition_fraction(
            skew_join(skewed_df, lookup_df, "key", "left")
        )[1]
        < 0.2
        and not sampled
    )
    skew_join(skewed_df, lookup_df.groupBy("key").count(), "key")
    assert len(sampled) == 1


def test_semi_and_anti_joins_are_complementary(frames):
    assert to_multiset(semi_join(frames[0], frames[2], "key")) == expected_join_rows(
        ROWS, SKEWED_LOOKUP, "left_semi"
    )
    assert to_multiset(anti_join(frames[0], frames[2], "key")) == expected_join_rows(
        ROWS, SKEWED_LOOKUP, "left_anti"
    )


def test_prefilter_applies_only_to_small_key_sets(frames, session):
    assert to_multiset(narrowed(frames[0], frames[1], "key")) == expected_join_rows(
        ROWS, LOOKUP, "left_semi"
    )
    assert to_multiset(
        narrowed(frames[0], session.range(2, 2000).toDF("n"), "n")
    ) == to_multiset(ROWS)


def test_unrepresentative_probe_does_not_change_join_result(frames):
    assert to_multiset(
        skew_join(frames[0], frames[1], "key", "left", probe=frames[2])
    ) == expected_join_rows(ROWS, LOOKUP, "left")


def test_semi_join_supports_unhashable_columns(frames):
    map_df = frames[0].selectExpr("*", "map('n', n) AS tags")
    assert to_multiset(
        semi_join(map_df, frames[1], "key").selectExpr("key", "tags.n")
    ) == expected_join_rows(ROWS, LOOKUP, "left_semi")


def test_skew_join_rejects_full_outer_join(frames):
    with pytest.raises(ValueError, match="full"):
        skew_join(frames[0], frames[1], "key", "full")


def test_latest_versions_applies_group_limit_before_shuffling(frames, capsys):
    get_latest_versions(frames[0].toDF("record_id", "n"), ["n"]).explain()
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )


def expected_numbered_rows(rows, start):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, (row[0] or "").encode(), row[1])
    )
    return to_multiset(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start)
    )


def test_row_numbering_spreads_duplicates_across_partitions(frames):
    result_df = add_row_numbers(frames[0], ["key", "n"], "id", first=2**31)
    assert to_multiset(result_df) == expected_numbered_rows(ROWS, 2**31)
    assert max(
        row["count"] for row in result_df.groupBy(F.input_file_name()).count().collect()
    ) < 0.15 * len(ROWS)


@pytest.mark.parametrize("files", [1, 7])
def test_row_numbers_follow_utf8_order_regardless_of_partitioning(
    spark, tmp_path, files
):
    rows = [
        (key, n % 3)
        for n, key in enumerate([None, "", "a", "B", "é", "\uff21", "🧪"] * 5)
    ]
    random.Random(files).shuffle(rows)
    df = make_file_backed_df(
        spark, tmp_path / "rows", {"key": "string", "n": "bigint"}, rows, files
    )
    assert to_multiset(
        add_row_numbers(df, ["key", "n"], "id")
    ) == expected_numbered_rows(rows, 1)


def test_cumulative_share_continues_across_partitions(session, tmp_path):
    weights = list(range(200, 0, -1))
    df = make_file_backed_df(
        session,
        tmp_path / "rows",
        {"weight": "bigint"},
        [(weight,) for weight in weights],
        3,
    )
    expected = [
        (weight, rank, sum(weights[:rank]) / sum(weights))
        for rank, weight in enumerate(weights, 1)
    ]
    assert to_multiset(
        rank_with_cumulative_share(df, [F.desc("weight")], "weight", "rank", "share")
    ) == to_multiset(expected)


def test_running_totals_reset_per_group_and_continue_across_partitions(
    session, tmp_path
):
    groups = {"hot": range(900), "one": [7], "small": range(40)}
    rows = [(key, n) for key, amounts in groups.items() for n in amounts]
    df = make_file_backed_df(
        session, tmp_path / "rows", {"key": "string", "n": "bigint"}, rows, 3
    )
    expected = [
        (key, n, total - n)
        for key in groups
        for n, total in zip(groups[key], accumulate(groups[key]))
    ]
    assert to_multiset(
        add_exclusive_running_total(df, "key", ["n"], "n", "before")
    ) == to_multiset(expected)


def test_task_retries_do_not_drop_or_duplicate_rows(frames):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 3
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("executor lost")

    flaky_df = frames[0].mapInArrow(fail_once, frames[0].schema)
    matched_df = skew_join(flaky_df, frames[1], "key", "left_semi", probe=frames[0])
    assert to_multiset(
        add_row_numbers(matched_df, ["key", "n"], "id")
    ) == expected_numbered_rows(
        expected_join_rows(ROWS, LOOKUP, "left_semi").elements(), 1
    )
