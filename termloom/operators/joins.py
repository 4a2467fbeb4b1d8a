"""Skew-resistant equi-joins.

These joins never force a broadcast. If the other side is below the session's broadcast threshold,
Spark broadcasts it and skew is irrelevant. One-sided skew is left to adaptive query execution (AQE)
when AQE is guaranteed to split it. Otherwise hot keys are detected by sampling; only their rows are
salted, and only the matching rows on the other side are replicated. The result always equals that of
the unsalted join.

Hot keys are sampled once per table and join key, then cached. An input that contains a join is
materialized first, unless ``probe`` provides a materialized table with a similar key distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.session import run_concurrently
from termloom.sources.scratch import materialize

JoinKeys = str | Sequence[str]

# Target sample size for hot key detection. The minimum fraction also covers sources of unknown size.
SAMPLE_BYTES = 16 * 2**20
MIN_SAMPLE_FRACTION = 1e-5
# Salts per average-sized shuffle partition that a hot key would fill. Smaller buckets distribute more evenly.
SALTS_PER_PARTITION = 8
# Maximum number of distinct values to push down to a scan as an IN filter.
MAX_FILTER_VALUES = 1000
# Approximate upper bound on a task's output rows per input row in an expanding join.
FAN_OUT = 64
# Maximum number of (table, join key) entries in the hot key cache.
SALT_CACHE_SIZE = 256
ADAPTIVE_SKEW_SETTINGS = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")

_salt_cache: dict[tuple[int, int, int], dict[int, int]] = {}


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key (including null), to a ``lookup`` with few rows per key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join can't be salted")
    keys = _as_list(on)
    unsalted_join = rows.join(lookup, keys, how)
    if (
        _has_small_input(rows)
        or _is_broadcastable(lookup)
        or _can_aqe_split_skew(unsalted_join)
    ):
        return unsalted_join
    rows, salt_counts = _prepare_salting(rows, probe, keys)
    if not salt_counts:
        return rows.join(lookup, keys, how)
    rows, lookup = _salt_join_sides(rows, lookup, keys, salt_counts, "_salt")
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")


def semi_join(
    rows: DataFrame, right: DataFrame, on: JoinKeys, probe: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose join key exists in ``right``. Both sides may be skewed."""
    return skew_join(rows, _select_join_keys(right, on), on, "left_semi", probe)


def anti_join(
    rows: DataFrame, right: DataFrame, on: JoinKeys, probe: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose join key is null or missing from ``right``. Both sides may be skewed."""
    return skew_join(rows, _select_join_keys(right, on), on, "left_anti", probe)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join with skew on either side. A key that is hot on both sides is salted on both."""
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join can't be salted on both sides")
    keys = _as_list(on)
    if (
        _has_small_input(left)
        and _has_small_input(right)
        or _is_broadcastable(right)
        or how == "inner"
        and _is_broadcastable(left)
    ):
        return left.join(right, keys, how)
    (left, left_salt_counts), (right, right_salt_counts) = run_concurrently(
        left.sparkSession,
        [
            partial(_prepare_salting, left, probe, keys),
            partial(_prepare_salting, right.dropna(subset=keys), None, keys),
        ],
    )
    right = right.withColumn("_matched", F.lit(True))
    salt_columns = []
    if left_salt_counts:
        left, right = _salt_join_sides(
            left, right, keys, left_salt_counts, "_left_salt"
        )
        salt_columns.append("_left_salt")
    if right_salt_counts:
        right, left = _salt_join_sides(
            right, left, keys, right_salt_counts, "_right_salt"
        )
        salt_columns.append("_right_salt")
    joined = left.join(right, [*keys, *salt_columns], how)
    if right_salt_counts and how == "left":
        # A key that is hot on the right always has a match, so drop the unmatched replicas of its left rows.
        joined = joined.filter(
            f"_matched OR NOT {_is_hot_key_sql(keys, right_salt_counts)}"
        )
    return joined.drop("_matched", *salt_columns)


def distinct_join(
    rows: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Deduplicate ``rows`` and apply ``many_to_many_join``, using a single shuffle for both steps.

    Hot keys are salted by row hash so that duplicates stay in the same partition. If one row's duplicates
    could overload a partition, deduplication runs before the join instead, to use map-side aggregation.
    """
    keys = _as_list(on)
    if _has_small_input(rows) or _is_broadcastable(right):
        return many_to_many_join(rows.distinct(), right, keys, how, probe=rows)
    columns_sql = ", ".join(
        f"`{name}`" for name in dict.fromkeys([*keys, *rows.columns])
    )
    num_buckets = SALTS_PER_PARTITION * _shuffle_partitions(rows)
    # Duplicates hash to the same bucket, so a hot bucket indicates a heavily duplicated row.
    salt_counts = _compute_combined_salts(
        rows, [_key_hash_sql(keys), f"pmod(xxhash64({columns_sql}), {num_buckets})"]
    )
    if any(key in range(num_buckets) for key in salt_counts):
        return many_to_many_join(rows.distinct(), right, keys, how, probe=rows)
    if salt_counts:
        num_salts_sql = _salt_count_sql(keys, salt_counts)
        rows = rows.selectExpr(
            "*", f"int(pmod(xxhash64({columns_sql}), {num_salts_sql})) AS _piece"
        )
        right = right.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _piece"
        )
        keys = [*keys, "_piece"]
    # The window sorts by the join keys first, so the join reuses its sort. An aggregate would buffer the rows twice.
    partition_sql = ", ".join(
        f"`{name}`" for name in dict.fromkeys([*keys, *rows.columns])
    )
    numbered = rows.repartition(*keys).selectExpr(
        "*", f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY 1) AS _copy"
    )
    # The left side is no longer skewed, so pass an empty probe to avoid sampling it.
    joined = many_to_many_join(
        numbered.filter("_copy = 1"), right, keys, how, probe=rows.limit(0)
    )
    return joined.drop("_copy", "_piece")


def expanding_join(rows: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Run an inner join whose output may be very large even when both inputs are small.

    High fan-out keys are split across a grid of small salt buckets, regardless of which side is broadcast.
    """
    keys = _as_list(on)
    counts = right.groupBy(*keys).count().filter(f"count > {FAN_OUT}")
    hot_keys = counts.selectExpr(*keys, f"int(ceil(count / {FAN_OUT})) AS _cells")
    if hot_keys.isEmpty():
        return skew_join(rows, right, keys)
    hot_keys = materialize(hot_keys)

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        # Duplicates differ only by position, which can change on a task retry, so materialize the salt.
        salted = skew_join(df, hot_keys, keys, "left").fillna(1, ["_cells"])
        salted = materialize(
            salted.selectExpr(
                "*",
                f"pmod(hash(monotonically_increasing_id()), _cells) AS {salt_column}",
            )
        )
        replicated = salted.selectExpr(
            "* EXCEPT (_cells)", f"explode(sequence(0, _cells - 1)) AS {replica_column}"
        )
        return repartition_without_coalescing(replicated, *keys, "_row", "_column")

    grid_keys = ["_row", "_column"]
    return (
        salt_and_replicate(rows, *grid_keys)
        .join(salt_and_replicate(right, *reversed(grid_keys)), [*keys, *grid_keys])
        .drop(*grid_keys)
    )


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count. AQE would otherwise coalesce small partitions, ignoring per-row cost."""
    return rows.repartition(_shuffle_partitions(rows), *keys)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless recomputing it is cheaper than writing it."""
    return rows if _has_small_input(rows) else materialize(rows)


def key_counts(rows: DataFrame, on: JoinKeys) -> DataFrame:
    """Count rows per key in one pass. Use the result as a ``probe`` to detect hot keys without another scan."""
    return materialize_if_large(
        rows.groupBy(*_as_list(on)).agg(F.expr("count(*) AS _rows"))
    )


def precompute_hot_keys(
    rows: DataFrame, columns: Sequence[str], ids: DataFrame
) -> None:
    """Cache the hot keys of all ``columns`` in one pass, if a ``skew_join`` of each to ``ids`` will need them."""
    unsalted_join = rows.join(ids.toDF(columns[0]), columns[0], "left_semi")
    if (
        _has_small_input(rows)
        or _is_broadcastable(ids)
        or _can_aqe_split_skew(unsalted_join)
    ):
        return
    hash_exprs = [_key_hash_sql([column]) for column in columns]
    plan_hashes = [
        rows.selectExpr(f"{hash_expr} AS key").semanticHash()
        for hash_expr in hash_exprs
    ]
    cache_keys = [
        (plan_hash, _max_input_bytes(rows), _shuffle_partitions(rows))
        for plan_hash in plan_hashes
    ]
    if not all(cache_key in _salt_cache for cache_key in cache_keys):
        _salt_cache.update(
            dict.fromkeys(cache_keys, _compute_combined_salts(rows, hash_exprs))
        )


def clear_hot_key_cache() -> None:
    """Clear the cache to force resampling. Stale entries can leave a join skewed but never change its result."""
    _salt_cache.clear()


def narrowed(rows: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Pre-filter ``rows`` for a join to ``right`` on ``column``. The caller must still perform the join.

    If ``right`` has few distinct values, they are pushed down to the scan as a filter, so the rest
    of a large table is neither read nor shuffled. Otherwise ``rows`` is returned unchanged.
    """
    if _has_small_input(rows):
        return rows
    values = [
        row[0] for row in right.select(column).distinct().take(MAX_FILTER_VALUES + 1)
    ]
    return (
        rows.filter(F.col(column).isin(values))
        if len(values) <= MAX_FILTER_VALUES
        else rows
    )


def anti_join_by_id(rows: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Anti join on a unique, non-null id. Rows below the minimum id in ``right`` bypass the shuffle."""
    if _has_small_input(rows) or _is_broadcastable(right.select(column)):
        return rows.join(right, column, "left_anti")
    min_id = right.agg(F.min(column)).first()[0]
    if min_id is None:
        return rows
    unmatched = rows.filter(F.col(column) >= min_id).join(right, column, "left_anti")
    return unmatched.unionByName(rows.filter(F.col(column) < min_id))


def _as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _select_join_keys(rows: DataFrame, on: JoinKeys) -> DataFrame:
    """Select the join keys, deduplicating them unless the input is too small to justify a shuffle."""
    keys_df = rows.selectExpr(*_as_list(on))
    return keys_df if _has_small_input(rows) else keys_df.distinct()


def _can_aqe_split_skew(joined: DataFrame) -> bool:
    """Return whether AQE will split skewed partitions, which requires both sides to be shuffled just for this join."""
    if any(
        joined.sparkSession.conf.get(f"spark.sql.adaptive.{name}") != "true"
        for name in ADAPTIVE_SKEW_SETTINGS
    ):
        return False
    plan = joined._jdf.queryExecution().executedPlan()
    if plan.nodeName() != "AdaptiveSparkPlan":
        return False
    node = plan.initialPlan()
    while node.children().size() == 1:
        node = node.children().head()
    if node.nodeName() != "SortMergeJoin":
        return False
    input_lines = (
        side.children().head().simpleString(100) for side in (node.left(), node.right())
    )
    return all(
        line.startswith("Exchange") and "ENSURE_REQUIREMENTS" in line
        for line in input_lines
    )


def _prepare_salting(
    rows: DataFrame, probe: DataFrame | None, keys: list[str]
) -> tuple[DataFrame, dict[int, int]]:
    """Return ``rows`` and the salt count per hot key, materializing ``rows`` if sampling would recompute a join."""
    if probe is None:
        plan = rows._jdf.queryExecution().analyzed().toString()
        rows = probe = materialize(rows) if "Join " in plan else rows
    key_hashes = probe.selectExpr(
        f"{_key_hash_sql(keys)} AS key", *{"_rows"} & set(probe.columns)
    )
    cache_key = (
        key_hashes.semanticHash(),
        _max_input_bytes(probe),
        _shuffle_partitions(rows),
    )
    salt_counts = _salt_cache.get(cache_key)
    if salt_counts is None:
        if len(_salt_cache) >= SALT_CACHE_SIZE:
            clear_hot_key_cache()
        salt_counts = _salt_cache[cache_key] = _salts_of_hot_keys(key_hashes)
    return rows, salt_counts


def _salts_of_hot_keys(key_hashes: DataFrame) -> dict[int, int]:
    """Return salt counts by key hash for keys with more rows than an average partition.

    The number of such keys is bounded by the number of shuffle partitions.
    """
    num_partitions = _shuffle_partitions(key_hashes)
    if "_rows" not in key_hashes.columns:
        fraction = min(
            1.0,
            max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / (_max_input_bytes(key_hashes) + 1)),
        )
        key_hashes = key_hashes.sample(fraction, seed=0).withColumn("_rows", F.lit(1))
    counts_df = key_hashes.rollup("key").agg(F.expr("sum(_rows) AS count"))
    counts = dict(counts_df.orderBy(F.desc("count")).take(num_partitions + 1))
    avg_rows = counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(SALTS_PER_PARTITION * count / avg_rows)
        for key, count in counts.items()
        if count > avg_rows
    }


def _compute_combined_salts(rows: DataFrame, hash_exprs: list[str]) -> dict[int, int]:
    """Compute salt counts for several hash expressions at once. Counts are pooled, so no key gets too few salts."""
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / (_max_input_bytes(rows) + 1))
    )
    stacked = rows.sample(fraction, seed=0).selectExpr(
        f"stack({len(hash_exprs)}, {', '.join(hash_exprs)}) AS key"
    )
    num_partitions = len(hash_exprs) * _shuffle_partitions(rows)
    counts = dict(
        stacked.rollup("key").count().orderBy(F.desc("count")).take(num_partitions + 1)
    )
    avg_rows = counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(SALTS_PER_PARTITION * count / avg_rows)
        for key, count in counts.items()
        if count > avg_rows
    }


def _salt_join_sides(
    skewed_side: DataFrame,
    other_side: DataFrame,
    keys: list[str],
    salt_counts: dict[int, int],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_side`` and replicate the matching rows of ``other_side`` once per salt."""
    map_entries_sql = ", ".join(
        f"{key}L, {count}" for key, count in salt_counts.items()
    )
    num_salts_sql = f"if({_is_hot_key_sql(keys, salt_counts)}, map({map_entries_sql})[{_key_hash_sql(keys)}], 1)"
    hashable_columns = [
        f"`{name}`"
        for name, dtype in skewed_side.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition id spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    return (
        skewed_side.selectExpr(
            "*",
            f"pmod(hash(spark_partition_id(), {', '.join(hashable_columns)}), {num_salts_sql}) AS {salt_column}",
        ),
        other_side.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS {salt_column}"
        ),
    )


def _salt_count_sql(keys: list[str], salt_counts: dict[int, int]) -> str:
    """Build a SQL expression for the salt count of a row's join key."""
    map_entries_sql = ", ".join(
        f"{key}L, {count}" for key, count in salt_counts.items()
    )
    return f"if({_is_hot_key_sql(keys, salt_counts)}, map({map_entries_sql})[{_key_hash_sql(keys)}], 1)"


def _is_hot_key_sql(keys: list[str], salt_counts: dict[int, int]) -> str:
    return "{} IN ({})".format(
        _key_hash_sql(keys), ", ".join(f"{key}L" for key in salt_counts)
    )


def _key_hash_sql(keys: list[str]) -> str:
    """Build SQL that hashes the join key identically on both sides, even if one is int and the other bigint."""
    return "xxhash64({})".format(", ".join(f"CAST(`{key}` AS string)" for key in keys))


def _has_small_input(rows: DataFrame) -> bool:
    """Return whether every source table is small enough to broadcast, and so can't overload a task."""
    return _max_input_bytes(rows) <= _broadcast_threshold(rows)


def _is_broadcastable(rows: DataFrame) -> bool:
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _broadcast_threshold(rows)


def _max_input_bytes(rows: DataFrame) -> int:
    """Return the estimated size in bytes of the largest table that a DataFrame reads."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _shuffle_partitions(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.numShufflePartitions()
