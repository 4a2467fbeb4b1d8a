"""Consecutive row numbers and running totals in a global order, without a single-partition window.

Rows are range-partitioned into sorted blocks and materialized once. The block sizes then determine
each block's offset. Only these sizes, one row per shuffle partition, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.sources.scratch import materialize

SortKeys = Sequence[str | Column]

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
POSITION_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, order_by: SortKeys, output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_column``, starting at ``first`` in the given order.

    The result is deterministic and independent of input partitioning, provided that rows which
    tie on ``order_by`` are exact duplicates.
    """
    blocks = _sort_into_blocks(df, order_by)
    block_sizes = dict(blocks.groupBy("_block").count().collect())
    return blocks.withColumn(
        output_column, F.expr(f"{_block_offset_sql(block_sizes, first)} + _position")
    ).drop("_block", "_position")


def rank_with_cumulative_share(
    df: DataFrame,
    order_by: SortKeys,
    weight_column: str,
    rank_column: str,
    share_column: str,
) -> DataFrame:
    """Add a 1-based rank and the cumulative share of ``weight_column`` up to and including each row."""
    blocks = _sort_into_blocks(df, order_by)
    block_totals = (
        blocks.groupBy("_block").agg(F.count("*"), F.sum(weight_column)).collect()
    )
    block_sizes = {block: size for block, size, _ in block_totals}
    block_weights = {block: total for block, _, total in block_totals}
    running_sum_sql = f"sum({weight_column}) OVER (PARTITION BY _block ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    return blocks.selectExpr(
        "* EXCEPT (_block, _position)",
        f"{_block_offset_sql(block_sizes, 1)} + _position AS {rank_column}",
        f"try_divide({_block_offset_sql(block_weights, 0)} + {running_sum_sql}, {sum(block_weights.values())}L) AS {share_column}",
    )


def add_exclusive_running_total(
    df: DataFrame,
    group_key: str,
    order_by: SortKeys,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the sum of ``value_column`` over preceding rows with the same non-null ``group_key``.

    Groups may be arbitrarily skewed: each window covers at most one block, or one row per block.
    """
    blocks = _sort_into_blocks(df, [group_key, *order_by])
    offsets = (
        blocks.groupBy(group_key, "_block")
        .agg(F.sum(value_column).alias("_total"))
        .selectExpr(
            group_key,
            "_block",
            f"sum(_total) OVER (PARTITION BY {group_key} ORDER BY _block) - _total AS _start",
        )
    )
    running_sum_sql = f"sum({value_column}) OVER (PARTITION BY {group_key}, _block ORDER BY _position ROWS UNBOUNDED PRECEDING)"
    return blocks.join(offsets, [group_key, "_block"]).selectExpr(
        "* EXCEPT (_block, _position, _start)",
        f"_start + {running_sum_sql} - {value_column} AS {output_column}",
    )


def _sort_into_blocks(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Range-partition and sort the rows, adding each row's block id and position within the block.

    The result is materialized because range boundaries are sampled and can differ between evaluations.
    The input partition id is the final range key, so a large group of duplicates spans several blocks.
    """
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _block",
            f"monotonically_increasing_id() & {POSITION_MASK} AS _position",
        )
    )


def _block_offset_sql(block_totals: dict[int, int], first: int) -> str:
    """Build SQL for a row's block offset: ``first`` plus the totals of all preceding blocks."""
    offsets = accumulate(
        (block_totals.get(block, 0) for block in range(max(block_totals, default=0))),
        initial=first,
    )
    return "array({})[_block]".format(", ".join(f"{offset}L" for offset in offsets))
