"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import termloom
from termloom.sources.files import ManagedFolder
from termloom.sources.scratch import get_checkpoint_root

# Result columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]

# Target chunk size for processing texts. A longer text is processed whole, never split across chunks.
CHUNK_BYTES = 2 * 2**20

_shipped_to: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty chunk of ``df``."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's chunks."""
    to_batch = prepare_tasks(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(to_batch, func(_iter_chunks(batches))), schema
    )


def apply_chunk_udf(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *columns: Column,
) -> Column:
    """Return a struct column computed by applying ``func`` to chunks of ``columns``. Other columns stay in the JVM."""
    to_batch = prepare_tasks(spark, schema)

    def apply(rows: pa.Array) -> pa.Array:
        chunks = _iter_chunks(iter([pa.RecordBatch.from_struct_array(rows)]))
        return pa.concat_arrays(
            [to_batch(func(chunk)).to_struct_array() for chunk in chunks]
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()(
        F.struct(*columns)
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in a task's memory."""
    to_batch = prepare_tasks(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def prepare_tasks(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Make this library importable in tasks and return a function that builds record batches with ``schema``."""
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive, non-empty index ranges, each totaling less than ``limit`` excluding its last item."""
    offsets = np.cumsum(sizes) - sizes
    range_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*range_starts.tolist(), len(sizes)])


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in split_by_size(row_sizes, CHUNK_BYTES):
            yield batch.slice(start, stop - start)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to executors via shared storage, once per SparkContext.

    Skipped if the library is running from an archive, since it was already distributed with ``--py-files``.
    """
    package_dir = Path(termloom.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        # Don't use a scratch table: the archive must remain available to executors added later.
        folder = ManagedFolder(spark, get_checkpoint_root(spark), "library")
        folder.create("termloom-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri("termloom-tasks.zip"))
        _shipped_to.add(spark.sparkContext)
