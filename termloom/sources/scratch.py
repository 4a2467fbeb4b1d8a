"""Intermediate tables in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet there. These tables survive executor loss and, unlike
checkpointed RDDs, give the optimizer accurate size statistics and support column pruning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termloom.session import configured
from termloom.sources.files import ManagedFolder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder from ``spark.checkpoint.dir`` or the SparkContext. Optional only in local mode."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    folder = tempfile.mkdtemp(prefix="termloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch folder under the checkpoint root, registered with the current scope if there is one."""
    folder = ManagedFolder(spark, get_checkpoint_root(spark), label)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit.

    DataFrames returned by jobs may read from these folders, so consume or write them inside the block.
    """
    folders: list[ManagedFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def build_with_scratch_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Build a DataFrame, then delete the scratch folders created by ``build`` that the result does not read."""
    with scratch_scope():
        folders = _scoped_scratch_folders.get()
        result_df = build()
        input_files = " ".join(result_df.inputFiles()) if folders else ""
        referenced_folders = [
            folder
            for folder in folders
            if folder.location.rpartition("/")[2] in input_files
        ]
        for folder in referenced_folders:
            folders.remove(folder)
    _scoped_scratch_folders.get([]).extend(referenced_folders)
    return result_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each write's shuffle files when it finishes instead of at garbage collection.

    Peak disk usage for a chain of materialized steps is then its largest shuffle rather than the sum of all.
    """
    return configured(spark, SHUFFLE_CLEANUP_KEY, "true")


@dataclass(frozen=True)
class Step:
    """The materialized state of one iteration, with the number of rows that need another iteration."""

    rows: DataFrame
    active: int
    folder: ManagedFolder

    def followed_by(self, df: DataFrame, active_condition: str = "true") -> Step:
        """Materialize the next step and discard this one."""
        next_step = materialize_step(df, active_condition)
        self.discard()
        return next_step

    def discard(self) -> None:
        """Delete this step's files. ``rows`` must not be read afterwards."""
        self.folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch folder and reading it back."""
    return _write_and_read(df, new_folder(df.sparkSession, "staged"))


def materialize_step(df: DataFrame, active_condition: str = "true") -> Step:
    """Materialize ``df`` and count the rows matching the SQL predicate ``active_condition`` in the same pass."""
    folder = new_folder(df.sparkSession, "step")
    observation = Observation()
    stored_df = _write_and_read(
        df.observe(observation, F.expr(f"count_if({active_condition}) AS active")),
        folder,
    )
    return Step(stored_df, observation.get["active"], folder)


def _write_and_read(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.parquet(folder.location)
    return df.sparkSession.read.schema(df.schema).parquet(folder.location)
