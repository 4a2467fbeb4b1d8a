"""Read and write custom-format files on a shared file system from Spark tasks.

Each task attempt writes to a unique file name and records that name in a manifest row.
Spark commits manifest rows from only one successful attempt per task, so files from failed,
lost or speculative attempts are never listed or read.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from termloom.sources.files import Folder

FILES_DIR = "files"
MANIFEST_DIR = "manifest"


def prepare_output(spark: SparkSession, location: str) -> str:
    """Create the directory that tasks write to and return its URI. Fails if a manifest already exists."""
    folder = Folder(spark, location)
    if folder.exists(MANIFEST_DIR):
        raise FileExistsError(f"{location} already holds an output")
    folder.make(FILES_DIR)
    return folder.uri(FILES_DIR)


def commit_output(manifest_df: DataFrame, location: str) -> None:
    """Run the tasks that produce ``manifest_df`` and write its rows to a single JSON Lines file."""
    manifest_df.repartition(1).write.json(
        Folder(manifest_df.sparkSession, location).path(MANIFEST_DIR)
    )


def read_manifest(
    spark: SparkSession, location: str, schema: str
) -> tuple[DataFrame, str]:
    """Return the manifest of a committed output and the base URI for its file names."""
    folder = Folder(spark, location)
    if not folder.exists(f"{MANIFEST_DIR}/_SUCCESS"):
        raise FileNotFoundError(f"{location} holds no finished output")
    return spark.read.schema(schema).json(folder.path(MANIFEST_DIR)), folder.uri(
        FILES_DIR
    )


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Create one partition per file. The rows are tiny, so Spark would otherwise assign them all to one task."""
    return files_df.repartition(max(files_df.count(), 1))


def attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"shard-{TaskContext.get().partitionId():07d}-{uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
