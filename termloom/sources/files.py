"""Helpers for small metadata files on the Hadoop file system that stores the tables."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, so that non-Spark readers resolve the same location."""
        return self._fs.makeQualified(self._hadoop_path(name)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._hadoop_path(name)).isFile()

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._hadoop_path(name)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the relative path of the last glob match in sort order, or None if nothing matches."""
        status = self._last_status(pattern)
        depth = pattern.count("/") + 1
        return (
            "/".join(status.getPath().toString().split("/")[-depth:])
            if status
            else None
        )

    def stamp(self, name: str) -> str:
        """Return a metadata-only fingerprint that changes when a file or folder is rewritten, but not when moved."""
        status = self._last_status(f"{name}/*") or self._fs.getFileStatus(
            self._hadoop_path(name)
        )
        return f"{status.getPath().getName()} {status.getModificationTime()} {self.size(name)}"

    def data_files(self, name: str) -> Iterator[tuple[str, int]]:
        """Yield the name and size of a file, or of each file under a folder that Spark does not treat as hidden."""
        status = self._fs.getFileStatus(self._hadoop_path(name))
        if status.isFile():
            yield name, status.getLen()
            return
        for entry in self._fs.listStatus(status.getPath()):
            if not (child := entry.getPath().getName()).startswith(("_", ".")):
                child_path = f"{name}/{child}"
                yield from (
                    [(child_path, entry.getLen())]
                    if entry.isFile()
                    else self.data_files(child_path)
                )

    def parquet_columns(self, name: str) -> set[str]:
        """Return lowercase column names from a Parquet file's footer and partition path, without a Spark job."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._fs.getConf(), self._hadoop_path(name))
        fields = footer.getFileMetaData().getSchema().getFields()
        partition_columns = [
            segment.partition("=")[0] for segment in name.split("/") if "=" in segment
        ]
        return {
            column.lower()
            for column in [
                *(field.getName() for field in fields.toArray()),
                *partition_columns,
            ]
        }

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._hadoop_path(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._hadoop_path(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"another writer created {self.path(name)} first")

    def _last_status(self, pattern: str) -> Any:
        matches = self._fs.globStatus(self._hadoop_path(pattern))
        return matches[len(matches) - 1] if matches else None

    def _hadoop_path(self, name: str) -> Any:
        return self._new_path(self.path(name))


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._new_path(self.location), True)
