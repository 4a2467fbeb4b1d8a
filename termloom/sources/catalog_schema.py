"""Read and replace tables by name in a schema of the session catalog."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.session import run_concurrently
from termloom.sources.files import Folder

REPLACEABLE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class CatalogSchema:
    """A catalog schema identified by its SQL name. Can be used in place of a ``Warehouse`` for reads."""

    spark: SparkSession
    location: str

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str, schema: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table, selecting and casting its columns to ``schema`` if given."""
        df = self.spark.table(self._qualified(name))
        return _cast_to_schema(df, schema) if schema else df

    def columns(self, name: str, files: int | None = None) -> set[str]:
        """Return the lowercase column names from the catalog. ``files`` is ignored, as no files are inspected."""
        return {column.lower() for column in self.read(name).columns}

    def stamp(self, name: str) -> list[str]:
        """Return a fingerprint of a table's rows. Scans the table once, as not every catalog reports changes."""
        stats = (
            self.read(name)
            .selectExpr("count(*)", "sum(xxhash64(to_json(struct(*)))::decimal(38))")
            .first()
        )
        return [f"{self._qualified(name)} {tuple(stats)}"]

    def folder(self) -> Folder:
        """Return the schema's storage folder."""
        return Folder(
            self.spark, self.spark.catalog.getDatabase(self.location).locationUri
        )

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        before_switching: Callable[[], None] = lambda: None,
    ) -> None:
        """Replace table contents, preserving column order, types, format and partitioning. Creates missing tables.

        All data is written to new folders first, so a failed cast raises before any table has changed.
        The table locations are then switched to these folders. Old files are not deleted.
        """
        switches = run_concurrently(
            self.spark, [partial(self._prepare, *item) for item in tables.items()]
        )
        before_switching()
        for switch in switches:
            switch()

    def _prepare(self, name: str, df: DataFrame) -> Callable[[], None]:
        """Stage a table's new data and return a callback that switches the table to it."""
        table = self._qualified(name)
        if not self.has(name):
            return partial(df.write.saveAsTable, table)
        target_schema = dict(self.read(name).dtypes)
        if self.columns(name) != set(df.columns):
            raise ValueError(
                f"{table} must have exactly the columns {', '.join(df.columns)}"
            )
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        if (
            metadata.get("provider", "").lower() not in REPLACEABLE_FORMATS
            or "num_buckets" in metadata
        ):
            raise ValueError(
                f"{table} must be a {' or '.join(REPLACEABLE_FORMATS)} table without buckets"
            )
        folder = Folder(self.spark, self.folder().path(f"{name}-{uuid4().hex}"))
        partition_by = metadata.get("partition_columns")
        _cast_to_schema(df, target_schema).write.save(
            folder.location, metadata["provider"], partitionBy=partition_by
        )
        return partial(self._point_at, table, folder, bool(partition_by))

    def _point_at(self, table: str, folder: Folder, is_partitioned: bool) -> None:
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION {_quote_sql_literal(folder.location)}"
        )
        if is_partitioned:
            # The catalog stores a location per partition. Partitions with no remaining rows get an empty folder.
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
                pairs = (segment.split("=") for segment in partition.split("/"))
                spec = ", ".join(
                    f"`{column}` = {_quote_sql_literal(unquote(value))}"
                    for column, value in pairs
                )
                folder.make(partition)
                location = _quote_sql_literal(folder.path(partition))
                self.spark.sql(
                    f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {location}"
                )
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    def _qualified(self, name: str) -> str:
        return f"{self.location}.{name}"


def _quote_sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    return df.select(
        *(F.col(column).cast(dtype).alias(column) for column, dtype in schema.items())
    )
