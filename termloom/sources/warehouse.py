"""Versioned folders of Parquet tables with atomic multi-table commits.

Parquet files are immutable, so a job writes each new table to its own folder and then creates
a small version manifest that lists the current folder of every table::

    concept.parquet             an external (unversioned) table, written by another tool
    concept/data-5f0c.../       a table written by a job
    _versions/00000001.json     a manifest; its tables become current as soon as it exists

Readers therefore see all tables of a commit or none. Nothing is overwritten or deleted, so
a job can safely publish to the folder it reads from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, wraps
from itertools import islice
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from termloom.session import run_concurrently
from termloom.sources import schemas
from termloom.sources.files import Folder
from termloom.sources.scratch import new_folder, build_with_scratch_cleanup


@dataclass(frozen=True)
class Table:
    """Metadata for a written table: its data paths (oldest first), its schema and the run that wrote it.

    ``hides`` is the fingerprint, at commit time, of the external table that this one shadows, if any.
    """

    parts: list[str]
    schema: dict[str, str]
    made_by: str = ""
    hides: str | None = field(default=None, compare=False)


class ShadowedTableError(RuntimeError):
    """An external table was written after a published table of the same name, so it is ambiguous which to read."""


class Warehouse:
    """A folder of tables, pinned to ``version`` or to the latest version at the time it was opened."""

    def __init__(
        self, spark: SparkSession, location: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._is_latest = version is None
        self.version = self._latest_version() if version is None else version
        manifest = (
            self.folder.read_json(_version_file(self.version)) if self.version else {}
        )
        self.tables = {
            name: Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @property
    def location(self) -> str:
        return self.folder.location

    def has(self, name: str) -> bool:
        return name in self.tables or self.folder.exists(f"{name}.parquet")

    def table(self, name: str) -> Table:
        """Return the published table, or else the external one. Raises if a shadowed external table has changed."""
        published = self.tables.get(name)
        if published is None:
            return Table([f"{name}.parquet"], schemas.TABLES[name])
        if (
            self._is_latest
            and published.hides is not None
            and self._plain_stamp(name) not in ("", published.hides)
        ):
            raise ShadowedTableError(
                f"{self.folder.path(name)}.parquet has changed since {name} was published there;"
                f" choose one with Warehouse.settle({name!r}, take_delivery=True or False)"
            )
        return published

    def settle(self, name: str, take_delivery: bool) -> None:
        """Resolve a shadowing conflict: use the external table if ``take_delivery``, otherwise the published one."""
        if take_delivery:
            del self.tables[name]
        self.commit({} if take_delivery else {name: self.tables[name]})

    def read(self, name: str, schema: Mapping[str, str] | None = None) -> DataFrame:
        return self.load(self.table(name), schema)

    def columns(self, name: str, files: int | None = 1) -> set[str] | None:
        """Return a table's column names.

        For an external table, return the columns common to its first ``files`` files (all if None),
        or None if it has no files.
        """
        if name in self.tables:
            return set(self.tables[name].schema)
        external_files = islice(self.folder.data_files(f"{name}.parquet"), files)
        column_sets = [self.folder.parquet_columns(file) for file, _ in external_files]
        return set.intersection(*column_sets) if column_sets else None

    def stamp(self, name: str) -> list[str]:
        """Return a fingerprint that changes whenever the table is rewritten."""
        return [
            f"{self.folder.uri(part)} {self.folder.stamp(part)}"
            for part in self.table(name).parts
        ]

    def load(self, table: Table, schema: Mapping[str, str] | None = None) -> DataFrame:
        """Load a published or staged table as a DataFrame."""
        reader = self.spark.read.schema(schemas.to_ddl(schema or table.schema))
        return reader.parquet(*map(self.folder.path, table.parts))

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        run_id: str = "",
    ) -> Table:
        """Write a table that stays invisible to readers until it is committed."""
        part = f"{name}/{run_id or 'data'}-{uuid4().hex}"
        df.write.parquet(self.folder.path(part), partitionBy=partition_by)
        return Table([part], dict(df.dtypes), run_id)

    def find_staged(
        self, name: str, schema: Mapping[str, str], run_id: str
    ) -> Table | None:
        """Return the table fully staged by a previous attempt of the run, if any."""
        success_marker = self.folder.last_match(f"{name}/{run_id}-*/_SUCCESS")
        return (
            Table([success_marker.removesuffix("/_SUCCESS")], dict(schema), run_id)
            if success_marker
            else None
        )

    def stage_split(
        self,
        name: str,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Iterable[str]],
    ) -> dict[str, Table]:
        """Stage several tables in one pass. ``destination`` routes each row to a key of ``columns_by_table``."""
        combined = self.stage(name, df.withColumn("table", destination), ["table"])
        tables = {}
        for table_name, columns in columns_by_table.items():
            part = f"{combined.parts[0]}/table={table_name}"
            self.folder.make(part)
            tables[table_name] = Table(
                [part], {column: combined.schema[column] for column in columns}
            )
        return tables

    def commit(
        self, staged: Mapping[str, Table], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged tables, leaving other tables and notes unchanged.

        Raises ``FileExistsError`` if another writer has committed since this warehouse was opened.
        """
        tables = self.tables | {
            name: replace(table, hides=self._plain_stamp(name))
            for name, table in staged.items()
        }
        notes = {**self.notes, **(notes or {})}
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "notes": notes,
        }
        self.folder.create_json(_version_file(self.version + 1), manifest)
        self.version, self.tables, self.notes = self.version + 1, tables, notes

    def publish(self, **tables: DataFrame | Table) -> None:
        """Stage any DataFrames concurrently, then commit all tables together."""
        unstaged = {
            name: table
            for name, table in tables.items()
            if isinstance(table, DataFrame)
        }
        staged = run_concurrently(
            self.spark, [partial(self.stage, *item) for item in unstaged.items()]
        )
        self.commit({**tables, **dict(zip(unstaged, staged))})

    def _plain_stamp(self, name: str) -> str:
        return (
            self.folder.stamp(f"{name}.parquet")
            if self.folder.exists(f"{name}.parquet")
            else ""
        )

    def _latest_version(self) -> int:
        latest = self.folder.last_match("_versions/*.json")
        return int(PurePosixPath(latest).stem) if latest else 0


def _version_file(version: int) -> str:
    return f"_versions/{version:08d}.json"


def open_output(spark: SparkSession, output: str | None) -> Warehouse:
    """Open a job's output warehouse at ``output``, defaulting to a new folder under the checkpoint root."""
    return Warehouse(spark, output or new_folder(spark, "output").location)


def publishing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that writes to ``output`` so that its scratch tables are cleaned up when it finishes."""

    @wraps(job)
    def wrapper(
        spark: SparkSession,
        source: Any,
        output: str | None = None,
        *args: Any,
        **kwargs: Any,
    ) -> DataFrame:
        output = output or new_folder(spark, "output").location
        return build_with_scratch_cleanup(
            partial(job, spark, source, output, *args, **kwargs)
        )

    return wrapper


def publish_with_report(
    warehouse: Warehouse,
    name: str,
    report_name: str,
    df: DataFrame,
    **extra_tables: DataFrame | Table,
) -> DataFrame:
    """Publish ``df`` as ``report_name`` and only its declared columns as the table ``name``. Returns the report."""
    staged = warehouse.stage(report_name, df)
    warehouse.publish(
        **{name: warehouse.load(staged, schemas.TABLES[name]), report_name: staged},
        **extra_tables,
    )
    return warehouse.read(report_name)


def publish_table(
    df: DataFrame,
    output: str | None,
    name: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a single table and read it back."""
    warehouse = open_output(df.sparkSession, output)
    warehouse.commit({name: warehouse.stage(name, df, partition_by)})
    return warehouse.read(name)
