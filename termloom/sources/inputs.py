"""Resolve and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from termloom.sources import schemas
from termloom.sources.catalog_schema import CatalogSchema
from termloom.sources.warehouse import Warehouse

# A warehouse folder, ``schema:NAME`` for a schema in the session catalog, or a sequence of these searched in order.
Source = str | Sequence[str]
SCHEMA_PREFIX = "schema:"

# A sync deletes anything missing from these tables, so validate all of their files, not just the first.
FULL_MAPPING_TABLES = ("source_to_concept_map", "mapping_snapshots")
OPTIONAL_COLUMNS = {
    "submissions": ("site_name", "usage_count", "remark", "submitted_at")
}


def _table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda inputs: inputs.read(name))


class Inputs:
    """Input tables, each read with its declared schema from the first source that contains it.

    For example, ``[last_sync, deliveries]`` reads the catalog from a previous run and the mappings from
    another location. Each folder is pinned to one version, so concurrent commits are not visible.
    """

    vocabulary = _table_property("vocabulary")
    concept = _table_property("concept")
    edges = _table_property("concept_relationship")
    releases = _table_property("concept_release")
    mappings = _table_property("source_to_concept_map")
    snapshots = _table_property("mapping_snapshots")
    archive = _table_property("mapping_archive")
    upload_lines = _table_property("mapping_upload_lines")
    local_codes = _table_property("local_codes")
    submissions = _table_property("submissions")
    records = _table_property("source_records")
    drug_records = _table_property("drug_records")

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.locations = (
            [str(source)]
            if isinstance(source, (str, PathLike))
            else [*map(str, source)]
        )
        self._holders = [_open(spark, location) for location in self.locations]

    def holder(self, name: str) -> Warehouse | CatalogSchema:
        """Return the first warehouse or catalog schema that contains the table."""
        for source in self._holders:
            if source.has(name):
                return source
        raise FileNotFoundError(f"no table {name} in {', '.join(self.locations)}")

    def read(
        self,
        name: str,
        schema: Mapping[str, str] | None = None,
        required: Sequence[str] = (),
    ) -> DataFrame:
        self.require_columns(name, required)
        return self.holder(name).read(name, schema or schemas.TABLES[name])

    def require_columns(self, name: str, required: Sequence[str] = ()) -> None:
        """Raise if a required column is missing, since Spark would silently read it as all nulls.

        ``required`` defaults to the table's declared, non-optional columns.
        """
        source = self.holder(name)
        declared = schemas.TABLES[name].keys() - OPTIONAL_COLUMNS.get(name, ())
        actual = source.columns(name, files=None if name in FULL_MAPPING_TABLES else 1)
        if actual is not None and (
            missing := {column.lower() for column in required or declared} - actual
        ):
            raise ValueError(
                f"{name} in {source.location} lacks {', '.join(sorted(missing))}"
            )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly arriving files from the external table ``name.parquet``."""
        if isinstance(self.holder(name), CatalogSchema):
            raise ValueError(
                f"a stream reads {name} from a folder of files, not from a schema"
            )
        self.require_columns(name)
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        folder = self.holder(name).folder
        table_path = f"{name}.parquet"
        # The streaming file source accepts a single file only as a glob pattern.
        return reader.parquet(
            folder.path(
                f"{{{table_path}}}" if folder.is_file(table_path) else table_path
            )
        )

    def stamp(self, *names: str) -> list[str]:
        """Return fingerprints that change whenever one of the given tables is rewritten."""
        return [
            fingerprint
            for name in names
            for fingerprint in self.holder(name).stamp(name)
        ]


def _open(spark: SparkSession, location: str) -> Warehouse | CatalogSchema:
    if location.startswith(SCHEMA_PREFIX):
        return CatalogSchema(spark, location.removeprefix(SCHEMA_PREFIX))
    return Warehouse(spark, location)
