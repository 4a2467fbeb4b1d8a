"""Jobs that sync and export the catalog under its standard table names, for use by external tools."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import summaries
from termloom.operators.catalog import CATALOG_TABLES, Catalog
from termloom.plans.sync.run import SyncRun
from termloom.session import run_concurrently
from termloom.settings import DEFAULT_SETTINGS, SyncSettings, default_run_date
from termloom.sources.catalog_schema import CatalogSchema
from termloom.sources.inputs import SCHEMA_PREFIX, Inputs, Source
from termloom.sources.scratch import scratch_scope
from termloom.sources.warehouse import Warehouse, publishing

# Subdirectory of the schema location that stores its sync results.
JOURNAL_TABLE = "_sync_journal"


def sync_schema(
    spark: SparkSession,
    schema: str,
    settings: SyncSettings = DEFAULT_SETTINGS,
    export: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Sync a schema in the Spark session catalog, replacing its three tables in place.

    Live tables use the run's start date unless ``settings.run_date`` is set.
    The result is first published to the ``journal`` directory, by default under the schema location. The
    tables can't be replaced atomically, so if a run is interrupted mid-swap, the next call completes the
    swap without starting a new sync. ``export`` is a new directory for plain Parquet copies of the tables.

    Returns row, concept and edge counts per vocabulary.
    """
    settings = replace(settings, run_date=settings.run_date or date.today())
    source = SCHEMA_PREFIX + schema
    catalog_schema = CatalogSchema(spark, schema)
    journal_warehouse = Warehouse(
        spark, journal or catalog_schema.folder().path(JOURNAL_TABLE)
    )
    with scratch_scope():
        if not journal_warehouse.notes.get("replacing"):
            SyncRun.of_stored_tables(
                Inputs(spark, source), journal_warehouse, settings
            ).finish()
        synced_tables = {name: journal_warehouse.read(name) for name in CATALOG_TABLES}
        catalog_schema.replace(
            synced_tables,
            before_switching=lambda: journal_warehouse.commit({}, {"replacing": True}),
        )
        journal_warehouse.commit({}, {"replacing": False})
    if export:
        catalog_export(spark, source, export)
    return summaries.build_vocabulary_overview(
        Catalog.load(Inputs(spark, source).read), settings.run_date
    )


@publishing
def catalog_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the three current catalog tables to a directory or schema for external tools.

    For a directory, each is written to a new ``<table>.parquet``. For ``schema:NAME``, each is created or replaced.
    Returns row, concept and edge counts per exported vocabulary.
    """
    inputs = Inputs(spark, source)
    tables = {name: inputs.read(name) for name in CATALOG_TABLES}
    if output.startswith(SCHEMA_PREFIX):
        CatalogSchema(spark, output.removeprefix(SCHEMA_PREFIX)).replace(tables)
    else:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{output}/{name}.parquet")
                for name, df in tables.items()
            ],
        )
    return summaries.build_vocabulary_overview(
        Catalog.load(Inputs(spark, output).read), default_run_date()
    )
