"""Test reading, syncing and exporting tables by name in the Spark session catalog."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from termloom import SyncSettings
from termloom.operators.catalog import CATALOG_TABLES
from termloom.plans.sync.by_name import catalog_export, sync_schema
from termloom.plans.sync.jobs import sync_all
from termloom.sources.catalog_schema import CatalogSchema
from termloom.sources.schemas import TABLES
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    to_multiset,
    load_duckdb,
    run_sql_spec,
    sync_in_sql,
    write_tables,
)

STATEMENTS = dict(
    zip(CATALOG_TABLES, ["vocabulary_sync", "concept_sync", "relationship_rebuild"])
)
FIXED_DATE_SETTINGS = SyncSettings(run_date=date(2024, 9, 27))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), **make_edge_case_tables(seed=2)
    )


def create_schema(spark, location):
    name = f"site_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{location}'")
    return name


@pytest.fixture
def schema(spark, folder, tmp_path):
    """Save the test tables to a new catalog schema with their columns in reverse order."""
    name = create_schema(spark, tmp_path / "schema")
    for table in (*CATALOG_TABLES, "source_to_concept_map"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df.select(df.columns[::-1]).write.saveAsTable(f"{name}.{table}")
    return name


def read_catalog_tables(spark, schema):
    return {
        table: to_multiset(spark.table(f"{schema}.{table}").select(*TABLES[table]))
        for table in CATALOG_TABLES
    }


def expected_synced_tables(folder):
    return {
        table: run_sql_spec(statement, folder)
        for table, statement in STATEMENTS.items()
    }


def test_sync_schema_updates_in_place_exports_and_supports_subsequent_runs(
    spark, folder, schema, tmp_path
):
    sync_schema(spark, schema, FIXED_DATE_SETTINGS, export=str(tmp_path / "export"))
    exported = {
        table: to_multiset(spark.read.parquet(f"{tmp_path}/export/{table}.parquet"))
        for table in CATALOG_TABLES
    }
    assert (
        read_catalog_tables(spark, schema) == exported == expected_synced_tables(folder)
    )
    assert spark.table(f"{schema}.concept").columns == list(TABLES["concept"])[::-1]

    connection = load_duckdb(folder)
    new_row_sql = "SELECT 'N' source_code, 'CH_NEW' source_vocabulary_id, 'n' source_code_description"
    sync_in_sql(connection)
    connection.execute(f"INSERT INTO source_to_concept_map {new_row_sql}, 1")
    sync_in_sql(connection)
    spark.sql(
        f"INSERT INTO {schema}.source_to_concept_map BY NAME {new_row_sql}, 1 target_concept_id"
    )
    overview = sync_schema(spark, schema).filter("rows_dated_today > 0").collect()
    assert [row.vocabulary_id for row in overview] == ["CH_NEW"]
    assert (
        "CH_NEW",
        "CH_NEW",
        "CH generated",
        date.today().isoformat(),
        0,
    ) in read_catalog_tables(spark, schema)["vocabulary"]
    expected_edges = connection.execute("FROM concept_relationship").fetchall()
    assert read_catalog_tables(spark, schema)["concept_relationship"] == to_multiset(
        expected_edges
    )


def test_partially_committed_sync_resumes_without_rerunning(
    spark, folder, schema, monkeypatch
):
    original_point_at = CatalogSchema._point_at

    def fail_on_relationship_table(self, table, *args):
        if table.endswith("concept_relationship"):
            raise ConnectionError("stopped")
        original_point_at(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CatalogSchema, "_point_at", fail_on_relationship_table)
        sync_schema(spark, schema, FIXED_DATE_SETTINGS)
    sync_schema(spark, schema)
    assert read_catalog_tables(spark, schema) == expected_synced_tables(folder)


def test_id_overflow_leaves_table_unchanged(spark, tmp_path):
    schema = create_schema(spark, tmp_path)
    spark.range(3).selectExpr("int(id) AS id").write.saveAsTable(f"{schema}.narrow")
    with pytest.raises(PySparkException, match="OVERFLOW"):
        CatalogSchema(spark, schema).replace({"narrow": spark.range(2**31, 2**31 + 1)})
    assert spark.table(f"{schema}.narrow").count() == 3


def test_replacing_partitioned_table_preserves_layout_and_old_files(spark, tmp_path):
    schema = create_schema(spark, tmp_path)
    old_df = spark.sql("VALUES (1, 'gone'), (2, 'a/b\\'s'), (3, NULL) AS t(id, part)")
    new_df = spark.sql("VALUES (4, 'added'), (5, 'a/b\\'s'), (6, NULL) AS t(id, part)")
    old_df.write.saveAsTable(f"{schema}.parted", "orc", partitionBy="part")
    old_files = list(tmp_path.rglob("*.orc"))
    CatalogSchema(spark, schema).replace({"parted": new_df})
    assert to_multiset(spark.table(f"{schema}.parted")) == to_multiset(new_df) and all(
        file.exists() for file in old_files
    )
    assert spark.table(f"{schema}.parted").filter("part = 'gone'").isEmpty()


def test_job_reads_from_one_schema_and_exports_to_another(
    spark, folder, schema, tmp_path
):
    output_path = str(tmp_path / "output")
    target_schema = create_schema(spark, tmp_path / "other")
    assert to_multiset(
        sync_all(spark, f"schema:{schema}", output_path)
    ) == run_sql_spec("sync_all", folder)
    catalog_export(spark, output_path, f"schema:{target_schema}")
    assert read_catalog_tables(spark, target_schema) == expected_synced_tables(folder)
