"""Helpers for writing small test tables and computing expected results with DuckDB."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from termloom import sql_specs
from termloom.sources.schemas import TABLES

LOCAL = 2_000_000_000
DEFAULT_VALIDITY_RANGE = (date(1970, 1, 1), date(2099, 12, 31))

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def concept(
    concept_id,
    name,
    vocabulary="STD",
    code="",
    domain="Measurement",
    kind="Lab Test",
    standard="S",
    invalid=None,
):
    return (
        concept_id,
        name,
        domain,
        vocabulary,
        kind,
        standard,
        code,
        *DEFAULT_VALIDITY_RANGE,
        invalid,
    )


def local_concept(
    concept_id,
    name,
    vocabulary,
    code,
    domain="Measurement",
    kind="Lab Test",
    invalid=None,
):
    return concept(concept_id, name, vocabulary, code, domain, kind, None, invalid)


def edge(source_id, target_id, label="Maps to", invalid=None):
    return (source_id, target_id, label, *DEFAULT_VALIDITY_RANGE, invalid)


def make_arrow_table(schema, rows):
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[schema[name]])
            for name, values in zip(schema, columns)
        }
    )


def write_tables(folder, **tables):
    """Write each known table as a Parquet file, leaving it empty if no rows are given."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def make_file_backed_df(spark, folder, schema, rows, files=1):
    """Write the rows across ``files`` Parquet files and read them back as a DataFrame."""
    Path(folder).mkdir(parents=True)
    for file_index in range(files):
        pq.write_table(
            make_arrow_table(schema, rows[file_index::files]),
            Path(folder) / f"{file_index}.parquet",
        )
    return spark.read.parquet(str(folder))


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, rounding floats to 9 decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def max_join_output_rows(df):
    """Execute a DataFrame and return the largest output row count of any join in its plan."""
    return _max_plan_metric(df, "Join", "numOutputRows")


def collect_with_max_shuffle_rows(build_df):
    """Return the rows of ``build_df()`` and the largest shuffle row count, including intermediate Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffle_row_counts = []

    def measure_shuffle(df):
        shuffle_row_counts.append(
            _max_plan_metric(df, "Exchange", "shuffleRecordsWritten")
        )

    def measure_and_write(writer, *args, **kwargs):
        measure_shuffle(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        measure_shuffle(result_df := build_df())
    return result_df.collect(), max(shuffle_row_counts)


def _max_plan_metric(df, kind, metric):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    max_value, stack = 0, [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif kind in node.nodeName() and node.metrics().contains(metric):
            max_value = max(max_value, node.metrics().apply(metric).value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max_value


def load_duckdb(folder):
    """Load the folder's tables into an in-memory DuckDB database and return the connection."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        if (file := Path(folder) / f"{name}.parquet").exists():
            connection.execute(f"CREATE TABLE {name} AS FROM '{file}'")
    return connection


def run_query(folder, sql):
    return load_duckdb(folder).execute(sql).fetchall()


def run_sql_spec(job, folder):
    return to_multiset(run_query(folder, sql_specs.load_statement(job)))


def sync_in_sql(connection):
    """Run the SQL sync in DuckDB, overwriting the concept and concept_relationship tables."""
    connection.execute(
        f"CREATE OR REPLACE TABLE new_edges AS {sql_specs.load_statement('relationship_rebuild')}"
    )
    connection.execute(
        f"CREATE OR REPLACE TABLE concept AS {sql_specs.load_statement('concept_sync')}"
    )
    connection.execute("CREATE OR REPLACE TABLE concept_relationship AS FROM new_edges")
