"""Read and write tables as UTF-8 TSV files for exchange with other sites and tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.delimited import NULL_FIELD, escape_field, unescape_field
from termloom.functions.evaluation import computed_once
from termloom.functions.text import to_partition_value


def write_tab_separated(df: DataFrame, location: str, folder_by: str) -> None:
    """Write TSV files with a header to a new location, partitioned by ``folder_by``.

    The column is also kept in the files, so each file is self-contained and needs no partition discovery.
    """
    fields = [
        (
            escape_field(F.col(name))
            if dtype == "string"
            else F.expr(f"nvl(`{name}`::string, r'{NULL_FIELD}')")
        ).alias(name)
        for name, dtype in df.dtypes
    ]
    partition_column = f"by_{folder_by}"
    df.select(
        *fields, to_partition_value(folder_by).alias(partition_column)
    ).write.partitionBy(partition_column).csv(
        location,
        sep="\t",
        header=True,
        quote="",
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_tab_separated(
    spark: SparkSession, location: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read TSV files. A line that does not match ``schema`` fails the query, regardless of the columns selected."""
    # Only a file's first line is a header, but a repeated header could never be a valid row, so drop those too.
    lines_df = spark.read.text(location, recursiveFileLookup=True).filter(
        F.col("value") != "\t".join(schema)
    )
    checks = [f"size(fields) = {len(schema)}"]
    columns = []
    for position, (name, dtype) in enumerate(schema.items()):
        field = f"get(fields, {position})"
        if dtype == "string":
            columns.append(unescape_field(F.expr(field)).alias(name))
        else:
            checks.append(
                f"({field} = r'{NULL_FIELD}' OR try_cast({field} AS {dtype})::string <=> {field})"
            )
            columns.append(F.expr(f"try_cast({field} AS {dtype}) AS `{name}`"))
    return (
        lines_df.withColumn("fields", computed_once(F.split("value", "\t")))
        .filter(
            f"if({' AND '.join(checks)}, true, raise_error('line does not fit the schema: ' || value))"
        )
        .select(*columns)
    )
