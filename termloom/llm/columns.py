"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def null_safe_key(column: str | Column) -> Column:
    """Build a non-null key that groups nulls together. Keys sort by code point, nulls last."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("+"), value.cast("string")), F.lit("~"))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, non-null ``text`` and ``extra_cols`` to avoid collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to isolate them from intermediate columns. Unpack with ``row.*``."""
    return F.struct("*").alias("row")
