"""Text normalization for descriptions and source values. All functions take a column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_to_null(column: str) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds, returning null if the result is empty."""
    return F.expr(rf"nullif(btrim(`{column}`, ' \t\r\n'), '')")


def is_blank(column: str) -> Column:
    """Check whether the text is null, empty or only whitespace that ``strip_to_null`` trims."""
    return F.isnull(strip_to_null(column))


def normalize_source_value(column: str) -> Column:
    """Trim and lowercase a source value for comparison across sites."""
    return F.lower(strip_to_null(column))


def words(column: str) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased and in order of first occurrence."""
    # Lowercase after the replacement, because it maps some non-ASCII characters, such as the Kelvin sign, to ASCII.
    normalized = f"lower(regexp_replace(`{column}`, '[^A-Za-z0-9]+', ' '))"
    return F.expr(f"array_distinct(array_remove(split({normalized}, ' '), ''))")


def to_partition_value(column: str) -> Column:
    """Encode text as a filesystem-safe partition value. Leading underscores are escaped to reserve that prefix."""
    return F.expr(f"regexp_replace(url_encode(`{column}`), '^_', '%5F')")
