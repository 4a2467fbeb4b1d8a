"""Column expressions for parsing and escaping delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Tab-separated files use PostgreSQL's COPY text format: these escapes, and \N for null.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\000"}
NULL_FIELD = "\\N"


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a line into raw fields, or return null unless it has exactly ``num_fields`` well-formed fields.

    Rejects stray and unclosed quotes, which ``from_csv`` would repair.
    """
    is_well_formed = line.rlike(r"\A" + ",".join([_CSV_FIELD] * num_fields) + r"\z")
    return F.when(
        is_well_formed,
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),")),
    )


def parse_csv_field(field: str) -> Column:
    """Unquote the raw CSV field given by the SQL expression ``field``. Empty values become null."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")


def escape_field(value: Column) -> Column:
    """Escape text as a field without tabs or line breaks, so each row is one line and files stay splittable."""
    for char, escape in ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit(escape))
    return F.coalesce(value, F.lit(NULL_FIELD))


def unescape_field(field: Column) -> Column:
    """Decode a field written by ``escape_field``."""

    def unescape_segment(segment: Column) -> Column:
        for char, escape in ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(char))
        return segment

    # Split on escaped backslashes first so they can't form an escape sequence with the next character.
    unescaped = F.array_join(
        F.transform(F.split(field, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(~field.contains("\\"), field).when(field != NULL_FIELD, unescaped)
