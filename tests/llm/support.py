"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row row_key text_key set_id size copies draw host lines kept spans ids start end kind words target epochs
    first label vector list rank score n_words n_tokens sequence origin key suffix file""".split()


def make_df(spark, schema, rows, partitions=3):
    """Build a DataFrame from the rows, adding any missing ``CONFLICTING_COLUMNS`` to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [list(column) for column in zip(*rows)] or [[] for _ in arrow_schema]
    base_df = spark.createDataFrame(pa.table(columns, schema=arrow_schema)).repartition(
        partitions
    )
    return base_df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in base_df.columns
        ),
    )


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text, source)`` tuples."""
    document_rows = [
        (doc_id, text, None, source, None) for doc_id, text, source in rows
    ]
    return make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        document_rows,
        partitions,
    )


def prose(rng, n_words):
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id=9000):
    """Return rows covering nulls in each column, empty, blank and very long text, duplicates, and an ID with two texts."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 30)
    long_text = "\n".join(prose(rng, 150) for _ in range(400))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "naïve 東京 🙂 x\x00y",
        long_text,
        "x" * 50_000,
        prose(rng, 25),
    ]
    return [
        *((first_id + i, text, "odd") for i, text in enumerate(texts)),
        *[(first_id + 20, duplicate_text, "odd")] * 3,
        (first_id + 21, prose(rng, 30), "odd"),
        (first_id + 21, prose(rng, 40), "odd"),
        (first_id + 22, prose(rng, 30), None),
        (None, prose(rng, 35), "odd"),
        (None, None, None),
    ]
