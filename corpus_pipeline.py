"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE OUTPUT

Each stage takes the session, the previous stage's output, and the source directory. All stages
except the last return the ``documents`` schema and ignore extra input columns.
Every stage processes texts without truncation and returns an empty result for empty input. Ids may
be null or duplicated, null sources form one group, ``lang`` passes through, and ``n_chars`` is recomputed.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from termloom.llm import credentials, jaccard, mixing, pieces, quality
from termloom.llm.jobs import PIECE_MODEL, read_table
from termloom.session import start_session
from termloom.sources.scratch import new_folder, eager_shuffle_cleanup, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    return _select_document_columns(
        quality.clean_documents(docs.select(*DOCUMENT_COLUMNS))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id per near-duplicate group. Documents with no words are kept."""
    return _select_document_columns(
        jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked credential parts. All rows are kept, and null texts stay null."""
    return _select_document_columns(
        credentials.redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, with up to three copies per document (same id). Drops documents with no words."""
    return _select_document_columns(
        mixing.mix_documents(docs.select(*DOCUMENT_COLUMNS))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as verified SentencePiece ids. Null or empty texts produce no ids."""
    return pieces.encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes at
    most part of one stage. The stage's scratch tables and the previous stage's output are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = new_folder(spark, name)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(folder.location)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.location)
        previous_folder = folder
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(*DOCUMENT_COLUMNS, "bigint(length(text)) AS n_chars")


if __name__ == "__main__":
    source, output = sys.argv[1:]
    with scratch_scope():
        run(start_session("corpus pipeline"), source).write.parquet(output)
