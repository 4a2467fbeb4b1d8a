"""Jobs that run each corpus operator on its full input table with production parameters.

Each job takes a SparkSession and a ``source`` directory containing ``documents.parquet``, ``pages.parquet``
or ``embeddings.parquet``, and returns a DataFrame with one row per document, page or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.llm import (
    credentials,
    extraction,
    jaccard,
    licenses,
    mixing,
    neighbours,
    pieces,
    quality,
    token_files,
)
from termloom.sources.scratch import new_folder

# The production tokenizers, relative to $TOKENIZER_DIR, and the end-of-document token id for token files.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """List the licences that each document declares."""
    return licenses.scan_licenses(read_table(spark, source, "documents"))


def run_sentencepiece_encoding(
    spark: SparkSession, source: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids, verify them and decode them again."""
    return pieces.encode_pieces(read_table(spark, source, "documents"), model_file)


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate document quality from text statistics and the text left after removing per-source boilerplate lines."""
    return quality.evaluate_quality(read_table(spark, source, "documents")).selectExpr(
        "* EXCEPT (removed_lines)", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 80% on five-word shingles) and count each document's links."""
    return jaccard.find_jaccard_groups(read_table(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights of 5, 2 and 1."""
    return mixing.plan_mix(read_table(spark, source, "documents"))


def run_text_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Train the content model and extract the main text of each page."""
    pages = read_table(spark, source, "pages")
    return extraction.extract_main_text(
        pages, extraction.train_content_model(unlabelled=pages)
    )


def run_token_packing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_file: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write all documents as bit-packed token ids, and read back each document's location and checksum."""
    output = output or new_folder(spark, "tokens").location
    token_files.write_token_files(
        read_table(spark, source, "documents"),
        output,
        tokenizer_file,
        END_ID,
        by_word=True,
    )
    return token_files.read_token_files(spark, output, with_ids=False)


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    high_confidence_spans = f"filter(spans, span -> span.kind IN {tuple(credentials.HIGH_CONFIDENCE_KINDS)})"
    return credentials.find_secrets(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in credentials.HIGH_CONFIDENCE_KINDS
        ),
        f"sha2({format_spans(high_confidence_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        f"bigint(size(spans) - size({high_confidence_spans})) AS n_linked",
    )


def run_neighbour_search(
    spark: SparkSession, source: str, query_stride: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, source, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(f"vec_id % {query_stride} = 0"),
        k,
    )
