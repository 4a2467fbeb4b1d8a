"""Quality filters: remove per-host boilerplate lines and reject documents with too little text remaining.

A single pass computes a compact profile of each document: its statistics and a hash per line.
All counts are computed from these profiles with partial aggregation, so neither a very large host
nor a line present in every document causes task skew, and evaluation never shuffles the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import (
    null_safe_key,
    select_id_and_text,
    pack_row,
    sanitize_text,
)
from termloom.llm.runtime import Columns, apply_chunk_udf, map_chunks
from termloom.llm.words import (
    Words,
    hash_strings,
    list_array,
    lengths_to_offsets,
    offsets_to_item_indices,
    concat_ranges,
    mix64,
    split_words,
    sum_by_item,
    window_hashes,
)
from termloom.operators.joins import semi_join, skew_join
from termloom.sources.scratch import Step, materialize, materialize_step

SYMBOLS = "[#*$%&|<>]"
# Base rules: the minimum word count and the maximum percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Maximum number of frequent line hashes (8 bytes each) to broadcast to every task.
MAX_BROADCAST_LINES = 2**21

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PROFILE_SCHEMA = (
    f"doc_id long, host string, text_key long, {' long, '.join(STATISTICS)} long,"
    " lines array<struct<number: int, line_key: long, words: int>>"
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting a host's boilerplate lines and for rejecting documents after their removal.

    Attributes:
        min_documents: Lines found in fewer than this many of a host's documents are always kept.
        max_documents: Lines found in more than this many of a host's documents are removed.
        max_share: Lines found in more than this fraction of a host's documents are also removed.
        min_kept_share: Documents that retain less than this fraction of their words are rejected.
        min_kept_words: Documents that retain fewer than this many words are also rejected.
    """

    min_documents: int = 5
    max_documents: int = 100
    max_share: float = 0.02
    min_kept_share: float = 0.4
    min_kept_words: int = 10


def evaluate_quality(
    docs: DataFrame,
    host: str | Column = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Compute statistics and quality check results for each row of ``docs`` (``doc_id``, ``text``).

    Lines are compared after lowercasing, replacing each run of digits with 0 and normalizing whitespace.
    Lines with no words are never counted or removed. Exact duplicate documents within a host are
    counted once, so a frequently copied article isn't misclassified as boilerplate.

    Null text is treated as empty and fails the base rules. Null hosts are grouped as one host. Rows
    with a null or duplicate ``doc_id`` are evaluated normally, one result per row. Other columns are
    ignored, texts are never truncated, and empty input produces empty output.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
        ``n_dup_lines``, the number of lines that contain a word and duplicate an earlier line;
        ``n_repeat_words``, the number of words in 8-word windows that occur more than once;
        ``base_failed``; ``kept``; ``removed_lines``, as zero-based line numbers; and ``n_removed_words``.
    """
    profiles_df = _profile_documents(docs, host)
    return _evaluate_with_join(
        profiles_df, _find_frequent_lines(profiles_df, limits).rows, limits
    ).drop("text_key")


def clean_documents(
    docs: DataFrame,
    host: str | Column = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns and boilerplate removed from ``text``.

    If there are at most ``max_broadcast_lines`` frequent lines, their hashes are broadcast to avoid
    shuffling the text. Otherwise the documents are joined to their evaluation results. Both
    strategies produce the same output.
    """
    profiles_df = _profile_documents(docs, host)
    frequent_lines = _find_frequent_lines(profiles_df, limits)
    if frequent_lines.active <= max_broadcast_lines:
        evaluated_df = _evaluate_with_broadcast(docs, host, frequent_lines.rows, limits)
    else:
        changes_df = _evaluate_with_join(
            profiles_df, frequent_lines.rows, limits
        ).filter("NOT kept OR n_removed_words > 0")
        changes_df = materialize(
            changes_df.select("text_key", "kept", "removed_lines").distinct()
        )
        evaluated_df = skew_join(
            docs.select(pack_row(), _text_key(host)),
            changes_df,
            "text_key",
            "left",
            probe=profiles_df,
        )
    cleaned_text = F.when(
        F.size("removed_lines") > 0,
        _remove_lines(sanitize_text("row.text"), F.col("removed_lines")),
    )
    row = F.col("row").withField("text", cleaned_text.otherwise(F.col("row.text")))
    return (
        evaluated_df.filter("kept IS NOT FALSE")
        .select(row.alias("row"))
        .select("row.*")
    )


def _text_key(host: str | Column) -> Column:
    return F.xxhash64(null_safe_key(host), sanitize_text()).alias("text_key")


def _profile_documents(docs: DataFrame, host: str | Column) -> DataFrame:
    texts_df = select_id_and_text(
        docs, null_safe_key(host).alias("host"), _text_key(host)
    )
    return materialize(map_chunks(texts_df, _profile_chunk, PROFILE_SCHEMA))


def _explode_lines(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.selectExpr("host", "text_key", "inline(lines)")


def _quality_check_exprs(limits: BoilerplateThresholds) -> list[str]:
    """Build the SQL expressions for ``base_failed`` and ``kept``.

    They read ``n_words``, ``n_repeat_words`` and ``lost``, the nullable count of removed words.
    """
    base_failed = f"(n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words)"
    too_few_kept_words = f"n_words - coalesce(lost, 0) < greatest({limits.min_kept_words}, {limits.min_kept_share} * n_words)"
    return [
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed} OR {too_few_kept_words}) AS kept",
    ]


def _evaluate_with_broadcast(
    docs: DataFrame,
    host: str | Column,
    frequent_lines_df: DataFrame,
    limits: BoilerplateThresholds,
) -> DataFrame:
    frequent_keys = np.sort(
        frequent_lines_df.selectExpr("xxhash64(host) ^ line_key")
        .toArrow()[0]
        .to_numpy()
    )
    schema = "n_words long, n_repeat_words long, removed_lines array<int>, lost long"
    columns = F.xxhash64(null_safe_key(host)).alias("host_key"), sanitize_text().alias(
        "text"
    )
    removal_stats = apply_chunk_udf(
        docs.sparkSession,
        partial(_compute_removal_stats, frequent_keys),
        schema,
        *columns,
    )
    return (
        docs.select(pack_row(), removal_stats.alias("loss"))
        .select("row", "loss.*")
        .selectExpr("*", *_quality_check_exprs(limits))
    )


def _evaluate_with_join(
    profiles_df: DataFrame, frequent_lines_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    removals_df = materialize(
        semi_join(_explode_lines(profiles_df), frequent_lines_df, ["host", "line_key"])
        .select("text_key", "number", "words")
        .distinct()
        .groupBy("text_key")
        .agg(
            F.expr("sort_array(collect_list(number)) AS removed_lines"),
            F.expr("sum(words) AS lost"),
        )
    )
    return skew_join(
        profiles_df.drop("host", "lines"),
        removals_df,
        "text_key",
        "left",
        probe=profiles_df,
    ).selectExpr(
        "doc_id",
        *STATISTICS,
        *_quality_check_exprs(limits),
        "coalesce(removed_lines, array()) AS removed_lines",
        "coalesce(lost, 0) AS n_removed_words",
        "text_key",
    )


def _find_frequent_lines(profiles_df: DataFrame, limits: BoilerplateThresholds) -> Step:
    host_counts_df = materialize(
        profiles_df.groupBy("host").agg(
            F.count_distinct("text_key").alias("host_documents")
        )
    )
    line_counts_df = (
        _explode_lines(profiles_df)
        .groupBy("host", "line_key")
        .agg(F.count_distinct("text_key").alias("documents"))
    )
    return materialize_step(
        skew_join(
            line_counts_df.filter(f"documents >= {limits.min_documents}"),
            host_counts_df,
            "host",
            probe=profiles_df,
        )
        .filter(
            f"documents > least({limits.max_documents}, {limits.max_share} * host_documents)"
        )
        .select("host", "line_key")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _profile_chunk(chunk: pa.RecordBatch) -> Columns:
    return (
        chunk["doc_id"],
        chunk["host"],
        chunk["text_key"],
        *_compute_text_stats(chunk["text"]),
    )


def _compute_removal_stats(frequent_keys: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    """Compute each text's quality check inputs and lines to remove. ``frequent_keys`` must be sorted ascending."""
    n_words, *_, n_repeat_words, lines = _compute_text_stats(chunk["text"])
    offsets = lines.offsets.to_numpy()
    line_numbers, line_keys, word_counts = (
        field.to_numpy() for field in lines.values.flatten()
    )
    keys = chunk["host_key"].to_numpy()[offsets_to_item_indices(offsets)] ^ line_keys
    is_boilerplate = np.searchsorted(frequent_keys, keys) < np.searchsorted(
        frequent_keys, keys, "right"
    )
    removed_lines = list_array(
        lengths_to_offsets(is_boilerplate)[offsets], line_numbers[is_boilerplate]
    )
    return (
        n_words,
        n_repeat_words,
        removed_lines,
        sum_by_item(word_counts * is_boilerplate, offsets),
    )


def _compute_text_stats(texts: pa.Array) -> Columns:
    """Return the ``STATISTICS`` columns for the texts, followed by the ``lines`` column."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = line_lists.offsets.to_numpy()
    words = split_words(lines)
    word_offsets = words.offsets[line_offsets]
    words_per_line = np.diff(words.offsets)
    has_words = words_per_line > 0
    doc_indices = offsets_to_item_indices(line_offsets)[has_words]

    def sum_per_document(vocab_values: pa.Array) -> np.ndarray:
        return sum_by_item(vocab_values.to_numpy()[words.ids], word_offsets)

    line_ids = lines.dictionary_encode().indices.to_numpy()[has_words]
    distinct_line_docs = np.unique(doc_indices * len(lines) + line_ids) // len(lines)
    line_fields = {
        "number": (np.flatnonzero(has_words) - line_offsets[doc_indices]).astype(
            np.int32
        ),
        "line_key": _hash_lines(words)[has_words].view(np.int64),
        "words": words_per_line[has_words].astype(np.int32),
    }
    return (
        np.diff(word_offsets),
        sum_per_document(pc.utf8_length(words.vocabulary)),
        sum_per_document(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        sum_by_item(has_words, line_offsets)
        - np.bincount(distinct_line_docs, minlength=len(texts)),
        _count_repeated_words(hash_strings(words.vocabulary)[words.ids], word_offsets),
        list_array(
            lengths_to_offsets(has_words)[line_offsets],
            pa.record_batch(line_fields).to_struct_array(),
        ),
    )


def _hash_lines(words: Words) -> np.ndarray:
    """Compute an order-sensitive hash of each line's normalized words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), "[0-9]+", "0"
    )
    positions = np.arange(len(words.ids)) - np.repeat(
        words.offsets[:-1], np.diff(words.offsets)
    )
    return sum_by_item(
        mix64(hash_strings(normalized)[words.ids] + positions.view(np.uint64)),
        words.offsets,
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    window_counts = np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    window_keys = window_hashes(hashes, REPEAT_WINDOW)[
        starts
    ] + offsets_to_item_indices(lengths_to_offsets(window_counts)).view(np.uint64)
    sorted_keys = np.sort(window_keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeated_starts = starts[
        pc.is_in(pa.array(window_keys), duplicate_keys).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return sum_by_item(is_covered, offsets)
