"""Read and write a corpus as bit-packed token ids in document order.

An output directory contains ``files/``, with one shard in the ``bit_packing`` format per document
range, and ``manifest/``, whose JSON lines record each shard's name and global token offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termloom.llm import task_files
from termloom.llm.bit_packing import ShardReader, ShardWriter, bits_needed
from termloom.llm.columns import select_id_and_text
from termloom.llm.runtime import Columns, split_by_size, map_partitions
from termloom.llm.word_cache import (
    WordCache,
    make_batch_encoder,
    read_tokenizer_file,
    set_tokenizer_threads,
    whole_texts,
)
from termloom.llm.words import list_array, split_words

SHARD_SCHEMA = "file string, documents long, tokens long"
# Maximum number of token ids a read task unpacks per batch, unless a single document is larger.
READ_BATCH_IDS = 2**20
# Per-word encoding requires that this text yields the same token ids whether encoded whole or word by word.
SPACING_PROBE = " It's  a\ttest,\nwith\r\nevery\x0bkind\x0cof 1 2 spacing . "


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new directory in ascending id order.

    ``eos_id`` is appended to each document, so a null or empty text yields only that token. Null ids
    sort last. Rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored, texts are not truncated, and an empty input produces an output with no shards.

    Args:
        output_path: A directory shared by all executors, on a file system supported by both Spark and Arrow.
        tokenizer_file: Path to a ``tokenizers`` file, resolved by ``read_tokenizer_file``.
        by_word: Encode each distinct word once, which is many times faster. Requires a tokenizer that
            discards whitespace and encodes words independently; others raise ``ValueError``.
    """
    content = read_tokenizer_file(tokenizer_file)
    tokenizer = _load_tokenizer(content)
    if by_word:
        full_text_ids, *per_word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in _get_probe_texts()
        )
        if full_text_ids != [*chain(*per_word_ids)]:
            raise ValueError(
                "this tokenizer's ids depend on white space, so it can't be used word by word"
            )
    width = bits_needed(max(eos_id, *tokenizer.get_vocab().values()))
    write_partition = partial(
        _write_shard,
        task_files.prepare_output(docs.sparkSession, output_path),
        content,
        by_word,
        eos_id,
        width,
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key"]
    # Use the input partition id as the last range key to spread a skewed group of duplicate rows across shards.
    sorted_docs = (
        select_id_and_text(docs)
        .selectExpr("*", "xxhash64(text) AS text_key", "spark_partition_id() AS origin")
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    # The unpartitioned window only processes one row per shard.
    start_expr = (
        "sum(tokens) OVER (ORDER BY file ROWS UNBOUNDED PRECEDING) - tokens AS start"
    )
    task_files.commit_output(
        map_partitions(sorted_docs, write_partition, SHARD_SCHEMA).selectExpr(
            "*", start_expr
        ),
        output_path,
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read the documents from a directory committed by ``write_token_files``.

    Returns:
        ``doc_id``; ``start``, the global token offset; ``n_tokens``, including the EOS token; ``ids_crc32``,
        the checksum of the token ids as little-endian 32-bit integers; and ``ids`` if ``with_ids`` is set.
    """
    shards, directory = task_files.read_manifest(
        spark, path, f"{SHARD_SCHEMA}, start long"
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_partitions(
        task_files.repartition_by_file(shards),
        partial(_read_shards, directory, with_ids),
        schema,
    )


def _get_probe_texts() -> list[str]:
    return [SPACING_PROBE, *SPACING_PROBE.split()]


def _load_tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _cache(content: bytes) -> WordCache:
    return WordCache(make_batch_encoder(_load_tokenizer(content)))


def _write_shard(
    directory: str,
    content: bytes,
    by_word: bool,
    eos_id: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    set_tokenizer_threads(TaskContext.get().cpus())
    cache = _cache(content)
    pre_tokenize = split_words if by_word else whole_texts
    file_name = task_files.attempt_file_name(".tokens")
    with task_files.create_file(f"{directory}/{file_name}") as stream:
        writer = ShardWriter(stream, width)
        for batch in chain([first_batch], batches):
            encoded, _ = cache.encode(pre_tokenize(batch["text"]))
            offsets, doc_ids = encoded.offsets.to_numpy(), batch["doc_id"]
            writer.add(
                doc_ids.fill_null(0).to_numpy().copy(),
                doc_ids.is_valid().to_numpy(zero_copy_only=False),
                np.diff(offsets) + 1,
                np.insert(encoded.values.to_numpy(), offsets[1:], eos_id),
            )
        num_documents, num_tokens = writer.finish()
    yield [file_name], [num_documents], [num_tokens]


def _read_shards(
    directory: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_file(f"{directory}/{entry['file']}") as file:
            shard = ShardReader(file)
            for low, high in split_by_size(
                np.diff(shard.document_starts), READ_BATCH_IDS
            ):
                starts = shard.document_starts[low : high + 1]
                token_ids, offsets = (
                    shard.ids(starts[0], starts[-1]),
                    starts - starts[0],
                )
                yield (
                    pa.array(shard.doc_ids[low:high], mask=~shard.has_id[low:high]),
                    entry["start"] + starts[:-1],
                    np.diff(starts),
                    [
                        zlib.crc32(document)
                        for document in np.split(token_ids.astype("<u4"), offsets[1:-1])
                    ],
                    *[list_array(offsets, token_ids)] * with_ids,
                )
