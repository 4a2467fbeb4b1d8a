"""Cached word-by-word tokenization, which encodes each distinct word once rather than at every occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from termloom.llm.words import (
    Words,
    hash_strings,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    sum_by_item,
)

Encoder = Callable[[list[str]], list[list[int]]]

# These limits cap a cache at about 100 MB: 17 bytes per slot and 4 bytes per token id.
CACHE_SLOTS = 2**22
POOL_IDS = 2**23
# Number of strings per tokenizer call.
BATCH_SIZE = 4096

ENTRY_DTYPE = np.dtype(
    [("key", np.uint64), ("start", np.int32), ("length", np.int32), ("disputed", bool)]
)


class WordCache:
    """A direct-mapped cache from word hashes to token ids. Evicted words are re-encoded on their next lookup.

    Args:
        encoder: Returns the token ids for each word in a batch.
        reference_encoder: An optional second encoder used to cross-check every newly encoded word.
    """

    def __init__(
        self,
        encoder: Encoder,
        reference_encoder: Encoder | None = None,
        slots: int = CACHE_SLOTS,
        pool_ids: int = POOL_IDS,
    ):
        self._encode = encoder
        self._check = reference_encoder
        self._table = np.zeros(slots, ENTRY_DTYPE)
        self._pool = np.zeros(pool_ids, np.int32)
        self._used = 0
        self._limit = pool_ids

    def encode(self, words: Words) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether the reference encoder matches on all of its words."""
        if self._used >= self._limit:
            self._table["key"], self._pool, self._used = (
                0,
                np.zeros(self._limit, np.int32),
                0,
            )
        strings = words.vocabulary.to_numpy(zero_copy_only=False)
        keys = hash_strings(strings)
        slots = keys % len(self._table)
        entries = self._table.take(slots)
        cache_misses = np.flatnonzero(entries["key"] != keys)
        for start in range(0, len(cache_misses), BATCH_SIZE):
            batch = cache_misses[start : start + BATCH_SIZE]
            self._table[slots[batch]] = entries[batch] = self._add(
                strings[batch].tolist(), keys[batch]
            )
        starts, lengths, mismatches = (
            entries[field].copy()[words.ids]
            for field in ("start", "length", "disputed")
        )
        token_ids = list_array(
            lengths_to_offsets(lengths)[words.offsets],
            self._pool[concat_ranges(starts, lengths)],
        )
        return token_ids, sum_by_item(mismatches, words.offsets) == 0

    def _add(self, strings: list[str], keys: np.ndarray) -> np.ndarray:
        encoded = self._encode(strings)
        entries = np.zeros(len(strings), ENTRY_DTYPE)
        entries["key"], entries["length"] = keys, np.fromiter(
            map(len, encoded), np.int32
        )
        offsets = self._used + lengths_to_offsets(entries["length"])
        entries["start"] = offsets[:-1]
        if self._check:
            entries["disputed"] = [
                actual != expected
                for actual, expected in zip(encoded, self._check(strings))
            ]
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1] + self._limit // 8)
        self._pool[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.int32
        )
        self._used = offsets[-1]
        return entries


def whole_texts(texts: pa.Array) -> Words:
    """Treat each text as a single word, for tokenizers whose input can't be pre-split."""
    return Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))


def make_batch_encoder(tokenizer: Tokenizer) -> Encoder:
    return lambda texts: [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the number of threads the tokenizers library uses for batch encoding. It defaults to all cores.

    The thread pool size is fixed the first time a Python worker uses it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Relative paths are resolved against ``$TOKENIZER_DIR``, if set.

    The content is serialized with the task closure, so executors don't need a local copy.
    """
    return (Path(os.environ.get("TOKENIZER_DIR", ".")) / path).read_bytes()
