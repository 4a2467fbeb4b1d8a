"""Represent the words in a batch of texts as flat NumPy arrays, and hash words and word n-grams.

Ragged data is stored as a flat array with ``offsets``: item i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts. Per-word operations run once per ``vocabulary`` entry.

    Attributes:
        vocabulary: The distinct words.
        ids: The ``vocabulary`` index of each word in each text.
        offsets: The start offset of each text in ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return Words(
        encoded.dictionary,
        ids[is_non_empty],
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array | np.ndarray) -> np.ndarray:
    values = (
        strings.to_numpy(zero_copy_only=False)
        if isinstance(strings, pa.Array)
        else strings
    )
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, values)), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * FIRST_MULTIPLIER
    values = (values ^ values >> 27) * SECOND_MULTIPLIER
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each full sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(window_size):
        combined *= GOLDEN
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_item_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_item(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each item. Sums of uint64 hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
