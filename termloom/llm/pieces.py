"""SentencePiece encoding and decoding, with the tokenizers library as the backend.

Each Python worker rebuilds the model once. If the model allows it, texts are split on spaces and
each distinct segment is encoded once, in multithreaded batches. This makes it affordable to also
encode every segment with the sentencepiece library, so parity is verified on the full dataset.
No shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from termloom.llm.character_map import CharacterMap
from termloom.llm.columns import select_id_and_text
from termloom.llm.piece_model import SPACE_MARKER, NORMAL, PieceModel
from termloom.llm.runtime import Columns, split_by_size, map_chunks
from termloom.llm.word_cache import (
    Encoder,
    WordCache,
    make_batch_encoder,
    read_tokenizer_file,
    set_tokenizer_threads,
    whole_texts,
)
from termloom.llm.words import Words, list_array, lengths_to_offsets

SPACE = ord(" ")
# Target number of ids per decode batch.
DECODE_BATCH_IDS = 2**20
# Limit the cache to about 35 MB, since each worker already holds two tokenizers.
CACHE_SLOTS, CACHE_IDS = 2**20, 2**22
# Sample texts used to validate a rebuilt model against the original before use.
PROBE_TEXTS = [
    "",
    " ",
    "Plain words, 42.",
    "  two  spaces ",
    "tab\tand\nline",
    "<s> <unk>",
    f"a{' ' * 37}b",
    "naïve 東京 🙂",
]


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Encode each row of ``docs`` (``doc_id``, ``text``) as piece ids, without BOS or EOS tokens.

    Null and empty texts produce no ids. Literal control pieces, such as ``<s>``, are treated as
    ordinary text. Each input row produces one output row, regardless of its id. Other columns are
    ignored, texts are never truncated, and empty input produces empty output.

    Args:
        model_file: A unigram or BPE model file, resolved by ``read_tokenizer_file``.
        threads: Number of encoding threads per task.

    Returns:
        ``doc_id``; ``ids``; ``n_tokens``; ``parity``, whether the sentencepiece library produces the same ids
        for every segment; and ``round_trip``, whether the ids decode to the original text. The round trip fails
        if normalization changes the text, or if the text contains the marker U+2581, which decodes to a space.
    """
    content = read_tokenizer_file(model_file)
    PieceModel.parse(content)
    schema = (
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    return map_chunks(
        select_id_and_text(docs), partial(_encode_chunk, content, threads), schema
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row of ``encoded_df`` (``doc_id``, ``ids``) into ``doc_id`` and ``text``.

    Null and empty lists decode to an empty string. Null ids and control pieces are skipped.
    Each out-of-vocabulary id and each invalid UTF-8 byte decodes to U+FFFD.
    """
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(CAST(ids AS array<bigint>), array()) AS ids",
    )
    return map_chunks(
        ids_df,
        partial(_decode_chunk, read_tokenizer_file(model_file)),
        "doc_id long, text string",
    )


class Codec:
    """A SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, content: bytes) -> None:
        model = PieceModel.parse(content)
        reference_encoder = partial(
            SentencePieceProcessor(model_proto=content).encode, num_threads=1
        )
        self._cache = WordCache(
            _rebuild_encoder(model), reference_encoder, CACHE_SLOTS, CACHE_IDS
        )
        self._cut = _split_segments if model.keeps_words_apart() else whole_texts
        # The second half of the surface table is used at the start of a text, where the dummy prefix is stripped.
        surfaces = [*model.surfaces(), "�".encode(), b""]
        leading_surfaces = list(surfaces)
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == NORMAL and (
                model.dummy_prefix or model.remove_extra_spaces
            ):
                leading_surfaces[piece_id] = leading_surfaces[piece_id].removeprefix(
                    b" "
                )
        self._surfaces = pa.array(surfaces + leading_surfaces)
        self._visible = np.array([len(surface) > 0 for surface in surfaces])
        self._foreign_id = len(model.pieces)
        self._null_id = len(model.pieces) + 1
        if self.encode(pa.array(PROBE_TEXTS))[0].to_pylist() != reference_encoder(
            PROBE_TEXTS
        ):
            raise ValueError("the rebuilt tokenizer doesn't give the ids of this model")

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the ids of each text and whether they match the sentencepiece library's output."""
        return self._cache.encode(self._cut(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = flat_ids.fill_null(0).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._foreign_id), ids, self._foreign_id)
        ids[flat_ids.is_null().to_numpy(zero_copy_only=False)] = self._null_id
        visible_indices = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        leading_indices = visible_indices[
            np.searchsorted(visible_indices, offsets[:-1])
        ]
        ids[leading_indices[leading_indices < offsets[1:]]] += len(self._visible)
        text_bytes = pc.binary_join(list_array(offsets, self._surfaces.take(ids)), b"")
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _rebuild_encoder(model: PieceModel) -> Encoder:
    encode = make_batch_encoder(replace(model, character_map=b"").rebuild())
    if not model.character_map:
        return encode
    character_map = CharacterMap(model.character_map)
    return lambda texts: encode([character_map.apply(text) for text in texts])


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> Codec:
    return Codec(content)


def _encode_chunk(content: bytes, threads: int, chunk: pa.RecordBatch) -> Columns:
    set_tokenizer_threads(threads)
    codec = _get_codec(content)
    ids, parity = codec.encode(chunk["text"])
    return (
        chunk["doc_id"],
        ids,
        ids.value_lengths(),
        parity,
        pc.equal(codec.decode(ids), chunk["text"]),
    )


def _decode_chunk(content: bytes, chunk: pa.RecordBatch) -> Columns:
    id_lists = chunk["ids"]
    batch_ranges = split_by_size(id_lists.value_lengths().to_numpy(), DECODE_BATCH_IDS)
    return chunk["doc_id"], pa.concat_arrays(
        [
            _get_codec(content).decode(id_lists[start:stop])
            for start, stop in batch_ranges
        ]
    )


def _split_segments(texts: pa.Array) -> Words:
    """Split on the first space after each word, dropping that space, unless it ends the text."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    concatenated = pc.binary_join(
        list_array(np.array([0, len(texts)]), texts.cast(pa.binary())), b""
    )
    data = np.frombuffer(concatenated[0].as_buffer(), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == SPACE)
        & (data[:-1] != SPACE)
        & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    is_split[text_offsets] = is_split[text_offsets - 1] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, text_offsets)
    segment_offsets = np.insert(
        splits - np.arange(len(splits)), splits_before, text_offsets - splits_before
    )
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data[~is_split[:-1]])]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(segment_offsets) - 1, buffers
    ).dictionary_encode()
    return Words(
        segments.dictionary,
        segments.indices.to_numpy(),
        splits_before + np.arange(len(text_offsets)),
    )
