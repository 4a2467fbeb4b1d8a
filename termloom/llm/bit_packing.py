"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian, and bits are packed least significant first::

    blocks            packed ids; each block is byte-aligned and padded to a multiple of 8 ids
    doc_ids           int64 per document
    has_id            uint8 per document; 0 if its id is null
    document_starts   int64 per document, plus one: token offsets
    block_starts      int64 per block, plus one: token offsets
    block_offsets     int64 per block, plus one: byte offsets
    footer            document count (uint64), block count (uint64), bits per id (uint32), "TOKPACK1"

Each group of eight ids is byte-aligned, so any range of ids can be read without scanning the file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from termloom.llm.words import lengths_to_offsets

MAGIC = b"TOKPACK1"
FOOTER = struct.Struct("<QQI8s")
BLOCK_IDS = 2**16
MAX_WIDTH = 31


def bits_needed(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids in groups of eight, using ``width`` bytes per group."""
    if (
        not 1 <= width <= MAX_WIDTH
        or len(ids)
        and (ids.min() < 0 or int(ids.max()) >> width)
    ):
        raise ValueError(f"the ids don't fit {width} bits")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), width + 8), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= groups[:, lane] << shift
    return packed[:, :width].tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """Unpack complete groups of ids, including padding."""
    packed = np.zeros((len(data) // width, width + 8), np.uint8)
    packed[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    groups = np.empty((len(packed), 8), np.int32)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        groups[:, lane] = (
            packed[:, byte : byte + 8].view("<u8")[:, 0] >> shift & 2**width - 1
        )
    return groups.ravel()


class ShardWriter:
    """Appends documents to a stream. Buffers the index in memory, but not the token ids."""

    def __init__(self, stream: BinaryIO, width: int) -> None:
        self._stream, self._width = stream, width
        self._documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._block_starts, self._block_offsets = [0], [0]

    def add(
        self,
        doc_ids: np.ndarray,
        has_id: np.ndarray,
        lengths: np.ndarray,
        token_ids: np.ndarray,
    ) -> None:
        self._documents.append((doc_ids, has_id, lengths))
        for start in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[start : start + BLOCK_IDS]
            self._block_offsets.append(
                self._block_offsets[-1] + self._stream.write(pack(block, self._width))
            )
            self._block_starts.append(self._block_starts[-1] + len(block))

    def finish(self) -> tuple[int, int]:
        """Write the index and footer, and return the document and token counts. Requires a prior ``add`` call."""
        doc_ids, has_id, lengths = map(np.concatenate, zip(*self._documents))
        self._stream.write(
            doc_ids.astype("<i8").tobytes() + has_id.astype(np.uint8).tobytes()
        )
        for offsets in (
            lengths_to_offsets(lengths),
            self._block_starts,
            self._block_offsets,
        ):
            self._stream.write(np.asarray(offsets, "<i8").tobytes())
        self._stream.write(
            FOOTER.pack(len(doc_ids), len(self._block_starts) - 1, self._width, MAGIC)
        )
        return len(doc_ids), self._block_starts[-1]


class ShardReader:
    """Random-access reader for a seekable shard. Raises ``ValueError`` if it is truncated or in another format."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_offset = file.seek(0, 2) - FOOTER.size
        footer = self._read(footer_offset, FOOTER.size) if footer_offset >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        num_docs, num_blocks, self.width, _ = FOOTER.unpack(footer)
        layout = [("<i8", num_docs), ("?", num_docs), ("<i8", num_docs + 1)] + [
            ("<i8", num_blocks + 1)
        ] * 2
        sizes = [np.dtype(dtype).itemsize * n for dtype, n in layout]
        index = self._read(footer_offset - sum(sizes), sum(sizes))
        (
            self.doc_ids,
            self.has_id,
            self.document_starts,
            self._block_starts,
            self._block_offsets,
        ) = (
            np.frombuffer(index, dtype, n, pos).copy()
            for (dtype, n), pos in zip(layout, lengths_to_offsets(sizes))
        )

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.ids(
            self.document_starts[doc_index], self.document_starts[doc_index + 1]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the groups that contain them."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"no ids from {start} to {stop}")
        parts = [np.empty(0, np.int32)]
        block = np.searchsorted(self._block_starts, start, "right") - 1
        while start < stop:
            count = min(stop, self._block_starts[block + 1]) - start
            group, lane = divmod(start - self._block_starts[block], 8)
            data = self._read(
                self._block_offsets[block] + group * self.width,
                -(-(lane + count) // 8) * self.width,
            )
            parts.append(unpack(data, self.width)[lane : lane + count])
            start, block = start + count, block + 1
        return np.concatenate(parts)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))
