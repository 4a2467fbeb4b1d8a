"""Parse a SentencePiece model file and rebuild it with components from the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The metaspace marker, which represents a space within pieces.
SPACE_MARKER = "▁"

# Enum values for the model type and the piece type.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Protobuf field numbers for the model, piece, trainer and normalizer messages, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, DELIMITED = 0, 2
FIXED_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raises ``ValueError`` if it can't be rebuilt exactly."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == PIECES
        ]
        if not pieces or trainer.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer.get(SPACE_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        if any(piece.kind == USER_DEFINED for piece in pieces):
            raise ValueError("models with user-defined symbols are not supported")
        return cls(
            pieces,
            trainer.get(MODEL_TYPE, UNIGRAM),
            bool(trainer.get(BYTE_FALLBACK)),
            trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normalizer.get(CHARACTER_MAP, b""),
            bool(normalizer.get(DUMMY_PREFIX, True)),
            bool(normalizer.get(REMOVE_EXTRA_SPACES, True)),
        )

    def rebuild(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids as the model and can be saved as ``tokenizer.json``.

        Its character map is exact only for text without combining characters; ``CharacterMap`` handles any text.
        """
        tokenizer = Tokenizer(self._bpe() if self.algorithm == BPE else self._unigram())
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            normalizer_steps += [
                normalizers.Replace(Regex("  +"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.dummy_prefix:
            normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
            decoder_steps.append(decoders.Strip(" ", left=1))
        tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        tokenizer.decoder = decoders.Sequence(decoder_steps)
        return tokenizer

    def keeps_words_apart(self) -> bool:
        """Return whether ``a b`` always encodes to the ids of ``a`` followed by the ids of ``b``.

        This requires that the dummy prefix replaces the space and that no piece spans a word boundary.
        """
        preserves_boundaries = self.remove_extra_spaces or not self.character_map
        has_multiword_piece = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.dummy_prefix and preserves_boundaries and not has_multiword_piece

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary because the file stores none.

        Two pieces merge if their concatenation is also a piece, highest score first.
        Ties go to the leftmost pair, which is the one with the longest left side.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            cache_capacity=0,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self) -> models.Unigram:
        """Build a unigram model in which only normal pieces can match input text.

        Byte pieces score below any segmentation into normal pieces. Other special pieces also get
        a leading space, so they never match.
        """
        penalty_score = (
            len("<0x00>")
            * min(score for _, score, kind in self.pieces if kind == NORMAL)
            - 1
        )
        vocab = [
            (
                (text, score)
                if kind == NORMAL
                else (text if kind == BYTE else f" {text}", penalty_score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_TYPE, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == DELIMITED
                else (FIXED_SIZES.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("the model file is damaged")
