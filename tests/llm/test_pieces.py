"""Test the rebuilt tokenizer for parity with the SentencePiece library on full texts."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from termloom.llm import piece_model
from termloom.llm.character_map import CharacterMap
from termloom.llm.jobs import PIECE_MODEL
from termloom.llm.piece_model import PieceModel
from termloom.llm.pieces import Codec, decode_pieces, encode_pieces
from termloom.llm.word_cache import WordCache, read_tokenizer_file
from termloom.llm.words import split_words
from tests.llm.support import make_documents_df, make_df, make_edge_case_rows
from tests.support import to_multiset

FRAGMENTS = [
    *"ab the ing a b c é Á 東 🙂 ▁ <s> </s> <unk> <0x41> 12 . == ﬁ".split(),
    *" " * 6,
    " " * 17,
    *"\n\t\x00́",
]
# Characters that character maps normalize: full/half-width forms, combining marks, Hangul jamo and unusual whitespace.
NORMALIZATION_FRAGMENTS = [
    *"\uff21\uff76\uff9e\u0323\u0302\u1100\u1161\u11a8\xbd\xb4\xa0\u200b\x01e",
    "\r\n",
]


def make_edge_case_texts(count, fragments=FRAGMENTS):
    rng = random.Random(5)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))


def test_token_ids_match_sentencepiece_and_round_trip(spark, original):
    rows = [
        (doc_id, text, "s") for doc_id, text in enumerate(make_edge_case_texts(3000))
    ] + make_edge_case_rows()
    encoded_df = encode_pieces(make_documents_df(spark, rows), PIECE_MODEL)
    expected = [
        (doc_id, text or "", tuple(original.encode(text or "")))
        for doc_id, text, _ in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), *row[2:]) for row in encoded_df.collect()
    ) == to_multiset(
        (doc_id, ids, len(ids), True, "▁" not in text) for doc_id, text, ids in expected
    )
    assert to_multiset(decode_pieces(encoded_df, PIECE_MODEL)) == to_multiset(
        (doc_id, text.replace("▁", " ")) for doc_id, text, _ in expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, original):
    rng = random.Random(6)
    id_pool = [0, 1, 2, 259, 28705, 272, 28708, *(3 + byte for byte in b" A\xff\xc3")]
    sequences = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(500)] + [
        [3 + byte for byte in "é🙂".encode()]
    ]
    rows = [*enumerate(sequences), (None, None), (-1, [None, 272, 32_000, -4])]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, ids array<int>", rows), PIECE_MODEL
    )
    assert dict(decoded_df.collect()) == {
        **dict(enumerate(map(original.decode, sequences))),
        None: "",
        -1: "the��",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), PIECE_MODEL), PIECE_MODEL
        ).collect()
        == []
    )


def test_rebuilt_tokenizer_works_standalone(original):
    tokenizer = PieceModel.parse(read_tokenizer_file(PIECE_MODEL)).rebuild()
    for text in make_edge_case_texts(500):
        assert tokenizer.encode(text).ids == original.encode(text)
        assert tokenizer.decode(original.encode(text)) == text.replace("▁", " ")


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_model_proto(
    algorithm,
    byte_fallback,
    dummy_prefix,
    remove_extra_spaces,
    extra_pieces=(),
    character_map=b"",
):
    rng = random.Random(7)
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        *((text, 0.0, piece_model.CONTROL) for text in ("<s>", "</s>")),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [
        *"▁abcthein<>gs0x41",
        "ab",
        "▁a",
        "▁ab",
        "bc",
        "th",
        "he",
        "the",
        "▁the",
        "in",
        "ing",
        *extra_pieces,
    ]
    pieces += [
        (text, -1 - 8 * rng.random(), piece_model.NORMAL) for text in normal_pieces
    ]
    serialized_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + encode_field(2, score)
            + encode_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_field(
        2, encode_field(3, algorithm) + encode_field(35, byte_fallback)
    )
    normalizer_spec = encode_field(
        3,
        encode_field(2, character_map)
        + encode_field(3, dummy_prefix)
        + encode_field(4, remove_extra_spaces),
    )
    return b"".join(serialized_pieces) + trainer_spec + normalizer_spec


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(
    "options",
    [(1, 1, 0), (1, 1, 1), (0, 1, 1), (1, 0, 0), (0, 0, 1), (1, 1, 0, ["a▁", "a▁b"])],
)
def test_model_variants_match_sentencepiece(algorithm, options):
    model_proto = build_model_proto(algorithm, *options)
    texts = make_edge_case_texts(1000)
    ids, matches_reference = Codec(model_proto).encode(pa.array(texts))
    assert (
        ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(texts)
        and matches_reference.all()
    )


@pytest.mark.parametrize(
    "rules, algorithm, options",
    [
        ("nmt_nfkc", piece_model.UNIGRAM, (1, 1, 1)),
        ("nmt_nfkc_cf", piece_model.BPE, (1, 1, 1)),
        ("nfkc", piece_model.UNIGRAM, (1, 1, 0)),
    ],
)
def test_character_maps_match_sentencepiece_on_decomposed_text(
    rules, algorithm, options
):
    normalizer = SentencePieceNormalizer(rule_name=rules)
    compiled_map = dict(
        piece_model._iter_protobuf_fields(normalizer.serialized_normalizer_spec())
    )[piece_model.CHARACTER_MAP]
    assert CharacterMap(compiled_map).rules == dict(normalizer.decompile())
    model_proto = build_model_proto(algorithm, *options, character_map=compiled_map)
    texts = make_edge_case_texts(5000, FRAGMENTS + 2 * NORMALIZATION_FRAGMENTS)
    ids, matches_reference = Codec(model_proto).encode(pa.array(texts))
    assert (
        ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(texts)
        and matches_reference.all()
    )


@pytest.mark.parametrize(
    "content",
    [b"", b"\xff" * 20, b"\x0a\x10ab", build_model_proto(3, 0, 1, 1)],
    ids=range(4),
)
def test_rejects_corrupt_and_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_small_cache_encodes_correctly_and_reports_mismatches():
    def encode_as_bytes(words):
        return [list(word.encode()) for word in words]

    cache = WordCache(
        encode_as_bytes,
        lambda words: encode_as_bytes(word.replace("the", "") for word in words),
        slots=7,
        pool_ids=40,
    )
    for text in make_edge_case_texts(300):
        ids, matches_reference = cache.encode(split_words(pa.array([text, ""])))
        assert ids.to_pylist() == [list(b"".join(text.encode().split())), []]
        assert matches_reference.tolist() == ["the" not in text, True]
