"""Test packed token files: bit layout, random access, and round trips checked against full-text tokenization."""

import io
import random
import shutil
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from termloom.llm.bit_packing import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    bits_needed,
    pack,
    unpack,
)
from termloom.llm.jobs import WORD_TOKENIZER
from termloom.llm.token_files import read_token_files, write_token_files
from termloom.llm.word_cache import read_tokenizer_file
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import to_multiset

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("width", range(1, 32))
def test_bit_packing_is_contiguous_and_little_endian(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 36), 2**width - 1
    )
    packed = pack(ids, width)
    assert packed == sum(
        int(token_id) << width * i for i, token_id in enumerate(ids)
    ).to_bytes(5 * width, "little")
    assert unpack(packed, width)[:37].tolist() == ids.tolist()
    assert bits_needed(2**width - 1) == width == bits_needed(2**width) - 1
    with pytest.raises(ValueError):
        pack(ids + 1, width)


def test_reads_ranges_across_blocks_and_rejects_truncated_file():
    rng, file = np.random.default_rng(1), io.BytesIO()
    ids = rng.integers(0, 2**13, 2 * BLOCK_IDS + 16)
    writer = ShardWriter(file, 13)
    writer.add(np.array([4]), np.array([True]), np.array([11]), ids[:11])
    writer.add(
        np.array([5, 0]),
        np.array([True, False]),
        np.array([2 * BLOCK_IDS, 5]),
        ids[11:],
    )
    assert writer.finish() == (3, len(ids))
    reader = ShardReader(file)
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (10, 12),
        *np.sort(rng.integers(0, len(ids), (50, 2))),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    assert np.array_equal(reader.document(2), ids[-5:])
    with pytest.raises(ValueError):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


@pytest.mark.parametrize(
    "tokenizer_file, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_files_contain_all_documents_in_id_order(
    spark, tmp_path, tokenizer_file, by_word
):
    rng = random.Random(8)
    output_path = str(tmp_path / "with space")
    fragments = [
        *"It 's 'll ΟΔΟΣ İ 12 e ?! 東京 🙂 <|endoftext|>".split(),
        *"   \n\t\x0b\x1c\x85  ́",
    ]
    rows = [
        (rng.randrange(-500, 500), "".join(rng.choices(fragments, k=20)), "s")
        for _ in range(800)
    ] + make_edge_case_rows()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_documents_df(session, rows), output_path, tokenizer_file, 1, by_word
    )
    shards = list((tmp_path / "with space" / "files").glob("*.tokens"))
    assert len(shards) > 1
    # Simulate an orphan shard from a failed task attempt; it is not listed in the manifest.
    shutil.copy(shards[0], shards[0].with_stem("shard-0000000-lost"))

    actual = sorted(
        read_token_files(spark, output_path).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    assert to_multiset((row.doc_id, *row.ids) for row in actual) == to_multiset(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text, _ in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.ids) for row in actual[:-1]]),
    ]
    for row in actual:
        assert (row.n_tokens, row.ids_crc32) == (
            len(row.ids),
            zlib.crc32(np.array(row.ids, "<u4")),
        )


def test_handles_empty_uncommitted_and_existing_outputs(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    output_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_path)
    with pytest.raises(ValueError, match="white space"):
        write_token_files(empty_df, output_path, BYTE_TOKENIZER, 1, by_word=True)
    write_token_files(empty_df, output_path, WORD_TOKENIZER, 1)
    assert read_token_files(spark, output_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, output_path, WORD_TOKENIZER, 1)
