"""Lossless round-trip tests for Simple-8b encoding and the token files that use it."""

from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tableferry.llm.pieces import TOKEN_ID, LibraryEncoder, encode_by_pieces
from tableferry.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tableferry.llm.simple8b import BLOCK_VALUES, pack, unpack
from tableferry.llm.token_files import read_token_files, write_token_files
from tableferry.llm.token_shards import ShardReader, ShardWriter
from tableferry.session import changed_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

TOKEN_IDS = st.integers(0, 64).flatmap(
    lambda bits: st.integers(max(0, 2**bits - 9), 2**bits - 1)
)
REPEATED_SEQUENCES = st.builds(
    mul, st.lists(TOKEN_IDS, max_size=5), st.integers(1, 300)
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(stretches=st.lists(REPEATED_SEQUENCES, max_size=6))
def test_values_round_trip_and_blocks_decode_independently(stretches):
    values = np.array(sum(stretches, []), np.uint64)
    words, block_offsets = pack(values)
    assert np.array_equal(unpack(words), values)
    for block_index, block in enumerate(np.split(words, block_offsets[1:])):
        assert np.array_equal(
            unpack(block), values[block_index * BLOCK_VALUES :][:BLOCK_VALUES]
        )


@pytest.mark.parametrize(
    ("values", "words"),
    [
        ([1, 0] * 30, [0x2555_5555_5555_5555]),
        ([0xABC, 1, 2, 3, 4], [0xB004_0030_0200_1ABC]),
        ([50_000, 1, 2, 3], [0xD000_0200_0010_C350, 0xF000_0000_0000_0003]),
        ([50_000] * 300, [0x0000_012C_0000_C350]),
        ([2**64 - 2], [0x1000_0000_0000_000F, 0xFFFF_FFFF_FFFF_FFFE]),
    ],
)
def test_packed_words_and_escapes_have_expected_bit_layout(values, words):
    assert pack(np.array(values, np.uint64))[0].tolist() == words


def test_shard_reader_reads_ranges_and_rejects_truncated_shards():
    ids = np.random.default_rng(0).integers(50_000, size=2 * BLOCK_VALUES)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.append(pa.array([-5, None]), ids[:700], np.array([0, 0, 700]))
    writer.append(pa.array([2**63 - 1]), ids[700:], np.array([0, len(ids) - 700]))
    assert writer.finish() == (3, len(ids))

    shard_buffer = sink.getvalue()
    reader = ShardReader(pa.BufferReader(shard_buffer))
    assert reader.doc_ids.to_pylist() == [-5, None, 2**63 - 1]
    for start, stop in [
        (0, 0),
        (3, 9),
        (511, 513),
        (512, 1024),
        (0, 1024),
        (1024, 1024),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    for truncated in (shard_buffer[:-8], shard_buffer[8:], shard_buffer[:3]):
        with pytest.raises(ValueError, match="whole"):
            ShardReader(pa.BufferReader(truncated))


@pytest.fixture(scope="module")
def encoder() -> LibraryEncoder:
    return LibraryEncoder(get_tokenizer_path(BYTE_TOKENIZER))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ((ids, offsets),) = encode_by_pieces(pa.array(texts), encoder)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="spell out"):
        LibraryEncoder(get_tokenizer_path(WORD_TOKENIZER))


def test_token_files_contain_all_rows_in_order(spark, tmp_path, encoder):
    texts = [
        "",
        "a\n <|endoftext|> b \n\n c ",
        " 中文\u3000 🙂",
        generate_text(0, 150_000),
        "! " * 2_000,
    ]
    rows = [
        (None, "first"),
        (-7, None),
        *enumerate(texts),
        (9, "a"),
        (9, "b"),
        (9, "b"),
    ]
    rows += [(2**40 + n, generate_text(n, n, "de")) for n in range(200)]
    docs = with_conflicting_columns(make_documents(spark, *reversed(rows)))
    output_dir = tmp_path / "the tökens"
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(output_dir), encoder, end_id=2)
    assert len(list(output_dir.glob("*.s8b"))) == 4
    # Simulate an orphaned shard from a failed task attempt.
    (output_dir / "shard-000001-lost.s8b").write_bytes(b"cut off")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    offset = 0
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc_id, offset, len(ids), np.array(ids, TOKEN_ID).tobytes())
        offset += len(ids)
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(docs, str(output_dir), encoder, end_id=2)


def test_handles_empty_input(spark, tmp_path, encoder):
    write_token_files(make_documents(spark), str(tmp_path), encoder, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
