"""Tests for forced-boundary BPE tokenization, using the tokenizers library as the reference."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.bpe import Merges, Vocabulary, with_decoded, with_tokens
from tableferry.llm.pieces import TOKEN_ID, encode_by_pieces
from tableferry.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def vocabulary(request) -> Vocabulary:
    return Vocabulary(get_tokenizer_path(request.param))


def reference_round_trip(vocabulary: Vocabulary, text: str) -> tuple[list[int], str]:
    ids = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
    return ids, vocabulary.tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_encode_and_decode_match_reference(vocabulary, texts):
    ((ids, offsets),) = encode_by_pieces(pa.array(texts), vocabulary)
    id_sequences = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    actual = list(zip(id_sequences, vocabulary.decode(ids, offsets).to_pylist()))
    assert actual == [reference_round_trip(vocabulary, text) for text in texts]


def test_only_pairs_absent_from_all_tokens_force_a_boundary(vocabulary):
    assert vocabulary.can_adjoin[ord("t"), ord("h")]
    assert not vocabulary.can_adjoin[ord("q"), ord("z")]
    assert not any("qz" in token for token in vocabulary.tokenizer.get_vocab())


def test_merges_apply_by_rank_left_to_right_within_fragments():
    merges = Merges(np.array([(0, 0, 2), (0, 1, 3), (2, 2, 4)]), reach=4)
    ids = np.array([0, 0, 0, 0, 0, 1, 0, 0, 1])
    is_fragment_end = np.array([0, 0, 0, 0, 0, 1, 1, 0, 1], bool)
    assert merges.apply(ids, is_fragment_end).tolist() == [
        4,
        -1,
        -1,
        -1,
        3,
        -1,
        0,
        3,
        -1,
    ]
    with pytest.raises(ValueError, match="rank"):
        Merges(np.array([(2, 2, 4), (0, 0, 2)]), reach=4)


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "aeht", "ao", "!.-="]
)
def test_encodes_long_words_with_repeated_characters(vocabulary, letters):
    rng = random.Random(0)
    runs = (
        rng.choice(letters) * rng.choice([1] * 60 + [2, 3, 9, 301])
        for _ in range(8_000)
    )
    word = "".join(runs)
    (ids,) = vocabulary.encode(pa.array([word])).to_pylist()
    assert (
        np.frombuffer(ids, TOKEN_ID).tolist()
        == reference_round_trip(vocabulary, word)[0]
    )


def test_handles_edge_case_rows(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        generate_text(0, 90_000, "fr"),
        "x" * 300_000,
        generate_text(1, 2_000).replace(" ", ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, *((None, text) for text in [*texts, "same", "same"]))
    )
    actual = with_tokens(docs_df, vocabulary, decode=True).collect()
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        ids = np.frombuffer(row.token_ids, TOKEN_ID).tolist()
        assert (ids, row.decoded) == reference_round_trip(vocabulary, row.text or "")
        assert row.n_tokens == len(ids)
    assert with_tokens(make_documents(spark), vocabulary).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary):
    id_sequences = [
        [],
        [10**6, 500],
        *np.random.default_rng(0).integers(400, size=(50, 9)).tolist(),
    ]
    rows = [(np.array(ids, TOKEN_ID).tobytes(),) for ids in id_sequences]
    actual = with_decoded(
        create_df(spark, "token_ids binary", *rows, (None,)), vocabulary
    ).collect()
    expected = [
        vocabulary.tokenizer.decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ]
    assert [row.decoded for row in actual] == [*expected, ""]


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "Prepend", "prepend": "x"}},
        {"decoder": {"type": "Fuse"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(vocabulary, tmp_path, change):
    tokenizer_config = json.loads(vocabulary.tokenizer.to_str()) | change
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError):
        Vocabulary(str(tmp_path / "other.json"))
