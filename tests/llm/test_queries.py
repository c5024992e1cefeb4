"""Tests for the built-in corpus queries on the sample datasets."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tableferry.llm import queries
from tableferry.llm.pieces import TOKEN_ID
from tableferry.sources.datasets import read_dataset
from tests.llm.support import reference_component_labels, reference_repeats
from tests.support import to_multiset, run_sql


@pytest.fixture(scope="module")
def docs(data_dir) -> pd.DataFrame:
    sql = """SELECT doc_id, coalesce(text, '') AS text, lang, quality
        FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"""
    return run_sql(data_dir, sql).to_pandas().set_index("doc_id")


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def reference_token_ids(
    tokenizer_name: str, texts: pd.Series
) -> tuple[Tokenizer, list[list[int]]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    return tokenizer, [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("query", "dataset", "truth", "guess"),
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.language_predictions, "documents", "lang", "lang_pred"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, docs, query, dataset, truth, guess
):
    result = query(spark, data_dir).toArrow()
    predictions = result.to_pandas().set_index("doc_id").join(docs)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.index
    ]
    test_set = predictions[
        predictions.held_out & predictions[truth].notna() & (predictions.text != "")
    ]
    assert (
        len(predictions) == len(docs)
        and (test_set[truth] == test_set[guess]).mean() > 0.98
    )

    for name in ("documents", "labels"):
        df = read_dataset(spark, data_dir, name)
        if name == dataset:
            df = df.withColumn(truth, when(~queries.is_held_out(), col(truth)))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(result)


def test_source_mix_meets_targets_within_tolerance(spark, data_dir, docs):
    actual = (
        queries.source_mix(spark, data_dir).toArrow().to_pandas().sort_values("doc_id")
    )
    assert list(actual["size"]) == [len(text.encode().split()) for text in docs.text]
    by_source = actual.groupby("source", dropna=False)
    targets = by_source.target.first()
    sizes = by_source["size"].sum()
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    target_per_weight = targets / np.resize([3, 1, 2], len(targets))
    assert np.allclose(target_per_weight[targets < 2 * sizes], target_per_weight.max())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert (actual.taken <= 2 * actual["size"]).all()


def test_token_digests_match_reference_tokenizer(spark, data_dir, docs):
    tokenizer, token_sequences = reference_token_ids(queries.WORD_TOKENIZER, docs.text)
    decoded_texts = tokenizer.decode_batch(token_sequences, skip_special_tokens=False)
    assert sorted(queries.token_round_trip(spark, data_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, TOKEN_ID).tobytes()),
            sha256_hex(text.encode()),
        )
        for doc_id, ids, text in zip(docs.index, token_sequences, decoded_texts)
    ]


def test_token_file_index_matches_reference_tokenizer(spark, data_dir, docs):
    token_sequences = [
        [*ids, 2] for ids in reference_token_ids(queries.BYTE_TOKENIZER, docs.text)[1]
    ]
    offsets = np.cumsum([0, *map(len, token_sequences)])
    assert sorted(queries.token_file_index(spark, data_dir).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, TOKEN_ID)))
        for doc_id, offset, ids in zip(docs.index, offsets, token_sequences)
    ]


def test_repeat_removal_stats_match_brute_force(spark, data_dir, docs):
    sizes = docs.text.str.encode("utf-8").map(len)
    assert sorted(queries.repeat_removal(spark, data_dir).collect()) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, (spans, retained_bytes) in reference_repeats(
            docs.text.to_dict(), 100
        ).items()
    ]


def test_embedding_groups_match_brute_force(spark, data_dir):
    pairs_sql = """SELECT a.vec_id AS one, b.vec_id AS other
        FROM embeddings a JOIN embeddings b ON a.label = b.label AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.93"""
    edges = run_sql(data_dir, pairs_sql).to_pandas()
    ids = run_sql(data_dir, "SELECT vec_id FROM embeddings ORDER BY vec_id")[
        "vec_id"
    ].to_pylist()
    groups = reference_component_labels(ids, edges.itertuples(index=False))
    neighbor_counts = edges.one.value_counts()
    assert sorted(queries.embedding_groups(spark, data_dir).collect()) == [
        (
            vec_id,
            neighbor_counts.get(vec_id, 0),
            groups[vec_id],
            groups[vec_id] == vec_id,
        )
        for vec_id in ids
    ]
