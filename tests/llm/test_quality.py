"""Tests for the additive model on known functions and for quality scores on held-out texts."""

import numpy as np
import pytest

from tableferry.llm.additive_model import BoostingConfig, fit_additive_model
from tableferry.llm.quality import fit_quality_model, with_quality, with_text_features
from tableferry.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    flatten_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"


def train_and_evaluate(label_fn, config: BoostingConfig) -> tuple[float, list]:
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = label_fn(features)
    model = fit_additive_model(features[:3000], labels[:3000].astype(float), config)
    is_correct = (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
    return is_correct.mean(), [term for term in model.tables if len(term) == 2]


def test_main_effects_learn_nonlinear_function():
    assert (
        train_and_evaluate(lambda x: np.abs(x[:, 2]) < 0.7, BoostingConfig(pairs=0))[0]
        > 0.98
    )


def test_interaction_requires_and_selects_pairwise_term():
    def signs_differ(x: np.ndarray) -> np.ndarray:
        return (x[:, 1] > 0) != (x[:, 4] > 0)

    assert train_and_evaluate(signs_differ, BoostingConfig(pairs=0))[0] < 0.6
    accuracy, pairs = train_and_evaluate(signs_differ, BoostingConfig(pairs=1))
    assert accuracy > 0.93 and pairs == [(1, 4)]


def test_batch_features_match_per_text_features():
    texts = [
        "",
        "Go on.\nGo on.\nlongest 12",
        "",
        "x",
        " \n",
        generate_text(0, 50, "ru"),
        "",
    ]
    batch_features = extract_text_features(*flatten_texts(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(*flatten_texts([text])) for text in texts]),
    )
    assert not batch_features[0].any()
    expected = {
        "words": 6,
        "longest_word_bytes": 7,
        "upper_share": 2 / 24,
        "distinct_word_share": 4 / 6,
        "repeated_line_share": 1 / 3,
        "ended_line_share": 2 / 3,
    }
    assert {
        name: batch_features[1, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def make_document_text(doc_id: int) -> str:
    """Return clean prose for even IDs and one of three kinds of corrupted text for odd IDs."""
    text = generate_text(doc_id, 20 + doc_id % 200)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "again " * (9 + doc_id),
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 2 else text


def test_scores_held_out_texts_and_edge_case_rows(spark):
    text_with_corrupt_suffix = generate_text(0) + " junk###" * 300_000
    edge_case_rows = [
        (None, generate_text(0)),
        (-1, None),
        (-2, ""),
        (-3, text_with_corrupt_suffix),
        (0, make_document_text(0)),
    ]
    docs = make_documents(
        spark, *((n, make_document_text(n)) for n in range(400)), *edge_case_rows
    )
    labels = [(n, 1 - n % 2) for n in range(300)]
    labels += [(0, 1), (-1, None), (-2, 7), (None, 0), (999, 1)]
    features_df = with_text_features(with_conflicting_columns(docs))
    model = fit_quality_model(
        features_df,
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, *labels)),
        sample_rows=200,
    )
    assert max(map(len, model.edges)) < 200

    actual = with_quality(features_df, model).collect()
    assert_conflicting_columns_preserved(actual, "features", "score")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert [row.predicted for row in actual[300:400]] == [1, 0] * 50
    null_id_row, null_text_row, empty_text_row, long_text_row, duplicate_row = actual[
        400:
    ]
    assert (null_id_row.predicted, long_text_row.predicted) == (1, 0)
    assert (
        null_text_row.score == empty_text_row.score
        and duplicate_row.score == actual[0].score
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = with_text_features(make_documents(spark))
    model = fit_quality_model(empty_df, create_df(spark, LABEL_SCHEMA))
    assert with_quality(empty_df, model).isEmpty()
    scored_df = with_quality(with_text_features(make_documents(spark, (1, "a"))), model)
    assert scored_df.first()[-2:] == (0.5, 1)
