"""Tests for GRU gradients and language identification on held-out texts."""

import numpy as np
import pytest

from tableferry.llm.gru import PADDING, Network, TrainingConfig, windows
from tableferry.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    flatten_texts,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ("de", "en", "fr", "ru")
SHORT_TRAINING = TrainingConfig(steps=60)


def network() -> Network:
    float32_net = Network.random(3, 4, np.random.default_rng(0))
    return Network(*(weights.astype(float) for weights in float32_net.weights))


def test_gradients_match_finite_differences():
    net, (inputs, labels) = network(), windows(
        *flatten_texts([generate_text(0, 15), "ab", generate_text(1, 5, "ru")])
    )

    def compute_loss() -> float:
        true_class_probs = net.label_positions(inputs)[
            np.arange(len(inputs)), :, labels
        ]
        return -np.log(true_class_probs[inputs != PADDING]).mean()

    for weights, gradient in zip(net.weights, net.gradients(inputs, labels)):
        perturbation = np.random.default_rng(1).normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    inputs, _ = windows(*flatten_texts(["abc", "xbc", "abx"]))
    probs = network().label_positions(np.vstack([inputs, np.roll(inputs[0], 9)]))
    assert np.allclose(probs[0, :3].sum(axis=1), 1) and not probs[0, 3:].any()
    assert not np.allclose(probs[0, 1], probs[1, 1]) and not np.allclose(
        probs[0, 1], probs[2, 1]
    )
    assert np.allclose(probs[0, :3], probs[3, 9:12])


def labelled(spark):
    langs = [*LANGUAGES * 20, *["en"] * 200]
    rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (None, generate_text(0), "en"),
        (500, None, "xx"),
        (501, "123", "yy"),
        (502, generate_text(1), None),
    ]
    return with_conflicting_columns(
        make_documents(spark, *rows, *edge_case_rows, rows[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark), sample_rows=90, training=SHORT_TRAINING)


def test_classifies_held_out_documents_using_full_text(spark, model):
    assert model.languages == LANGUAGES
    rows = [
        (doc_id, generate_text(1000 + doc_id, 15, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 25)
    ]
    rows.append(
        (None, generate_text(0, 3_000, "de") + generate_text(0, 200_000, "fr"), "fr")
    )
    predictions = with_language(make_documents(spark, *rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.6 < row.score <= 1 for row in predictions
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = fit_language_model(
        labelled(spark).repartition(3), sample_rows=90, training=SHORT_TRAINING
    )
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [None, "", " \n", "12 + 3 €", "🙂", generate_text(0), generate_text(0)]
    docs_df = with_conflicting_columns(
        make_documents(spark, *((1, text) for text in texts))
    )
    predictions = with_language(docs_df, model).collect()
    assert_conflicting_columns_preserved(predictions, "score")
    assert [(row.lang_pred, row.score) for row in predictions[:5]] == [("und", 0)] * 5
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[5:]


def test_mixed_language_text_is_filtered_out(spark, model):
    parts = (generate_text(0, 400, lang).encode()[:900] for lang in LANGUAGES)
    mixed_text = b" ".join(parts).decode(errors="ignore")
    assert filter_by_language_score(
        make_documents(spark, (1, mixed_text)), model
    ).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark))
    assert with_language(make_documents(spark, (1, "text")), model).first()[-2:] == (
        "und",
        0,
    )
    assert with_language(make_documents(spark), model).isEmpty()
