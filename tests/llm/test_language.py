"""Tests for GRU gradients and held-out language ID accuracy. The two toy languages are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from newsflow.llm import gru, language, queries
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import documents, prose

FAST_TRAINING_CONFIG = language.LanguageTrainingConfig(updates=60)


def generate_foreign_text(seed, num_words=200):
    return prose(seed, num_words).translate(str.maketrans("aeioubdklmn", "äyöwxcfghjq"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n), "aa") if n % 2 else (n, generate_foreign_text(n), "bb")
        for n in range(40)
    ]
    dirty_rows = [
        (40, None, "aa"),
        (41, "", "bb"),
        (42, "abc", None),
        (None, "abc", "aa"),
        rows[0],
    ]
    return language.fit_language_model(
        documents(spark, rows + dirty_rows), FAST_TRAINING_CONFIG
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(0, 5, (3, 7), np.uint8)
    classes = np.array([2, 0, 3])
    windows[1, 4:] = gru.PADDING

    def compute_loss(weights):
        target_probs = gru.predict_position_probabilities(weights, windows)[
            :, classes, range(3)
        ]
        return np.mean([-np.log(probs[probs > 0]).mean() for probs in target_probs.T])

    for name, gradient in (
        gru.compute_gradient(network, windows, classes)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_predictions_are_bidirectional_and_ignore_padding():
    network = gru.init_network(8, 2, np.random.default_rng(0))
    windows = [[1, 2, 3, gru.PADDING], [9, 2, 3, gru.PADDING], [1, 2, 9, gru.PADDING]]
    padded_probs = gru.predict_position_probabilities(
        network, np.array(windows, np.uint8)
    )
    assert padded_probs[:3] == pytest.approx(
        gru.predict_position_probabilities(network, np.array(windows)[:, :3])
    )
    assert len(set(padded_probs[1, 0])) == 3 and not padded_probs[3].any()


def test_held_out_accuracy_meets_threshold(spark, sample_dir, sample_documents):
    predictions = queries.document_languages(spark, sample_dir).toPandas()
    predictions = predictions.join(sample_documents, "doc_id")
    assert (
        len(predictions) == len(sample_documents)
        and predictions.score.between(0, 1).all()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97


def test_probabilities_are_pooled_over_the_whole_text(model):
    foreign_text = generate_foreign_text(1, 5000)
    native_text = prose(1, 20_000)
    native_fraction = len(native_text) / len((foreign_text + native_text).encode())
    pooled_probs = model.probabilities(pa.array([foreign_text + native_text]))
    assert pooled_probs[0] == pytest.approx(
        [native_fraction, 1 - native_fraction], abs=0.02
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(odd_documents, model):
    input_df = odd_documents.where("doc_id IS DISTINCT FROM 5")
    no_letters_df = input_df.where("doc_id IN (1, 2, 3, 4)").select(
        model.identify("text").alias("found")
    )
    assert_rows(no_letters_df.select("found.*"), [("und", 0.0)] * 4)
    expected = [row for row in collect_rows(input_df) if row[0] not in (1, 2, 3, 4)]
    assert_rows(language.filter_by_language(input_df, model), expected)
    assert language.filter_by_language(input_df, model, languages=["bb"]).isEmpty()


def test_untrained_model_labels_all_texts_undetermined(spark, no_documents):
    untrained_model = language.fit_language_model(no_documents)
    docs_df = documents(spark, [(1, "text"), (2, "12")])
    predictions_df = docs_df.select(untrained_model.identify("text").alias("found"))
    assert_rows(predictions_df.select("found.*"), [("und", 0.0)] * 2)
    assert_rows(
        language.filter_by_language(docs_df, untrained_model).select("doc_id"), [(1,)]
    )
    assert language.filter_by_language(no_documents, untrained_model).isEmpty()
