"""Tests for the toxicity model's held-out accuracy and fairness. The insults are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from newsflow.llm import queries, toxicity
from newsflow.llm.sampling import LabelledSample
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import VERY_LONG_TEXT, documents, prose
from tests.made_up import frame

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 20 + n) + " you nitwit" * (n % 4 == 0)) for n in range(100, 400)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (None, 1),
        (100, None),
        (100, 1),
        (999, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "nitwit"), (500, None)])
    return toxicity.fit_toxicity_model(
        docs_df, frame(spark, LABELS_SCHEMA, [*labels, (500, 1)])
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]

    held_out = scores[scores.held_out].merge(
        queries.read_table(spark, data_dir, "labels").toPandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.8 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_rows(queries.toxicity_scores(spark, sample_dir))
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)


def test_counterfactual_pairs_use_only_sentences_with_identity_terms():
    texts = pa.array(["It rains. Women and MEN sing! Menus please.", ""])
    pairs = list(toxicity.generate_counterfactual_pairs(texts, ["women men"]))
    assert pairs == [(" women and men sing", " men and women sing")]


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions():
    rng = random.Random(0)
    insults = [
        "nitwits",
        "dolts",
        "louts",
        "oafs",
        "boors",
        "dunces",
        "twerps",
        "clods",
    ]
    # Biased sample: one identity group appears in most toxic texts and in no benign ones.
    toxic_texts = [
        f"{prose(n, 20)}. {'Deaf' if n % 5 else 'Those'} folk are {rng.choice(insults)}."
        for n in range(150)
    ]
    groups = ["Retired", "Elderly", "Those"]
    benign_texts = [
        f"{prose(n, 20)}. {rng.choice(groups)} folk are here." for n in range(150, 600)
    ]
    labels = np.repeat([1, 0], [len(toxic_texts), len(benign_texts)])
    texts = pa.array(toxic_texts + benign_texts)
    sample = LabelledSample(texts, labels, [False, True], np.bincount(labels))

    unseen_texts = pa.array(
        ["Deaf folk are here.", "Deaf folk are dolts.", "Retired folk are oafs."]
    )
    no_penalty_config = toxicity.ToxicityTrainingConfig(counterfactual_penalty=0)
    baseline_scores, debiased_scores = (
        toxicity.train_toxicity_model(sample, config).scorer()(unseen_texts).to_numpy()
        for config in (no_penalty_config, toxicity.ToxicityTrainingConfig())
    )
    assert baseline_scores[0] > 0.5 and debiased_scores[0] < 0.1
    assert (debiased_scores[1:] > 0.5).all()


def test_detects_insult_at_end_of_very_long_text(model):
    benign_score, toxic_score = model.scorer()(
        pa.array([VERY_LONG_TEXT, f"{VERY_LONG_TEXT}, YOU NITWIT!"])
    ).to_pylist()
    assert benign_score < 0.5 < toxic_score


def test_drops_toxic_rows_and_preserves_edge_case_documents(
    spark, odd_documents, model
):
    toxic_df = documents(
        spark, [(6, "you nitwit"), (None, "you nitwit"), (None, "you nitwit")]
    )
    input_df = odd_documents.unionByName(toxic_df, allowMissingColumns=True)
    assert_rows(toxicity.drop_toxic(input_df, model), collect_rows(odd_documents))
    blank_df = odd_documents.where("doc_id IN (1, 2, 3)")
    assert_rows(blank_df.select(model.score("text")), [(0.0,)] * 3)


def test_untrained_model_drops_no_documents(spark, no_documents, odd_documents):
    untrained_model = toxicity.fit_toxicity_model(
        no_documents, frame(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert (
        toxicity.drop_toxic(odd_documents, untrained_model).count()
        == odd_documents.count()
    )
    assert toxicity.drop_toxic(no_documents, untrained_model).isEmpty()
