"""Tests for held-out model accuracy and linear fits against NumPy. Inline texts are synthetic."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from newsflow.models import queries
from newsflow.models.labelling import classify_tone, classify_wire_topics
from newsflow.models.text_classifier import TextClassifier
from newsflow.sources.schemas import ANALYST_LABELS, WIRE_MESSAGES
from newsflow.sql import load_statement
from tests.compare import assert_rows, get_physical_plan, collect_rows, run_sql
from tests.made_up import article, at, bronze, frame, make_wire_message


def run_reference_query(name, data_dir):
    return run_sql(load_statement(name), data_dir).to_pandas()


def test_tone_classifier_beats_chance_on_time_based_holdout(spark, sample_dir):
    predictions = (
        queries.sentiment_classifier(spark, sample_dir).toPandas().set_index("row_id")
    )
    articles = (
        run_reference_query("silver_rows", sample_dir)
        .set_index("row_id")
        .join(predictions, how="outer")
    )
    tones = (
        run_reference_query("analyst_tones", sample_dir)
        .set_index("row_id")
        .analyst_tone
    )
    assert len(predictions) == len(articles)
    assert predictions.analyst_tone.dropna().to_dict() == tones.to_dict()

    is_recent = articles.ingestion_date > articles.ingestion_date.max() - timedelta(21)
    expected_splits = np.select(
        [articles.analyst_tone.isna(), is_recent], ["unlabelled", "test"], "train"
    )
    assert list(articles.data_split) == list(expected_splits)
    assert articles.confidence.between(1 / 3, 1).all()
    grouped_by_text = articles.groupby(
        ["title", "description", "content"], dropna=False
    )
    assert (grouped_by_text[["predicted_tone", "confidence"]].nunique() == 1).all(
        axis=None
    )
    test_set = articles[articles.data_split == "test"]
    recalls = (
        (test_set.predicted_tone == test_set.analyst_tone)
        .groupby(test_set.analyst_tone)
        .mean()
    )
    assert recalls.mean() >= 0.5


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    articles_df = bronze(spark, article(1, "good"), article(2))
    labels_df = frame(spark, ANALYST_LABELS, [(1, 1, "analyst", "positive", at(0))])
    result = classify_tone(articles_df, labels_df, str(tmp_path / "model"))
    assert_rows(
        result.predictions,
        [
            (1, "test", "positive", "neutral", 0.0),
            (2, "unlabelled", None, "neutral", 0.0),
        ],
    )
    assert result.accuracy == 0


def test_predicted_wire_topics_match_held_out_tags(spark, sample_dir):
    predictions = queries.wire_topic_classifier(spark, sample_dir).toPandas()
    stories = run_reference_query("live_stories", sample_dir).merge(
        predictions, "outer", ["item_id", "revision"]
    )
    topics = set(run_reference_query("silver_rows", sample_dir).topic)
    assert len(stories) == len(predictions)
    assert set(stories.predicted_topic) <= topics

    matches = []
    for story in stories.itertuples():
        subjects = [] if story.subjects is None else filter(None, story.subjects)
        tags = sorted(topics & {subject.lower().strip(" ") for subject in subjects})
        assert list(story.tagged_topics) == tags
        matches += [story.predicted_topic in tags] if tags else []
    assert np.mean(matches) >= 0.75


def test_wire_story_is_classified_using_only_latest_revision_text(spark, tmp_path):
    examples = [("bullion", "gold")] * 20 + [("barrel", "oil")] * 10 + [(None, "oil")]
    polled_df = bronze(
        spark, *(article(n, text, topic=t) for n, (text, t) in enumerate(examples))
    )
    messages = [
        make_wire_message(1, 1, "bullion"),
        *[make_wire_message(1, 2, "barrel", subjects=[" GOLD", None, "other"])] * 2,
        make_wire_message(2, 1, "barrel"),
        make_wire_message(2, 2, None),
        make_wire_message(3, 1, "no story", story=None, subjects=["oil", "gold"]),
    ]
    wire_df = frame(spark, WIRE_MESSAGES, messages)
    result = classify_wire_topics(polled_df, wire_df, str(tmp_path / "model"))
    assert_rows(
        result.predictions, [(1, 2, ["gold"], "oil"), (3, 1, ["gold", "oil"], "gold")]
    )
    assert result.accuracy == 0.5


def test_saved_classifier_falls_back_to_majority_class(spark, tmp_path):
    examples = [("rally today", "up")] * 30 + [("slump today", "down")] * 10
    train_df = frame(spark, "text string, label string", examples)
    TextClassifier.fit(train_df, col("text"), "label").save(str(tmp_path / "model"))
    model = TextClassifier.load(spark, str(tmp_path / "model"))

    test_df = frame(spark, "text string", [("A SLUMP",), ("rally",), ("",)])
    predictions = {
        text: prediction
        for text, *prediction in collect_rows(
            model.predict(test_df, ["text"], col("text"))
        )
    }
    assert [predictions[text][0] for text in ("A SLUMP", "rally")] == ["down", "up"]
    assert predictions[""] == ["up", pytest.approx(0.75, abs=1e-5)]
    assert "Exchange" not in get_physical_plan(
        model.predict(test_df, ["text"], col("text"))
    )


def test_impact_weights_match_least_squares_fit(spark, awkward_dir):
    reactions = run_reference_query("article_price_reaction", awkward_dir).dropna(
        subset="return_24h"
    )
    rows = reactions[["row_id", "return_24h"]].merge(
        run_reference_query("impact_scores", awkward_dir)
    )
    features = [rows.sentiment_polarity.abs(), rows.commodity_count, rows.ticker_count]
    abs_returns_pct = 100 * rows.return_24h.abs().to_numpy()
    design_matrix = np.column_stack([np.ones(len(rows)), *features])
    weights, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, abs_returns_pct
    )
    fit_stats = (
        len(rows),
        1 - residual_sum_squares / (len(rows) * abs_returns_pct.var()),
    )

    terms = [
        ("base", 0.7),
        ("abs_polarity", 2.0),
        ("commodity_count", 0.3),
        ("ticker_count", 0.1),
    ]
    expected = [(*term, weight, *fit_stats) for term, weight in zip(terms, weights)]
    assert_rows(queries.impact_weight_fit(spark, awkward_dir), expected)


def test_walk_forward_trains_only_on_returns_known_before_forecast_week(
    spark, awkward_dir
):
    bars = run_reference_query("daily_price_bars", awkward_dir).sort_values("bar_date")
    bars["known_on"] = bars.groupby("symbol").bar_date.shift(-1)
    examples = run_reference_query("signal_backtest", awkward_dir).merge(bars)
    examples = examples.dropna(subset=["sentiment", "daily_return"]).assign(one=1.0)

    expected = []
    for row in examples.itertuples():
        train_set = examples[
            examples.known_on < row.bar_date - timedelta(row.bar_date.weekday())
        ]
        design_matrix = train_set[["one", "sentiment", "daily_return"]]
        if len(train_set) >= 30 and np.linalg.matrix_rank(design_matrix) == 3:
            weights, *_ = np.linalg.lstsq(design_matrix, train_set.next_return)
            forecast = weights @ [1, row.sentiment, row.daily_return]
            expected.append(
                (row.topic, row.bar_date, len(train_set), forecast, row.next_return)
            )
    assert expected
    assert_rows(queries.walk_forward_return_forecast(spark, awkward_dir), expected)
