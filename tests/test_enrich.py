"""Tests for sentiment, impact and time features of synthetic articles against hand-computed values."""

from datetime import date, datetime

import pytest
from numpy import float32

from newsflow.features import queries
from newsflow.functions.scores import ImpactWeights
from newsflow.operators.enrich import EnrichmentConfig, enrich, with_time_features
from newsflow.operators.sentiment import (
    FunctionScorer,
    LexiconScorer,
    NegationScorer,
    WordBalanceScorer,
    with_sentiment,
)
from newsflow.sources.schemas import ENRICHMENT
from tests.compare import assert_rows, get_physical_plan
from tests.made_up import article, bronze, lexicon


def assert_sentiment_scores(spark, scorer, cases):
    articles_df = bronze(spark, *(article(n, title) for n, title in enumerate(cases)))
    expected = [
        (title, float(float32(polarity)), float(float32(subjectivity)), label)
        for title, (polarity, subjectivity, label) in cases.items()
    ]
    scored_df = with_sentiment(articles_df, scorer)
    assert_rows(scored_df.select("title", *queries.SENTIMENT_COLUMNS), expected)


@pytest.mark.parametrize("max_inline_words", [100, 2], ids=["inline", "joined"])
def test_lexicon_score_is_the_mean_over_all_matches(spark, max_inline_words):
    cases = {
        None: (0, 0, "neutral"),
        "unknown words": (0, 0, "neutral"),
        "GOOD, good; <bad> goodness": (0.3, 2 / 3, "positive"),
        "bad flat": (-0.25, 0.55, "negative"),
        "fair fair fair": (0.1, 0.2, "neutral"),
        "dull": (-0.1, 0.4, "neutral"),
    }
    assert_sentiment_scores(
        spark, LexiconScorer(lexicon(spark), max_inline_words), cases
    )


def test_empty_lexicon_scores_text_as_neutral(spark):
    assert_sentiment_scores(
        spark, LexiconScorer(lexicon(spark).limit(0)), {"good": (0, 0, "neutral")}
    )


@pytest.mark.parametrize("max_inline_words", [100, 2], ids=["inline", "joined"])
def test_only_preceding_token_negates_or_intensifies_a_match(spark, max_inline_words):
    cases = {
        "Not... good": (-0.35, 0.6, "negative"),
        "not very good": (0.91, 0.6, "positive"),
        "very superb": (1, 1, "positive"),
        "not so bad": (-0.5, 0.8, "negative"),
        "good not": (0.7, 0.6, "positive"),
    }
    assert_sentiment_scores(
        spark, NegationScorer(lexicon(spark), max_inline_words), cases
    )


def test_word_balance_ignores_polarity_magnitude(spark):
    cases = {
        "superb dull dull flat": (-1 / 3, 0.75, "negative"),
        "flat": (0, 0, "neutral"),
    }
    assert_sentiment_scores(spark, WordBalanceScorer(lexicon(spark)), cases)


def test_function_scorer_skips_blank_text_and_applies_label_thresholds(spark):
    length_scorer = FunctionScorer(lambda text: (1 / len(text.strip()), 1))
    cases = {
        "ab": (0.5, 1, "positive"),
        "abcdefghij": (0.1, 1, "neutral"),
        " \n": (0, 0, "neutral"),
        None: (0, 0, "neutral"),
    }
    assert_sentiment_scores(spark, length_scorer, cases)


def test_empty_article_gets_base_impact_score(spark, scorer):
    enriched_df = enrich(bronze(spark, article(1, published_at=None)), scorer)
    assert_rows(
        enriched_df.select(ENRICHMENT.names),
        [
            (
                "",
                "",
                0.0,
                0.0,
                "neutral",
                [],
                [],
                0,
                0,
                0.7,
                None,
                None,
                None,
                None,
                False,
            )
        ],
    )


def test_description_is_used_for_sentiment_but_not_mentions(spark, scorer):
    row = article(1, "QZX natural", description="bad wheat QAB", content="gas")
    enriched_df = enrich(bronze(spark, row), scorer)
    result_df = enriched_df.select(
        "mentioned_commodities", "mentioned_tickers", "impact_score"
    )
    assert_rows(result_df, [(["natural gas"], ["QZX"], 0.7 + 2 * 0.5 + 0.3 + 0.1)])


def test_custom_config_overrides_defaults(spark, scorer):
    config = EnrichmentConfig(
        commodity_keywords=["zinc"],
        ticker_stop_words=["CEO"],
        impact_weights=ImpactWeights(0, 1, 10, 100),
        market_hours=(9, 9),
        market_zone="Asia/Tokyo",
        use_clean_text=True,
    )
    enriched_df = enrich(
        bronze(spark, article(1, "<IMG good>THE CEO: bad zinc, gold")), scorer, config
    )
    columns = [
        "mentioned_commodities",
        "mentioned_tickers",
        "impact_score",
        "is_market_hours",
    ]
    assert_rows(enriched_df.select(columns), [(["zinc"], ["THE"], 110.5, True)])


def compute_time_features(spark, timestamp_strings):
    articles_df = bronze(
        spark,
        *(article(n, published_at=text) for n, text in enumerate(timestamp_strings))
    )
    return with_time_features(articles_df.select("published_at"))


def test_valid_timestamps_yield_time_features(spark):
    cases = {
        "2024-01-07": ("2024-01-07T00:00Z", 0, 1, False),
        "2024-01-08T08:59:59Z": ("2024-01-08T08:59:59Z", 8, 2, False),
        " 2024-01-13 09:00:00 ": ("2024-01-13T09:00Z", 9, 7, True),
        "2024-01-08T16:59:59.9999999": ("2024-01-08T16:59:59.999999Z", 16, 2, True),
        "2024-01-08T02:30:00+09:30": ("2024-01-07T17:00Z", 17, 1, False),
        "1969-12-31T23:59:59.5-00:00": ("1969-12-31T23:59:59.5Z", 23, 4, False),
    }
    expected = [
        (
            text,
            datetime.fromisoformat(utc_timestamp),
            date.fromisoformat(text.strip()[:10]),
            *features,
        )
        for text, (utc_timestamp, *features) in cases.items()
    ]
    assert_rows(compute_time_features(spark, cases), expected)


def test_invalid_timestamps_yield_nulls(spark):
    texts = [
        None,
        "",
        "2024",
        "12:30",
        "2023-02-29",
        "2024-1-7",
        "2024-01-07Z",
        "2024-01-07\n",
    ]
    texts += ["2024-01-07T24:00:00", "2024-01-07T10:00", "2024-01-07T10:00:00+25:00"]
    expected = [(text, None, None, None, None, False) for text in texts]
    assert_rows(compute_time_features(spark, texts), expected)


def test_enrichment_is_a_projection_with_column_pruning_and_predicate_pushdown(sample):
    enriched_df = enrich(sample["raw_articles"], sample.scorer)
    for operator in ("Exchange", "Join", "Python"):
        assert operator not in get_physical_plan(enriched_df)
    assert "ReadSchema: struct<published_at:string>" in get_physical_plan(
        enriched_df.select("publish_date")
    )
    assert "EqualTo(topic,gold)" in get_physical_plan(
        enriched_df.filter("topic = 'gold'")
    )
    assert (
        get_physical_plan(enriched_df.select("impact_score")).count(
            "regexp_extract_all"
        )
        == 2
    )
