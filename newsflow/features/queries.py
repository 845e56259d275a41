"""Queries that return one row per article, or per article and mention."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.features.keywords import find_keyword_mentions
from newsflow.features.listings import resolve_tickers
from newsflow.features.rescoring import rescore_on_clean_text
from newsflow.features.sentences import score_sentence_sentiment
from newsflow.inputs import InputReader
from newsflow.operators import enrich
from newsflow.operators.sentiment import (
    NegationScorer,
    Scorer,
    WordBalanceScorer,
    with_sentiment,
)

SENTIMENT_COLUMNS = ("sentiment_polarity", "sentiment_subjectivity", "sentiment_label")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and normalize whitespace in titles and content."""
    cleaned = enrich.with_clean_text(InputReader(spark, data_dir).articles)
    return cleaned.select("row_id", "clean_title", "clean_content")


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's lexicon-based polarity, subjectivity and label."""
    inputs = InputReader(spark, data_dir)
    scored = with_sentiment(inputs.articles, inputs.scorer)
    return scored.select("row_id", "matched_tokens", *SENTIMENT_COLUMNS)


def commodity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the default commodity keywords from each article."""
    mentions = enrich.with_commodities(InputReader(spark, data_dir).articles)
    return mentions.select("row_id", "mentioned_commodities", "commodity_count")


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ticker-like symbols from each article."""
    mentions = enrich.with_mentions(InputReader(spark, data_dir).articles)
    return mentions.select("row_id", "mentioned_tickers", "ticker_count")


def impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's impact score and its input features."""
    feature_columns = ["sentiment_polarity", "commodity_count", "ticker_count"]
    return InputReader(spark, data_dir).silver.select(
        "row_id", *feature_columns, "impact_score"
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each article's publication timestamp, date, hour, weekday and market-hours flag."""
    publish_times = InputReader(spark, data_dir)["raw_articles"].select(
        "row_id", "published_at"
    )
    return enrich.with_time_features(publish_times).drop("published_at")


def sentiment_custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Score sentiment with a custom scorer (default: balance of positive and negative words)."""
    inputs = InputReader(spark, data_dir)
    scorer = scorer or WordBalanceScorer(inputs["sentiment_lexicon"])
    return with_sentiment(inputs.articles, scorer).select("row_id", *SENTIMENT_COLUMNS)


def sentiment_with_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment with negations inverting and intensifiers amplifying the next word."""
    inputs = InputReader(spark, data_dir)
    scored = with_sentiment(
        inputs.articles, NegationScorer(inputs["sentiment_lexicon"])
    )
    modifier_columns = ["negated_tokens", "intensified_tokens"]
    return scored.select("row_id", "polarity", "sentiment_label", *modifier_columns)


def clean_input_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned text and flag articles whose results were distorted by markup."""
    inputs = InputReader(spark, data_dir)
    return rescore_on_clean_text(inputs.articles, inputs.scorer)


def keyword_table_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commodity mentions using the keyword table, matching whole words and phrases."""
    inputs = InputReader(spark, data_dir)
    return find_keyword_mentions(inputs.articles, inputs["commodity_keywords"])


def listed_ticker_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker mention to a company, or report why it is unresolved."""
    inputs = InputReader(spark, data_dir)
    mentions = enrich.with_time_features(enrich.with_mentions(inputs.articles))
    resolved = resolve_tickers(mentions, inputs["listings"])
    return resolved.select(
        "row_id", "ticker", "resolution", "listing_id", "company", "sector"
    )


def commodity_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute polarity per article and commodity from the sentences that mention the commodity."""
    inputs = InputReader(spark, data_dir)
    return score_sentence_sentiment(inputs.articles, inputs.scorer)
