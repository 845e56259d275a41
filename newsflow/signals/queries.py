"""Queries for signals and early warnings."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions.mentions import may_contain_tickers
from newsflow.inputs import InputReader
from newsflow.operators.enrich import with_mentions
from newsflow.signals import novelty, sessions, topics, words


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment per topic, with a trailing seven-day mean."""
    return topics.compute_sentiment_trend(InputReader(spark, data_dir).silver)


def daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bullish, bearish or flat signal per topic and day, with its change and streak."""
    return topics.signals(InputReader(spark, data_dir).silver)


def news_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a topic's article volume far exceeds its baseline."""
    return topics.detect_volume_spikes(
        topics.aggregate_topic_daily(InputReader(spark, data_dir).silver)
    )


def point_in_time_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment as it was known on each ingestion date."""
    return topics.build_point_in_time_history(InputReader(spark, data_dir).silver)


def decayed_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily sentiment index per topic, weighted by impact with exponential decay."""
    return topics.compute_decayed_index(InputReader(spark, data_dir).silver)


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that contribute most to each topic's weekly sentiment."""
    inputs = InputReader(spark, data_dir)
    return words.find_top_sentiment_words(inputs.articles, inputs["sentiment_lexicon"])


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten trending headline terms relative to the previous week."""
    return words.find_trending_terms(InputReader(spark, data_dir).articles)


def trading_session_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-open and in-session sentiment per trading session and topic."""
    inputs = InputReader(spark, data_dir)
    return sessions.aggregate_session_sentiment(
        inputs.silver, inputs["market_sessions"]
    )


def ticker_news_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's novelty relative to the past week's coverage of each of its tickers."""
    articles = InputReader(spark, data_dir).articles.filter(may_contain_tickers())
    return novelty.compute_news_novelty(with_mentions(articles))
