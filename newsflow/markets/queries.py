"""Queries that combine news with prices and positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from newsflow.functions.times import utc_date
from newsflow.inputs import InputReader
from newsflow.markets import backtest, bars, portfolios, reactions, research
from newsflow.operators.enrich import with_time_features
from newsflow.signals.topics import detect_volume_spikes


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars and returns for every symbol."""
    daily_bars = bars.build_daily_bars(InputReader(spark, data_dir)["price_ticks"])
    return daily_bars.drop("previous_close_time", "next_bar_date")


def article_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's benchmark price at ingestion and its 1-hour and 24-hour returns."""
    inputs = InputReader(spark, data_dir)
    priced_articles = reactions.with_price_reaction(
        inputs.silver, inputs["tracked_topics"], inputs["price_ticks"]
    )
    price_cols = ["base_price", "return_1h", "return_24h"]
    return priced_articles.select(
        "row_id", "symbol", "sentiment_polarity", "impact_score", *price_cols
    )


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean abnormal returns in the days around high-impact news, by sentiment label."""
    inputs = InputReader(spark, data_dir)
    return reactions.run_event_study(
        inputs.ticker_news, bars.build_daily_bars(inputs["price_ticks"])
    )


def price_move_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each daily price move of 5% or more to the news ingested during it."""
    inputs = InputReader(spark, data_dir)
    daily_bars = bars.build_daily_bars(inputs["price_ticks"])
    return reactions.attribute_price_moves(
        inputs.silver, inputs["tracked_topics"], daily_bars
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve of trading each topic's benchmark on trailing 24-hour sentiment."""
    inputs = InputReader(spark, data_dir)
    topic_bars = bars.build_topic_bars(inputs["price_ticks"], inputs["tracked_topics"])
    result_cols = ["exposure", "strategy_return", "equity", "peak_equity"]
    curves = backtest.run_backtests(inputs.silver, topic_bars)
    return curves.select("topic", "bar_date", "symbol", "sentiment", *result_cols)


def signal_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment strategy's return and risk over a grid of lookbacks and thresholds."""
    inputs = InputReader(spark, data_dir)
    topic_bars = bars.build_topic_bars(inputs["price_ticks"], inputs["tracked_topics"])
    curves = backtest.run_backtests(
        inputs.silver, topic_bars, (6, 24, 72, 168), (50, 100, 200)
    )
    return backtest.summarize_backtests(curves)


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between each topic's sentiment and its benchmark's returns."""
    inputs = InputReader(spark, data_dir)
    topic_bars = bars.build_topic_bars(inputs["price_ticks"], inputs["tracked_topics"])
    return research.compute_lead_lag_correlations(inputs.silver, topic_bars)


def sentiment_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns for daily quintiles of tickers ranked by recent sentiment."""
    inputs = InputReader(spark, data_dir)
    return research.compute_quintile_returns(
        inputs.ticker_news, bars.build_daily_bars(inputs["price_ticks"])
    )


def portfolio_news_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure of each portfolio's open positions to the last 30 days of news."""
    inputs = InputReader(spark, data_dir)
    return portfolios.compute_news_exposure(inputs.silver, inputs["holdings"])


def portfolio_news_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's P&L under a replay of each topic's historical news shocks."""
    inputs = InputReader(spark, data_dir)
    now = portfolios.get_latest_ingestion_time(inputs["raw_articles"])
    past_articles = with_time_features(inputs["raw_articles"]).filter(
        col("publish_date") < utc_date(now)
    )
    daily_volumes = past_articles.groupBy("topic", "publish_date").agg(
        count("*").alias("article_count")
    )
    positions = portfolios.open_positions(inputs["holdings"], now)
    daily_bars = bars.build_daily_bars(inputs["price_ticks"])
    return portfolios.run_stress_test(
        positions, detect_volume_spikes(daily_volumes), daily_bars
    )


def position_adverse_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the adverse news for each position during its holding period."""
    inputs = InputReader(spark, data_dir)
    return portfolios.summarize_adverse_news(inputs.ticker_news, inputs["holdings"])
