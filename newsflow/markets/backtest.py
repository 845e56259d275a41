"""Backtests of trading each topic's benchmark on news sentiment, excluding transaction costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    product,
    stddev_samp,
    try_divide,
    when,
)

from newsflow.functions.scores import round_score, classify_by_threshold
from newsflow.functions.times import HOUR, shift_timestamp
from newsflow.operators.joins import join_periods
from newsflow.workspace import materialize

STRATEGY_KEYS = ("topic", "lookback_hours", "threshold_milli")


def sentiment_at_closes(
    silver: DataFrame, topic_bars: DataFrame, lookback_hours: Sequence[int] = (24,)
) -> DataFrame:
    """Return one row per bar and lookback, with the `sentiment` as of the bar's close.

    Sentiment is the mean polarity of the topic's news ingested in the lookback window, up to and
    including the close, or null if there is none. Bars without a next bar are excluded.
    """
    keys = ["topic", "bar_date", "lookback_hours"]
    return_cols = ["daily_return", "next_return", "next_bar_date"]
    closes = materialize(
        topic_bars.dropna(subset="next_return")
        .withColumn("lookback_hours", explode(lit(list(lookback_hours))))
        .select(*keys, "symbol", *return_cols, col("close_time").alias("period_end"))
        .withColumn(
            "period_start", shift_timestamp("period_end", -HOUR, col("lookback_hours"))
        )
    )
    batch_totals = silver.groupBy("topic", "ingestion_timestamp").agg(
        count("*").alias("articles"), F.sum("sentiment_polarity").alias("polarity")
    )
    in_window = join_periods(
        batch_totals, "ingestion_timestamp", closes, ["topic"], closed="end"
    )
    sentiment = in_window.groupBy(keys).agg(
        (F.sum("polarity") / F.sum("articles")).alias("sentiment")
    )
    return closes.join(sentiment, keys, "left").drop("period_start", "period_end")


def run_backtests(
    silver: DataFrame,
    topic_bars: DataFrame,
    lookback_hours: Sequence[int] = (24,),
    thresholds_milli: Sequence[int] = (100,),
) -> DataFrame:
    """Compute an equity curve per topic, lookback and threshold in a single pass over the news.

    At each close the strategy goes long if sentiment is above the threshold, short if it is below
    the negated threshold, and otherwise stays flat until the next close. Equity starts at 1.
    """
    cumulative_window = Window.partitionBy(*STRATEGY_KEYS).orderBy("bar_date")
    exposure = classify_by_threshold(
        round_score("sentiment"), (1, -1, 0), col("threshold_milli") / 1000
    )
    return (
        sentiment_at_closes(silver, topic_bars, lookback_hours)
        .withColumn("threshold_milli", explode(lit(list(thresholds_milli))))
        .withColumn("exposure", exposure)
        # Adding 0.0 normalizes the -0.0 produced by zero exposure times a negative return.
        .withColumn("strategy_return", col("exposure") * col("next_return") + 0.0)
        .withColumn(
            "equity", product(1 + col("strategy_return")).over(cumulative_window)
        )
        .withColumn(
            "peak_equity", greatest(lit(1.0), F.max("equity").over(cumulative_window))
        )
    )


def summarize_backtests(curves: DataFrame) -> DataFrame:
    """Compute return and risk metrics for each equity curve.

    `sharpe` is per bar (not annualized), and null if returns are constant.
    """
    strategy_return = col("strategy_return")
    active_bars = count_if(col("exposure") != 0)
    volatility = when(
        F.min(strategy_return) < F.max(strategy_return), stddev_samp(strategy_return)
    )
    return curves.groupBy(*STRATEGY_KEYS).agg(
        count("*").alias("bar_count"),
        active_bars.alias("active_bars"),
        try_divide(count_if(strategy_return > 0), active_bars).alias("hit_rate"),
        (max_by("equity", "bar_date") - 1).alias("total_return"),
        F.max(1 - col("equity") / col("peak_equity")).alias("max_drawdown"),
        try_divide(avg(strategy_return), volatility).alias("sharpe"),
    )
