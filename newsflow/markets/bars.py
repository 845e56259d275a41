"""Aggregate raw ticks into daily OHLCV bars and returns."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, struct

from newsflow.functions.times import calendar_window, utc_date


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a finite, positive price. Spark orders NaN above infinity, so it is dropped."""
    return ticks.filter((col("price") > 0) & (col("price") < math.inf))


def get_topic_benchmarks(topics: DataFrame) -> DataFrame:
    """Return the `topic` and `symbol` of each tracked topic that has a benchmark."""
    return topics.select("topic", "symbol").dropna()


def filter_benchmark_ticks(ticks: DataFrame, topics: DataFrame) -> DataFrame:
    """Keep ticks whose symbol is the benchmark of at least one topic."""
    return ticks.join(get_topic_benchmarks(topics), "symbol", "left_semi")


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC day with trades, after deduplicating ticks.

    `daily_return` is measured from the symbol's previous close at `previous_close_time`, regardless
    of gaps. `next_return` is the return of its next bar, on `next_bar_date`. If neither `volume`
    nor `tick_count` is used, Spark optimizes away the deduplication, the only tick-level shuffle.
    """
    sort_key = struct("traded_at", "tick_id", "price")
    ticks_by_day = (
        filter_valid_ticks(ticks)
        .distinct()
        .groupBy("symbol", utc_date("traded_at").alias("bar_date"))
    )
    bars = ticks_by_day.agg(
        F.min(sort_key)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sort_key)["price"].alias("close_price"),
        F.max("traded_at").alias("close_time"),
        coalesce(F.sum("quantity"), lit(0)).alias("volume"),
        count("*").alias("tick_count"),
    )
    symbol_window = calendar_window("symbol", "bar_date")
    close = col("close_price")
    return bars.withColumns(
        {
            "daily_return": close / lag(close).over(symbol_window) - 1,
            "next_return": lead(close).over(symbol_window) / close - 1,
            "previous_close_time": lag("close_time").over(symbol_window),
            "next_bar_date": lead("bar_date").over(symbol_window),
        }
    )


def build_topic_bars(ticks: DataFrame, topics: DataFrame) -> DataFrame:
    """Build daily bars for each topic's benchmark, including the `topic` column."""
    return build_daily_bars(filter_benchmark_ticks(ticks, topics)).join(
        get_topic_benchmarks(topics), "symbol"
    )
