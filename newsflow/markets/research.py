"""Lead-lag correlation and quintile analysis to test whether sentiment predicts returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from newsflow.functions.scores import round_score
from newsflow.functions.times import calendar_window
from newsflow.operators.rows import explode_tickers


def compute_lead_lag_correlations(
    silver: DataFrame, topic_bars: DataFrame, max_lag_days: int = 5, min_pairs: int = 3
) -> DataFrame:
    """Correlate each topic's daily sentiment with its benchmark's return `lag_days` later.

    A positive lag means that news leads returns. The correlation is null for a constant series.
    """
    daily_sentiment = silver.groupBy("topic", "ingestion_date").agg(
        avg("sentiment_polarity").alias("tone")
    )
    all_lags = sequence(lit(-max_lag_days), lit(max_lag_days))
    pairs = (
        daily_sentiment.withColumn("lag_days", explode(all_lags))
        .withColumn("bar_date", date_add("ingestion_date", "lag_days"))
        .join(topic_bars.dropna(subset="daily_return"), ["topic", "bar_date"])
    )

    def stddev_or_null(col_name: str) -> Column:
        return when(F.min(col_name) < F.max(col_name), stddev_pop(col_name))

    stddev_product = stddev_or_null("tone") * stddev_or_null("daily_return")
    correlations = pairs.groupBy("topic", "lag_days").agg(
        count("*").alias("pair_count"),
        try_divide(covar_pop("tone", "daily_return"), stddev_product).alias(
            "correlation"
        ),
    )
    return correlations.filter(col("pair_count") >= min_pairs)


def compute_quintile_returns(
    silver: DataFrame, bars: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Bucket symbols into daily quintiles by trailing sentiment and average their next returns.

    A symbol's score is the mean polarity of its mentions in the lookback window, excluding the
    current day. Quintile 1 is the most negative. Days with fewer than five scored symbols are
    dropped.
    """
    mentions = explode_tickers(silver, "symbol")
    daily_mentions = mentions.groupBy(
        "symbol", col("ingestion_date").alias("bar_date")
    ).agg(count("*").alias("articles"), F.sum("sentiment_polarity").alias("polarity"))
    lookback_window = calendar_window("symbol", "bar_date").rangeBetween(
        -lookback_days, -1
    )
    scored = (
        bars.select("symbol", "bar_date", "next_return")
        .unionByName(daily_mentions, allowMissingColumns=True)
        .withColumn(
            "score",
            F.sum("polarity").over(lookback_window)
            / F.sum("articles").over(lookback_window),
        )
        .dropna(subset=["next_return", "score"])
    )
    # Each window partition has one row per traded symbol, regardless of trade and article volume.
    day_window = Window.partitionBy("bar_date")
    rank_index = (
        row_number().over(day_window.orderBy(round_score("score"), "symbol")) - 1
    )
    ranked = scored.withColumns(
        {"place": rank_index, "symbols": count("*").over(day_window)}
    )
    quintile = (floor(5 * col("place") / col("symbols")) + 1).cast("int")
    grouped = ranked.filter(col("symbols") >= 5).groupBy(
        "bar_date", quintile.alias("quintile")
    )
    return grouped.agg(
        count("*").alias("symbol_count"),
        avg("score").alias("avg_score"),
        avg("next_return").alias("avg_next_return"),
    )
