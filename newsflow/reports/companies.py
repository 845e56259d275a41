"""Company news aggregated by ticker and by sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct, row_number, when

from newsflow.features.listings import resolve_tickers
from newsflow.functions.scores import label_counts
from newsflow.functions.times import calendar_window, week_start
from newsflow.operators.rows import explode_tickers, select_without_pushdown


def aggregate_ticker_daily(silver: DataFrame) -> DataFrame:
    """Aggregate mentions, distinct URLs, sentiment and max impact per ticker and publish date."""
    grouped = explode_tickers(silver).groupBy("ticker", "publish_date")
    return grouped.agg(
        count("*").alias("mention_count"),
        countDistinct("url").alias("url_count"),
        *label_counts(("positive", "negative")),
        avg("sentiment_polarity").alias("avg_sentiment"),
        F.max("impact_score").alias("max_impact"),
    )


def aggregate_sector_weekly(silver: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate weekly coverage and sentiment per sector, with the previous week's sentiment.

    An article counts once per sector, even if it mentions several companies in that sector.
    """
    mentions = select_without_pushdown(
        resolve_tickers(silver, listings),
        "row_id",
        "sector",
        "listing_id",
        "sentiment_polarity",
        week_start("publish_date").alias("week_start"),
    ).filter(col("listing_id").isNotNull())
    dedup_window = Window.partitionBy("row_id", "sector").orderBy("listing_id")
    deduped_polarity = when(
        row_number().over(dedup_window) == 1, col("sentiment_polarity")
    )
    grouped = mentions.withColumn("polarity", deduped_polarity).groupBy(
        "sector", "week_start"
    )
    weekly = grouped.agg(
        count("polarity").alias("article_count"),
        countDistinct("listing_id").alias("company_count"),
        avg("polarity").alias("avg_sentiment"),
    )
    previous_week_window = calendar_window("sector", "week_start").rangeBetween(-7, -7)
    return weekly.withColumn(
        "previous_sentiment", F.max("avg_sentiment").over(previous_week_window)
    )
