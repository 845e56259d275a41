"""Metrics for the dashboard's tiles and filters."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    grouping_id,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from newsflow.functions.scores import (
    label_counts,
    pooled_mean,
    count_and_sentiment_aggs,
)
from newsflow.functions.times import week_start
from newsflow.operators.quantiles import exact_quantiles
from newsflow.operators.rows import explode_commodities
from newsflow.workspace import materialize


def articles_today(silver: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row with today's and yesterday's article counts.

    `as_of` sets today's date and defaults to the latest ingestion date.
    """
    today = lit(as_of or silver.agg(F.max("ingestion_date")).first()[0]).cast("date")
    age_days = col("age")
    return silver.withColumn("age", datediff(today, "publish_date")).agg(
        today.alias("as_of"),
        count_if(age_days == 0).alias("articles_today"),
        countDistinct(when(age_days == 0, col("url"))).alias("urls_today"),
        count_if(age_days == 1).alias("articles_yesterday"),
    )


def sentiment_by_source(silver: DataFrame) -> DataFrame:
    """Compute mean sentiment per source, plus a grand total row flagged with `is_total`."""
    per_source = silver.groupBy("source").agg(
        lit(False).alias("is_total"), *count_and_sentiment_aggs()
    )
    # Unlike a rollup, this produces the total row even when the input is empty.
    total = per_source.agg(
        lit(True).alias("is_total"),
        zeroifnull(F.sum("article_count")).alias("article_count"),
        pooled_mean("avg_sentiment", "article_count"),
    )
    return per_source.unionByName(total, allowMissingColumns=True)


def compute_commodity_shares(silver: DataFrame) -> DataFrame:
    """Compute each commodity's mention count, share of all mentions, and sentiment."""
    grouped = explode_commodities(silver).groupBy("commodity")
    stats = grouped.agg(*count_and_sentiment_aggs("mention_count"), *label_counts())
    # The unpartitioned window is safe because it holds only one row per keyword.
    share = col("mention_count") / F.sum("mention_count").over(Window.partitionBy())
    commodity_col, count_col, *sentiment_cols = stats.columns
    return stats.select(
        commodity_col, count_col, share.alias("mention_share"), *sentiment_cols
    )


def compute_summary_statistics(silver: DataFrame) -> DataFrame:
    """Compute exact summary statistics per topic and `metric` (polarity or impact)."""
    scores = silver.select(
        "topic",
        col("sentiment_polarity").cast("double").alias("polarity"),
        col("impact_score").alias("impact"),
    )
    unpivoted = materialize(scores).unpivot(
        "topic", ["polarity", "impact"], "metric", "value"
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    summary_aggs = [
        count("*").alias("article_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    keys = ["topic", "metric"]
    return exact_quantiles(unpivoted, keys, "value", quartiles, summary_aggs).select(
        *keys,
        "article_count",
        "mean_value",
        "std_dev",
        "min_value",
        *quartiles,
        "max_value"
    )


def build_dashboard_cube(silver: DataFrame) -> DataFrame:
    """Aggregate volume, distinct URLs, sentiment and impact for every combination of filters.

    `rolled_up` is a bitmask of the dimensions that a row aggregates over: 8 for source, 4 for
    topic, 2 for week and 1 for market hours.

    An exact distinct count in a cube would shuffle every URL sixteen times. Most URLs occur in
    only one finest-grain cell and can't be double counted, so their counts are simply summed.
    Only URLs that span multiple cells go through the distinct count.
    """
    dimensions = ["source", "topic", "week_start", "is_market_hours"]
    with_week = silver.withColumn("week_start", week_start("publish_date"))
    url_cells = with_week.groupBy(*dimensions, "url").agg(
        count("*").alias("articles"),
        F.sum("sentiment_polarity").alias("polarity"),
        F.sum("impact_score").alias("impact"),
    )
    spans_cells = count("*").over(Window.partitionBy("url")) > 1
    sum_aggs = [F.sum(name).alias(name) for name in ("articles", "polarity", "impact")]
    cells = (
        url_cells.withColumn("shared_url", when(spans_cells, col("url")))
        .groupBy(*dimensions, "shared_url")
        .agg(*sum_aggs, (count("url") - count("shared_url")).alias("own_urls"))
    )
    article_count = F.sum("articles")
    cube = cells.cube(*dimensions).agg(
        article_count.alias("article_count"),
        (F.sum("own_urls") + countDistinct("shared_url")).alias("url_count"),
        (F.sum("polarity") / article_count).alias("avg_sentiment"),
        (F.sum("impact") / article_count).alias("avg_impact"),
        grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)
