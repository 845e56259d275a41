"""News profiles by publication time and by outlet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct, lit, nullif

from newsflow.functions.identity import outlet
from newsflow.functions.scores import count_and_sentiment_aggs
from newsflow.operators.joins import prepare_lookup_table, join_null_safe
from newsflow.workspace import materialize


def build_hour_of_week_profile(silver: DataFrame) -> DataFrame:
    """Aggregate volume, topic share, sentiment and impact per topic, UTC weekday and hour."""
    keys = ["topic", "publish_day_of_week", "publish_hour", "is_market_hours"]
    timestamped = silver.filter(col("publish_timestamp").isNotNull())
    hourly = timestamped.groupBy(keys).agg(
        *count_and_sentiment_aggs(), avg("impact_score").alias("avg_impact")
    )
    share = col("article_count") / F.sum("article_count").over(
        Window.partitionBy("topic")
    )
    return hourly.select(
        *keys,
        "article_count",
        share.alias("topic_share"),
        "avg_sentiment",
        "avg_impact"
    )


def build_outlet_profiles(silver: DataFrame) -> DataFrame:
    """Aggregate volume, distinct URLs and authors, and sentiment per publishing site.

    Rows without a web URL form one group. `expected_sentiment` is the mean sentiment of all
    coverage of the topics and days that the outlet covered. Its difference from `avg_sentiment`
    measures the outlet's bias.
    """
    with_outlet = silver.withColumn("outlet", outlet())
    topic_day_keys = ["topic", "publish_date"]
    article_count = F.sum("articles")
    outlet_daily = materialize(
        with_outlet.groupBy("outlet", *topic_day_keys).agg(
            count("*").alias("articles"),
            F.sum("sentiment_polarity").alias("polarity"),
            F.sum("sentiment_subjectivity").alias("subjectivity"),
        )
    )
    consensus = outlet_daily.groupBy(topic_day_keys).agg(
        (F.sum("polarity") / article_count).alias("consensus")
    )
    with_consensus = join_null_safe(
        outlet_daily, prepare_lookup_table(consensus), topic_day_keys, "inner"
    )
    sentiment_stats = with_consensus.groupBy("outlet").agg(
        article_count.alias("article_count"),
        (F.sum("polarity") / article_count).alias("avg_sentiment"),
        (F.sum("subjectivity") / article_count).alias("avg_subjectivity"),
        (F.sum(col("consensus") * col("articles")) / article_count).alias(
            "expected_sentiment"
        ),
    )
    distinct_counts = with_outlet.groupBy("outlet").agg(
        countDistinct("url").alias("url_count"),
        countDistinct(nullif("author", lit(""))).alias("author_count"),
    )
    outlet_col, count_col, *mean_cols = sentiment_stats.columns
    profiles = join_null_safe(sentiment_stats, distinct_counts, [outlet_col], "inner")
    return profiles.select(
        outlet_col, count_col, "url_count", "author_count", *mean_cols
    )
