"""Incrementally merge each load into daily sentiment without rescanning historical articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from newsflow.functions.scores import LABELS, pooled_mean
from newsflow.functions.times import month_start
from newsflow.plans.gold import DAILY_SENTIMENT, daily_sentiment
from newsflow.sources.schemas import DATE, STRING, schema
from newsflow.sources.table import Table

MERGED_DAILY_SENTIMENT = schema(
    DAILY_SENTIMENT, first_load=STRING, last_load=STRING, month=DATE
)


def merged_daily_table(spark: SparkSession, path: str) -> Table:
    """Return the daily sentiment table, partitioned by month.

    Each row records the loads that inserted and last updated it.
    """
    return Table(spark, path, MERGED_DAILY_SENTIMENT, ["month"])


def merge_daily_sentiment(table: Table, new_silver_df: DataFrame, load_id: str) -> None:
    """Merge one load of silver rows into the table. An already merged `load_id` is ignored."""
    updates_df = daily_sentiment(new_silver_df).withColumn(
        "month", month_start("publish_date")
    )

    def merge_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            incoming_df.withColumn("this_load", lit(load_id)), True
        )
        return combined_df.groupBy("month", "publish_date", "topic").agg(
            *daily_sentiment_rollup_aggregates(),
            coalesce(F.max("first_load"), F.max("this_load")).alias("first_load"),
            coalesce(F.max("this_load"), F.max("last_load")).alias("last_load"),
        )

    table.merge(updates_df, merge_aggregates, load_id)


def daily_sentiment_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up multiple daily sentiment rows into one."""
    count_columns = ["article_count", *(f"{label}_count" for label in LABELS)]
    return [
        *(F.sum(name).alias(name) for name in count_columns),
        pooled_mean("avg_sentiment", "article_count"),
        pooled_mean("avg_impact_score", "article_count"),
        F.max("max_impact_score").alias("max_impact_score"),
    ]


def merge_action(load_id: str) -> Column:
    """Label each row as inserted, updated or unchanged by `load_id`, which must be the latest load."""
    return (
        when(col("first_load") == load_id, "inserted")
        .when(col("last_load") == load_id, "updated")
        .otherwise("unchanged")
    )
