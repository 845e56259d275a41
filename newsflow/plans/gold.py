"""Gold layer: three small dashboard tables, rebuilt from silver."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg
from pyspark.sql.types import StructType

from newsflow.functions.scores import (
    impact_sort_order,
    label_counts,
    count_and_sentiment_aggs,
)
from newsflow.operators.ranking import first_per_group
from newsflow.operators.rows import explode_commodities
from newsflow.sources.schemas import DATE, DOUBLE, LONG, SILVER, STRING, schema
from newsflow.sources.table import Table

log = logging.getLogger(__name__)

TOP_ARTICLES = 100
# Deduplication key for headlines, regardless of where they were published.
HEADLINE_KEY = ("title", "publish_date")

DAILY_SENTIMENT = schema(
    publish_date=DATE,
    topic=STRING,
    avg_sentiment=DOUBLE,
    article_count=LONG,
    positive_count=LONG,
    negative_count=LONG,
    neutral_count=LONG,
    avg_impact_score=DOUBLE,
    max_impact_score=DOUBLE,
)
COMMODITY_ANALYSIS = schema(
    commodity=STRING,
    publish_date=DATE,
    mention_count=LONG,
    avg_sentiment=DOUBLE,
    avg_impact=DOUBLE,
)
HIGH_IMPACT_COLUMNS = (
    "title",
    "url",
    "topic",
    "sentiment_label",
    "sentiment_polarity",
    "impact_score",
    "mentioned_commodities",
    "mentioned_tickers",
    "publish_date",
    "publish_timestamp",
)
GOLD_SCHEMAS = {
    "gold_daily_sentiment": DAILY_SENTIMENT,
    "gold_commodity_analysis": COMMODITY_ANALYSIS,
    "gold_high_impact_articles": StructType(
        [SILVER[name] for name in HIGH_IMPACT_COLUMNS]
    ),
}


def daily_sentiment(silver: DataFrame) -> DataFrame:
    """Aggregate sentiment, label counts and impact by publish date (including null) and topic."""
    daily_df = silver.groupBy("publish_date", "topic").agg(
        *count_and_sentiment_aggs(),
        *label_counts(),
        avg("impact_score").alias("avg_impact_score"),
        F.max("impact_score").alias("max_impact_score"),
    )
    return daily_df.select(DAILY_SENTIMENT.names)


def commodity_analysis(silver: DataFrame) -> DataFrame:
    """Aggregate mentions, sentiment and impact by commodity and publish date."""
    grouped = explode_commodities(silver).groupBy("commodity", "publish_date")
    return grouped.agg(
        *count_and_sentiment_aggs("mention_count"),
        avg("impact_score").alias("avg_impact"),
    )


def high_impact_articles(silver: DataFrame, top_n: int = TOP_ARTICLES) -> DataFrame:
    """Return the distinct headlines among the `top_n` highest-impact rows.

    Deduplication happens after the limit, so the result usually has fewer than `top_n` rows.
    Use `reports.headlines.get_top_headlines` for a full-length list.
    """
    top_df = (
        silver.select("row_id", *HIGH_IMPACT_COLUMNS)
        .orderBy(impact_sort_order())
        .limit(top_n)
    )
    return first_per_group(top_df, HEADLINE_KEY, impact_sort_order()).drop("row_id")


def gold_table(spark: SparkSession, gold_folder: str, name: str) -> Table:
    """Return the named `GOLD_SCHEMAS` table, stored in a subfolder of `gold_folder`."""
    return Table(spark, f"{gold_folder}/{name}", GOLD_SCHEMAS[name])


def refresh_gold(
    silver: Table, gold: Mapping[str, Table], top_n: int = TOP_ARTICLES
) -> dict[str, int]:
    """Overwrite the gold tables, keyed by their `GOLD_SCHEMAS` names, and return their row counts.

    Silver's files are listed once, so all tables use the same snapshot even during a concurrent
    append. Each table keeps its existing rows until the new ones are fully written.
    """
    silver_df = silver.read()
    gold_dfs = {
        "gold_daily_sentiment": daily_sentiment(silver_df),
        "gold_commodity_analysis": commodity_analysis(silver_df),
        "gold_high_impact_articles": high_impact_articles(silver_df, top_n),
    }
    row_counts = {name: table.overwrite(gold_dfs[name]) for name, table in gold.items()}
    log.info("gold rows: %s", row_counts)
    return row_counts
