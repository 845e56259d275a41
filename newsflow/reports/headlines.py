"""Article lists: highest impact, most recent, and deduplicated by headline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc_nulls_last

from newsflow.functions.scores import (
    ALERT_THRESHOLD,
    impact_sort_order,
    round_score,
    impact_sort_struct,
)
from newsflow.operators.ranking import first_per_group, top_n_per_group, top_n_rows
from newsflow.operators.rows import select_without_pushdown
from newsflow.plans.gold import HEADLINE_KEY, HIGH_IMPACT_COLUMNS, TOP_ARTICLES

ALERT_COLUMNS = (
    "row_id",
    "title",
    "url",
    "topic",
    "sentiment_label",
    "impact_score",
    "mentioned_commodities",
    "mentioned_tickers",
    "publish_timestamp",
    "is_market_hours",
)


def select_alerts(
    silver: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    columns: tuple[str, ...] = ALERT_COLUMNS,
) -> DataFrame:
    """Select `columns` for every article whose impact score is at least `threshold`."""
    is_alert = (round_score("impact_score") >= threshold).alias("is_alert")
    return (
        select_without_pushdown(silver, *columns, is_alert)
        .filter("is_alert")
        .drop("is_alert")
    )


def deduplicate_headlines(silver: DataFrame) -> DataFrame:
    """Keep the highest-impact article per title and day, with its copy and distinct URL counts."""
    sort_struct = impact_sort_struct("url", "topic", "sentiment_label", "impact_score")
    deduped = silver.groupBy(*HEADLINE_KEY).agg(
        F.min(sort_struct).dropFields("order").alias("survivor"),
        count("*").alias("copy_count"),
        countDistinct("url").alias("url_count"),
    )
    return deduped.select(*HEADLINE_KEY, "survivor.*", "copy_count", "url_count")


def get_top_headlines(silver: DataFrame, limit: int = TOP_ARTICLES) -> DataFrame:
    """Return the highest-impact distinct headlines, ranked.

    Deduplication runs before the limit is applied, so duplicates don't shorten the list.
    """
    candidates = silver.select("row_id", *HIGH_IMPACT_COLUMNS)
    deduped = first_per_group(candidates, HEADLINE_KEY, impact_sort_order())
    return top_n_rows(deduped, impact_sort_order(), limit, "impact_rank")


def build_daily_digest(silver: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-impact distinct cleaned titles per day and topic, ranked."""
    keys = ["publish_date", "topic"]
    output_cols = ["row_id", "clean_title", "url", "sentiment_label", "impact_score"]
    candidates = select_without_pushdown(silver, *keys, *output_cols).filter(
        col("publish_date").isNotNull() & (col("clean_title") != "")
    )
    deduped = first_per_group(candidates, [*keys, "clean_title"], impact_sort_order())
    ranked = top_n_per_group(deduped, keys, impact_sort_order(), limit, "impact_rank")
    return ranked.select(*keys, "impact_rank", *output_cols)


def latest_articles(silver: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently published articles with their sentiment, ranked.

    Rows are selected by timestamp first, so text is only read and scored for the returned rows.
    """
    recency_order = [desc_nulls_last("publish_timestamp"), "row_id"]
    latest = (
        silver.select("row_id", "publish_timestamp").orderBy(recency_order).limit(limit)
    )
    latest_ids = [row_id for (row_id,) in latest.dropna().select("row_id").collect()]
    articles = silver.filter(col("row_id").isin(latest_ids)).select(
        "row_id",
        "title",
        "url",
        "topic",
        "publish_timestamp",
        "sentiment_label",
        "sentiment_polarity",
    )
    return top_n_rows(articles, recency_order, limit, "recency_rank")
