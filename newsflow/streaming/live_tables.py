"""Small dashboard tables that are updated after every micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, when, window
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.scores import (
    label_counts,
    pooled_mean,
    count_and_sentiment_aggs,
)
from newsflow.functions.times import DAY, month_start, shift_timestamp, utc_date
from newsflow.operators.ranking import first_per_group, top_n_per_group
from newsflow.operators.rows import select_without_pushdown
from newsflow.sources.schemas import (
    DATE,
    DOUBLE,
    FLOAT,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    schema,
)
from newsflow.sources.table import Table
from newsflow.streaming.runtime import StreamConfig
from newsflow.workspace import materialize

HOURLY_SENTIMENT = schema(
    topic=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    article_count=LONG,
    positive_count=LONG,
    negative_count=LONG,
    neutral_count=LONG,
    avg_sentiment=DOUBLE,
)
FINALIZED_DAYS = schema(
    topic=STRING,
    window_date=DATE,
    on_time_count=LONG,
    late_count=LONG,
    avg_sentiment=DOUBLE,
)
LATE_ARTICLES = schema(
    row_id=LONG,
    topic=STRING,
    window_date=DATE,
    title=STRING,
    url=STRING,
    publish_timestamp=TIMESTAMP,
    ingestion_timestamp=TIMESTAMP,
    sentiment_polarity=FLOAT,
)
HEADLINE_FEED = schema(
    topic=STRING,
    feed_rank=INT,
    row_id=LONG,
    clean_title=STRING,
    url=STRING,
    publish_timestamp=TIMESTAMP,
    sentiment_label=STRING,
)


def hourly_sentiment_table(spark: SparkSession, path: str) -> Table:
    """Return the table of counts and sentiment per topic and UTC publish hour, partitioned by month."""
    return Table(spark, path, schema(HOURLY_SENTIMENT, month=DATE), ["month"])


def start_hourly_sentiment(
    silver: DataFrame, table: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert hourly aggregates. Late articles are never dropped; state is one row per topic and hour."""
    timestamped = silver.filter(col("publish_timestamp").isNotNull())
    hourly = (
        timestamped.groupBy("topic", window("publish_timestamp", "1 hour"))
        .agg(*count_and_sentiment_aggs(), *label_counts())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(
            *HOURLY_SENTIMENT.names,
            month_start(utc_date("window_start")).alias("month")
        )
    )
    return schedule.for_each_batch(
        hourly,
        lambda updates, _: table.upsert(updates, ["topic", "window_start"]),
        "update",
    )


def finalized_days_table(spark: SparkSession, path: str) -> Table:
    """Return the table of on-time and late counts per topic and UTC day, partitioned by month.

    The average sentiment covers on-time articles only.
    """
    return Table(spark, path, schema(FINALIZED_DAYS, month=DATE), ["month"])


def start_daily_finalization(
    silver: DataFrame,
    days: Table,
    late: Table,
    schedule: StreamConfig,
    grace: timedelta = DAY,
) -> StreamingQuery:
    """Finalize each day's sentiment after the `grace` period and route late articles to `late`.

    Lateness is based on each row's own ingestion time. A watermark would silently drop late rows,
    depend on batch boundaries, and be advanced by a single future-dated article.
    """
    dated = silver.withColumn("window_date", utc_date("publish_timestamp"))
    exceeds_grace = utc_date(shift_timestamp("ingestion_timestamp", -grace)) > col(
        "window_date"
    )
    flagged = select_without_pushdown(
        dated, *LATE_ARTICLES.names, exceeds_grace.alias("is_late")
    )
    is_late = col("is_late")
    keys = ["month", "topic", "window_date"]

    def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        counts = (F.sum(name).alias(name) for name in ("on_time_count", "late_count"))
        grouped = existing.unionByName(updates).groupBy(keys)
        return grouped.agg(*counts, pooled_mean("avg_sentiment", "on_time_count"))

    def process_batch(batch: DataFrame, load_id: str) -> None:
        batch = materialize(batch)
        late.append_once(batch.filter(is_late).drop("is_late"), ["row_id"], load_id)
        grouped = batch.withColumn("month", month_start("window_date")).groupBy(keys)
        updates = grouped.agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
            avg(when(~is_late, col("sentiment_polarity"))).alias("avg_sentiment"),
        )
        days.merge(updates, merge_aggregates, load_id)

    return schedule.for_each_batch(flagged.dropna(subset="window_date"), process_batch)


def headline_feed_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each topic's latest headlines, ranked by recency."""
    return Table(spark, path, HEADLINE_FEED, ["topic"])


def start_headline_feed(
    silver: DataFrame, table: Table, schedule: StreamConfig, length: int = 20
) -> StreamingQuery:
    """Maintain the `length` most recently published distinct headlines for each topic.

    The stored feed is the only state needed: an evicted headline can only return through a newer
    row, and re-ranking a replayed batch is idempotent.
    """
    recency_order = [desc("publish_timestamp"), "row_id"]
    feed_columns = [name for name in HEADLINE_FEED.names if name != "feed_rank"]

    def rank_headlines(df: DataFrame) -> DataFrame:
        deduplicated = first_per_group(df, ["topic", "clean_title"], recency_order)
        return top_n_per_group(
            deduplicated, ["topic"], recency_order, length, "feed_rank"
        )

    def merge_batch(batch: DataFrame, _: str) -> None:
        table.merge(
            rank_headlines(batch),
            lambda existing, updates: rank_headlines(existing.unionByName(updates)),
        )

    candidates = select_without_pushdown(silver, *feed_columns).filter(
        col("publish_timestamp").isNotNull() & (col("clean_title") != "")
    )
    return schedule.for_each_batch(candidates, merge_batch)
