"""Request outcome metrics and outage detection for the polled news APIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from newsflow.functions.times import HOUR, epoch_period_index, utc_date
from newsflow.sources.landing import OUTCOMES, parse_responses
from newsflow.sources.polling import PAGE_SIZE

HTTP_TOO_MANY_REQUESTS = 429


def summarize_fetch_outcomes(
    responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count requests by outcome per UTC day, source and topic.

    `rate_limited` is the subset of `failed` that hit the rate limit. A full page suggests that
    more articles were available, so the topic should be polled more often.
    """
    grouped = parse_responses(responses).groupBy(
        utc_date("fetched_at").alias("fetch_date"), "source", "topic"
    )
    return grouped.agg(
        count("*").alias("requests"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
        _count_rate_limited(),
        F.sum("article_count").alias("articles_fetched"),
        count_if(col("article_count") >= page_size).alias("full_pages"),
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Detect outages per source, so that missing data isn't mistaken for a lack of news.

    An outage is a run of polled UTC hours with no usable response. It spans its first to its last
    request; `recovered_at` is the time of the next usable response, or null if there is none yet.
    """
    usable_at = when(col("outcome") == "usable", col("fetched_at"))
    hour = epoch_period_index("fetched_at", HOUR).alias("hour")
    hourly_stats = (
        parse_responses(responses)
        .groupBy("source", hour)
        .agg(
            F.min("fetched_at").alias("first_request"),
            F.max("fetched_at").alias("last_request"),
            F.min(usable_at).alias("first_usable"),
            count("*").alias("requests"),
            _count_rate_limited(),
        )
    )
    # Each window partition has one row per polled hour. An outage's hours share a `recovered_at`.
    backfill_window = Window.partitionBy("source").orderBy(desc("hour"))
    outages = (
        hourly_stats.withColumn(
            "recovered_at", F.min("first_usable").over(backfill_window)
        )
        .filter(col("first_usable").isNull())
        .groupBy("source", "recovered_at")
        .agg(
            F.min("first_request").alias("started_at"),
            F.max("last_request").alias("last_failed_at"),
            F.sum("requests").alias("lost_requests"),
            F.sum("rate_limited").alias("rate_limited"),
        )
    )
    return outages.select(
        "source",
        "started_at",
        "last_failed_at",
        "recovered_at",
        "lost_requests",
        "rate_limited",
    )


def _count_rate_limited() -> Column:
    return count_if(col("http_status") == HTTP_TOO_MANY_REQUESTS).alias("rate_limited")
