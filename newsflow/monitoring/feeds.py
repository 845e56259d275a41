"""Feed quality metrics: delivery lead times and the effect of corrections on initial reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, struct, when

from newsflow.functions.identity import has_url
from newsflow.functions.times import seconds_between
from newsflow.operators.rows import select_without_pushdown
from newsflow.operators.sentiment import Scorer, with_sentiment
from newsflow.sources.wire import KILL, STORY_TEXT


def compute_feed_lead_times(bronze: DataFrame, wire_messages: DataFrame) -> DataFrame:
    """Count each feed's exclusive and shared URLs, and measure its delay on the shared ones.

    Arrival time is the ingestion time for polled URLs and the send time for wire stories.
    `first_urls` counts the shared URLs that no other feed delivered earlier, and
    `avg_delay_seconds` is the mean delay behind the earliest feed over all shared URLs.
    """
    polled = bronze.select("source", "url", "ingestion_timestamp").toDF(
        "feed", "url", "at"
    )
    deliveries = polled.union(wire_messages.select("provider", "story.link", "sent_at"))
    first_arrivals = (
        deliveries.filter(has_url()).groupBy("url", "feed").agg(F.min("at").alias("at"))
    )
    # Each window partition has one row per feed, regardless of how often the URL was fetched.
    url_window = Window.partitionBy("url")
    delay_seconds = seconds_between(F.min("at").over(url_window), "at")
    delays = first_arrivals.withColumn(
        "delay", when(count("*").over(url_window) > 1, delay_seconds)
    )
    return delays.groupBy("feed").agg(
        count_if(col("delay").isNull()).alias("exclusive_urls"),
        count("delay").alias("shared_urls"),
        count_if(col("delay") == 0).alias("first_urls"),
        avg("delay").alias("avg_delay_seconds"),
    )


def compute_correction_effects(wire_messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Count wire stories by provider, initial sentiment label and final outcome.

    `outcome` is the label of the story's latest revision, or "withdrawn". `share` is the
    probability of that outcome given the provider and the initial label.
    """
    is_kill = col("message_type") == KILL
    revision_label = (
        when(is_kill, "withdrawn").otherwise(col("sentiment_label")).alias("verdict")
    )
    scored = with_sentiment(wire_messages, scorer, STORY_TEXT)
    messages = select_without_pushdown(
        scored, "item_id", "revision", "provider", "message_type", revision_label
    )
    stories = messages.groupBy("item_id").agg(
        F.min(when(~is_kill, struct("revision", "provider", "verdict"))).alias("first"),
        max_by("verdict", "revision").alias("outcome"),
    )
    outcome_counts = (
        stories.filter(col("first").isNotNull())
        .groupBy("first.provider", col("first.verdict").alias("first_label"), "outcome")
        .agg(count("*").alias("story_count"))
    )
    first_label_total = F.sum("story_count").over(
        Window.partitionBy("provider", "first_label")
    )
    return outcome_counts.withColumn("share", col("story_count") / first_label_total)
