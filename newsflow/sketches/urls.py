"""Approximate distinct URL counts per period and overlap between feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)
from pyspark.sql.types import BinaryType

from newsflow.functions.identity import has_url
from newsflow.functions.times import week_start
from newsflow.sources.schemas import DATE, LONG, STRING, schema
from newsflow.workspace import materialize

DAILY_URL_SKETCHES = schema(topic=STRING, day=DATE, row_count=LONG, sketch=BinaryType())


def build_daily_url_sketches(bronze: DataFrame, log2_size: int = 14) -> DataFrame:
    """Build a HyperLogLog URL sketch per topic and ingestion day (default: 16 kB, 0.8% error)."""
    grouped = bronze.filter(has_url()).groupBy(
        "topic", col("ingestion_date").alias("day")
    )
    sketch = hll_sketch_agg("url", log2_size)
    return grouped.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_distinct_urls_by_period(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct URLs per topic and `grain` (day, week and all).

    Longer periods merge the daily sketches, so a URL fetched on several days is counted once.
    """

    def aggregate_at_grain(
        grain: str, period: Column, period_start: Column
    ) -> DataFrame:
        merged = sketches.groupBy(
            "topic", lit(grain).alias("grain"), period.alias("period")
        ).agg(
            period_start.alias("period_start"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_urls"),
        )
        return merged.drop("period")

    first_day = F.min("day")
    return (
        aggregate_at_grain("day", col("day"), first_day)
        .union(aggregate_at_grain("week", week_start("day"), week_start(first_day)))
        .union(aggregate_at_grain("all", lit(None), first_day))
    )


def estimate_feed_overlaps(
    bronze: DataFrame, wire_messages: DataFrame, log2_size: int = 18
) -> DataFrame:
    """Estimate the size of the URL union and intersection for each pair of feeds.

    Each feed is aggregated into one theta sketch (default: 2 MB, about 0.2% error relative to
    the union), and only the sketches are compared.
    """
    polled_urls = bronze.select(col("source").alias("feed"), "url")
    urls = polled_urls.union(wire_messages.select("provider", "story.link")).filter(
        has_url()
    )
    feed_sketches = materialize(
        urls.groupBy("feed").agg(theta_sketch_agg("url", log2_size))
    )

    feed_names = feed_sketches.agg(collect_set("feed")).scalar()
    pairs = (
        feed_sketches.toDF("feed_a", "urls_a")
        .withColumn("names", feed_names)
        .withColumn("feed_b", explode("names"))
        .filter(col("feed_a") < col("feed_b"))
        .join(feed_sketches.toDF("feed_b", "urls_b"), "feed_b")
    )
    union_size = theta_sketch_estimate(theta_union("urls_a", "urls_b", log2_size))
    intersection_size = theta_sketch_estimate(theta_intersection("urls_a", "urls_b"))
    shared_count = least(intersection_size, union_size).alias("approx_shared")
    return pairs.select(
        "feed_a", "feed_b", union_size.alias("approx_union"), shared_count
    )
