"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.inputs import InputReader
from newsflow.sketches import distributions, urls
from newsflow.sources.table import Table
from newsflow.workspace import new_work_folder


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs per topic by day, week and overall, from stored daily sketches."""
    table = Table(
        spark, new_work_folder(spark, "url-sketches"), urls.DAILY_URL_SKETCHES
    )
    table.overwrite(
        urls.build_daily_url_sketches(InputReader(spark, data_dir)["raw_articles"])
    )
    return urls.estimate_distinct_urls_by_period(table.read())


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of URLs shared by each pair of feeds."""
    inputs = InputReader(spark, data_dir)
    return urls.estimate_feed_overlaps(inputs["raw_articles"], inputs["wire_items"])


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of the impact score per topic and month."""
    return distributions.estimate_impact_quantiles(InputReader(spark, data_dir).silver)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in each topic's headlines."""
    return distributions.find_frequent_phrases(InputReader(spark, data_dir).articles)
