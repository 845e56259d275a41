"""Queries that monitor feed and load health."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.inputs import InputReader
from newsflow.monitoring import feeds, loads, requests


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed, rate-limited and unparseable requests per day, source and topic."""
    return requests.summarize_fetch_outcomes(
        InputReader(spark, data_dir).spread("api_responses")
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, duplicate, undated and unscored bronze rows per day and source."""
    inputs = InputReader(spark, data_dir)
    return loads.reconcile_row_counts(inputs.articles, inputs.scorer)


def ingestion_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication-to-ingestion lag statistics per source and week."""
    return loads.compute_ingestion_lags(InputReader(spark, data_dir)["raw_articles"])


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a source had no usable response, with their recovery times."""
    return requests.detect_outages(InputReader(spark, data_dir).spread("api_responses"))


def feed_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feed delivers an article exclusively or first, and its mean delay."""
    inputs = InputReader(spark, data_dir)
    return feeds.compute_feed_lead_times(inputs["raw_articles"], inputs["wire_items"])


def wire_correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a wire story's initial sentiment label changes or the story is withdrawn."""
    inputs = InputReader(spark, data_dir)
    return feeds.compute_correction_effects(inputs.spread("wire_items"), inputs.scorer)
