"""Approximate impact score quantiles and frequent phrases."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)

from newsflow.functions.text import normalize_text, extract_bigrams
from newsflow.functions.times import month_start


def estimate_impact_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate upper impact score quantiles per topic and month, for choosing alert thresholds."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        "impact_score", probabilities, math.ceil(1 / rank_error)
    )
    monthly = silver.groupBy(
        "topic", month_start("ingestion_date").alias("month_start")
    ).agg(
        count("*").alias("article_count"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    quantiles = monthly.select(
        "*", explode("estimates").alias("quantile_pct", "approx_impact")
    )
    return quantiles.select(
        "topic", "month_start", "quantile_pct", "article_count", "approx_impact"
    )


def find_frequent_phrases(articles: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the bigrams that account for at least `min_share` of a topic's headline bigrams.

    Every such bigram is returned, and none below half of `min_share`. The sketch is sized to keep
    its error under a tenth of `min_share`, and the cutoff is the midpoint of those two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    phrases = articles.select(
        "topic", explode(extract_bigrams(normalize_text("title"))).alias("phrase")
    )
    top_phrases = call_function(
        "approx_top_k", "phrase", lit(top_k), lit(max_items_tracked)
    )
    topic_stats = phrases.groupBy("topic").agg(
        count("*").alias("topic_total"), top_phrases.alias("top")
    )
    return (
        topic_stats.select("*", inline("top").alias("phrase", "approx_count"))
        .filter(col("approx_count") >= 0.75 * min_share * col("topic_total"))
        .select("topic", "phrase", "topic_total", "approx_count")
    )
