"""Row count reconciliation and ingestion lag metrics for fetched articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from newsflow.functions.identity import (
    ARRIVAL_ORDER,
    TEXT_FIELDS,
    hash_columns,
    has_url,
)
from newsflow.functions.text import joined
from newsflow.functions.times import (
    DAY,
    parse_timestamp,
    seconds_between,
    week_start,
    parse_local_date,
)
from newsflow.operators.quantiles import exact_quantiles
from newsflow.operators.ranking import first_per_group
from newsflow.operators.sentiment import LexiconScorer
from newsflow.workspace import materialize


def reconcile_row_counts(bronze: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Reconcile bronze and silver row counts per extraction date and source.

    Each bronze row is either an article's first fetch, which a deduplicating load writes to
    silver, or a duplicate. First fetches with no parseable publication date or no lexicon match
    are also counted in `undated_rows` and `unscored_rows` respectively.
    """
    keys = ["extraction_date", "source"]
    flagged = scorer.match(bronze, joined(*TEXT_FIELDS)).select(
        *keys,
        *ARRIVAL_ORDER,
        hash_columns().alias("article"),
        parse_local_date("published_at").isNull().alias("undated"),
        (col("matched_tokens") == 0).alias("unscored"),
    )
    deduplicated = first_per_group(flagged, ["article"], ARRIVAL_ORDER).select(
        *keys, "undated", "unscored"
    )
    # Count both sides of the union in one aggregation; only deduplicated rows have non-null flags.
    bronze_count = count_if(col("undated").isNull())
    silver_count = count("undated")
    grouped = (
        bronze.select(keys)
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(keys)
    )
    return grouped.agg(
        bronze_count.alias("bronze_rows"),
        silver_count.alias("silver_rows"),
        (bronze_count - silver_count).alias("repeat_rows"),
        count_if("undated").alias("undated_rows"),
        count_if("unscored").alias("unscored_rows"),
    )


def compute_ingestion_lags(bronze: DataFrame) -> DataFrame:
    """Summarize the seconds from a URL's publication to its first ingestion, per source and week.

    Articles with an unparseable publication time or a negative lag are excluded.
    """
    keys = ["source", "week_start"]
    first_fetches = first_per_group(
        bronze.filter(has_url()), ["source", "url"], ARRIVAL_ORDER
    )
    lag_seconds = seconds_between(
        parse_timestamp("published_at"), "ingestion_timestamp"
    )
    lags = first_fetches.select(
        "source", week_start("ingestion_date"), lag_seconds
    ).toDF(*keys, "lag")
    valid_lags = materialize(lags).filter(col("lag") >= 0)
    count_aggs = [
        count("*").alias("article_count"),
        count_if(col("lag") > DAY.total_seconds()).alias("over_one_day"),
    ]
    weekly_stats = exact_quantiles(
        valid_lags, keys, "lag", {"median_lag": 0.5, "p95_lag": 0.95}, count_aggs
    )
    return weekly_stats.select(
        *keys, "article_count", "median_lag", "p95_lag", "over_one_day"
    )
