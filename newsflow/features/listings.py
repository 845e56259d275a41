"""Point-in-time resolution of tickers to companies, as of each article's publication date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct, when

from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.rows import explode_tickers


def resolve_tickers(silver: DataFrame, listings: DataFrame) -> DataFrame:
    """Return a row per article and `ticker` with `resolution`, `listing_id`, `company`, `sector`.

    If listings overlap, the one with the latest `valid_from` is used. Each symbol's few listings
    are collected into one row before the join, so overlaps cause no fan-out and no second shuffle
    is needed to deduplicate.
    """
    listing = struct("valid_from", "listing_id", "valid_to", "company", "sector")
    listing_histories = listings.groupBy(col("symbol").alias("ticker")).agg(
        sort_array(collect_list(listing), asc=False).alias("history")
    )
    publish_date = col("publish_date")

    def is_active(entry: Column) -> Column:
        not_expired = entry["valid_to"].isNull() | (publish_date < entry["valid_to"])
        return (entry["valid_from"] <= publish_date) & not_expired

    resolution = (
        when(col("history").isNull(), "unknown_symbol")
        .when(publish_date.isNull(), "undated")
        .when(col("holder").isNull(), "not_listed_then")
        .otherwise("resolved")
    )
    listing_columns = ["holder.listing_id", "holder.company", "holder.sector"]
    return (
        explode_tickers(silver)
        .join(prepare_lookup_table(listing_histories), "ticker", "left")
        .withColumn("holder", get(F.filter("history", is_active), 0))
        .select(
            *silver.columns, "ticker", resolution.alias("resolution"), *listing_columns
        )
    )
