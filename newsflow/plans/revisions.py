"""Article revision history (SCD Type 2) for point-in-time research that must exclude later edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from newsflow.functions.identity import (
    ARRIVAL_ORDER,
    TEXT_FIELDS,
    hash_columns,
    has_url,
)
from newsflow.operators.joins import prepare_lookup_table
from newsflow.workspace import materialize


def build_revision_history(bronze_df: DataFrame) -> DataFrame:
    """Return one row per URL and text version, with the interval in which it was the latest known.

    A fetch starts a new version if its text differs from the previous fetch, even if it reverts to
    an earlier text. A continuously updated page can have any number of fetches, so sorting each URL
    in a single task would cause skew. Instead, fetches are range-partitioned evenly, and one summary
    row per partition is used to continue version numbers across partition boundaries.
    """
    runs_df = materialize(_group_consecutive_versions(bronze_df))
    runs_with_offsets_df = runs_df.join(
        prepare_lookup_table(_version_offsets(runs_df)), ["part", "url"], "left"
    )
    version = (zeroifnull("offset") + col("run")).cast("int")

    # Emit each run twice: for its own version, and to supply `valid_to` for the previous version.
    is_own_version = col("version_number") == version
    first_fetch = struct(
        col("ingestion_timestamp").alias("valid_from"), "row_id", "title"
    )
    versions_df = (
        runs_with_offsets_df.withColumn(
            "version_number", explode(array(version, version - 1))
        )
        .filter(col("version_number") > 0)
        .groupBy("url", "version_number")
        .agg(
            F.min(when(is_own_version, first_fetch)).alias("first"),
            F.min(when(~is_own_version, col("ingestion_timestamp"))).alias("valid_to"),
            F.sum(when(is_own_version, col("fetches"))).alias("fetch_count"),
        )
    )
    first_fetch_columns = ["first.row_id", "first.title", "first.valid_from"]
    return versions_df.select(
        "url", "version_number", *first_fetch_columns, "valid_to", "fetch_count"
    )


def _group_consecutive_versions(bronze_df: DataFrame) -> DataFrame:
    """Group consecutive fetches with the same text into runs, numbered from 1 per URL and partition."""
    text_hash = hash_columns(TEXT_FIELDS).alias("text")
    fetches_df = materialize(
        bronze_df.filter(has_url()).select("url", *ARRIVAL_ORDER, "title", text_hash)
    )
    arrival_window = Window.partitionBy("part", "url").orderBy(*ARRIVAL_ORDER)
    return (
        fetches_df.repartitionByRange("url", *ARRIVAL_ORDER)
        .withColumn("part", spark_partition_id())
        .withColumn(
            "changed", ~lag("text").over(arrival_window).eqNullSafe(col("text"))
        )
        .withColumn("run", count_if("changed").over(arrival_window))
        .groupBy("part", "url", "run", "text", "title")
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("fetches"))
        .select("*", "first.*")
        .drop("first")
    )


def _version_offsets(runs_df: DataFrame) -> DataFrame:
    """For the first URL of each partition, count its versions that ended in earlier partitions."""
    run_key = struct("url", "run", "text")
    bounds_df = runs_df.groupBy("part").agg(
        F.min(run_key).alias("first"), F.max(run_key).alias("last")
    )
    # These windows process only one row per partition.
    transitions_df = bounds_df.select(
        "part", "first.*", lag("last").over(Window.orderBy("part")).alias("prior")
    )
    is_continuation = (col("prior.text") == col("text")).cast("int")
    closed_versions = when(
        col("prior.url") == col("url"), col("prior.run") - is_continuation
    )
    offset = F.sum(closed_versions).over(Window.partitionBy("url").orderBy("part"))
    return transitions_df.select("part", "url", offset.alias("offset"))
