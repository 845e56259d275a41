"""Running aggregates evaluated as of given timestamps.

This covers as-of joins and related queries: the latest price at a timestamp is a running maximum
of (time, price), and the number of articles in a period is the difference of two running sums.
Timestamps are never joined to the facts they cover, so the cost is linear in the input size.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    lit,
    timestamp_seconds,
    when,
)

from newsflow.functions.times import HOUR, MINUTE, epoch_period_index
from newsflow.operators.joins import Combiner, prepare_lookup_table


def aggregate_as_of(
    facts: DataFrame,
    query_times: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Combiner],
    *,
    looking_ahead: bool = False,
    slice_length: timedelta = HOUR,
) -> DataFrame:
    """For each distinct key and query time, aggregate the key's facts at or before that time.

    With `looking_ahead`, aggregate the facts at or after it instead. Both inputs have the `keys`
    and a non-null timestamp `at`. `aggregates` maps a fact column to its aggregate function; the
    result is null where no facts match.

    Each key's timeline is partitioned into slices that are scanned in parallel. Each slice is
    seeded with one row aggregating all preceding slices, so a hot key is split across tasks.
    """
    agg_exprs = [
        F.max("_asked").alias("_asked"),
        *(combine(name).alias(name) for name, combine in aggregates.items()),
    ]
    timeline = (
        facts.select(*keys, "at", *aggregates)
        .unionByName(query_times.select(*keys, "at", lit(True).alias("_asked")), True)
        .groupBy(*keys, "at")
        .agg(*agg_exprs)
        .withColumn("_slice", epoch_period_index("at", slice_length))
    )

    def accumulate(
        df: DataFrame, partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> DataFrame:
        order = (
            desc_nulls_first(order_col) if looking_ahead else asc_nulls_first(order_col)
        )
        window = Window.partitionBy(*partition_cols).orderBy(order)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        running_aggs = {
            name: combine(name).over(window) for name, combine in aggregates.items()
        }
        return df.withColumns(running_aggs).filter("_asked").drop("_asked")

    seed_rows = accumulate(
        timeline.groupBy(*keys, "_slice").agg(*agg_exprs), keys, "_slice", -1
    )
    return accumulate(
        timeline.unionByName(seed_rows, True), [*keys, "_slice"], "at", 0
    ).drop("_slice")


def coarsen_timestamps(facts: DataFrame, query_times: DataFrame) -> DataFrame:
    """Truncate each fact's `at` to the minute, unless that minute contains a query time.

    No fact moves across a query time, so `aggregate_as_of` gives the same results. When facts are
    dense and query times sparse, most facts pre-aggregate to one row per minute before the shuffle.
    """
    minute = epoch_period_index("at", MINUTE)
    query_minutes = prepare_lookup_table(
        query_times.select(minute.alias("_minute")).distinct()
    )
    joined = facts.join(query_minutes, minute == col("_minute"), "left")
    truncated_ts = when(col("_minute").isNull(), timestamp_seconds(minute * 60))
    return joined.withColumn("at", coalesce(truncated_ts, "at")).drop("_minute")
