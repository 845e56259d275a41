"""Join helpers for data with skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from newsflow.functions.times import DAY, epoch_period_index
from newsflow.functions.values import ColumnOrName
from newsflow.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 1024**2

# An aggregate that can be applied to its own partial results, such as `F.sum`, `F.min` or `F.max`.
Combiner = Callable[[ColumnOrName], Column]


def prepare_lookup_table(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a derived table and add a hint for joining it to a large, skewed fact table.

    The table is broadcast if its estimated size is small enough. Otherwise it uses a sort-merge
    join: both sides then come directly from a shuffle, so Spark can split skewed partitions.
    """
    materialized, metrics = materialize_with_metrics(
        df, bytes=F.sum(_estimate_row_bytes(df.schema))
    )
    return materialized.hint(
        "broadcast" if (metrics["bytes"] or 0) <= max_broadcast_bytes else "merge"
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size as eight bytes per column plus the length of variable-width values."""
    size = lit(8 * (len(schema) + 1))
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_periods(
    events: DataFrame,
    time_col: str,
    periods: DataFrame,
    keys: Sequence[str],
    *,
    closed: str,
) -> DataFrame:
    """Range-join each event to the periods that share its key and contain its `time_col` value.

    `periods` has the columns `period_start` and `period_end`; `closed` selects the inclusive
    bound, "start" or "end". The join is an equi-join on key and UTC day, so an event is only
    compared with periods that overlap its day, and a hot key is distributed across days.
    """
    start = col("period_start")
    end = col("period_end")
    event_ts = col(time_col)
    in_period = {
        "start": (event_ts >= start) & (event_ts < end),
        "end": (event_ts > start) & (event_ts <= end),
    }[closed]
    days = sequence(epoch_period_index(start, DAY), epoch_period_index(end, DAY))
    periods_by_day = prepare_lookup_table(
        periods.filter(start < end).withColumn("_day", explode(days))
    )
    events_by_day = events.withColumn("_day", epoch_period_index(event_ts, DAY))
    return (
        events_by_day.join(periods_by_day, [*keys, "_day"])
        .filter(in_period)
        .drop("_day")
    )


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key: one per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[Combiner, ColumnOrName]],
    spread_by: ColumnOrName,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task.

    `aggregates` maps each output column to its aggregate function and input. Groups are salted by
    a hash of `spread_by`, and only one partial result per salt is combined. `df` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), get_salt_count(df)))
    partial_totals = salted.groupBy(*keys, "_salt").agg(
        *(combine(value).alias(name) for name, (combine, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: combine(name).over(group_window)
            for name, (combine, _) in aggregates.items()
        }
    )
    return join_null_safe(salted, group_totals, [*keys, "_salt"], "inner").drop("_salt")
