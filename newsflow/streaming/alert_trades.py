"""Match high-impact news alerts with the trades that follow them.

A stream-stream join would either drop matches when one feed falls behind its watermark or keep
every trade in state indefinitely, and it would produce a row per alert-trade pair. Instead, both
feeds are written to tables, and each micro-batch recomputes only the alerts it could have affected.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.scores import ALERT_THRESHOLD
from newsflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    epoch_period_index,
    shift_timestamp,
    utc_date,
)
from newsflow.markets.bars import (
    filter_benchmark_ticks,
    get_topic_benchmarks,
    filter_valid_ticks,
)
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.timeline import aggregate_as_of
from newsflow.reports.headlines import select_alerts
from newsflow.sources.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    TICKS,
    schema,
)
from newsflow.sources.table import Table
from newsflow.streaming.runtime import StreamConfig
from newsflow.workspace import materialize, materialize_with_metrics

ALERT = schema(row_id=LONG, symbol=STRING, alerted_at=TIMESTAMP)
MATCHED_ALERTS = schema(
    ALERT, tick_count=LONG, volume=LONG, low_price=DOUBLE, high_price=DOUBLE
)
_EPOCH = date(1970, 1, 1)
_TRADE_AGGREGATES = {
    "tick_count": F.sum,
    "volume": F.sum,
    "low_price": F.min,
    "high_price": F.max,
}


class AlertTradesJob:
    """Streaming job that maintains the `matches` and `trades` tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str, horizon: timedelta = 6 * HOUR):
        self.matches, self.trades = (
            Table(spark, f"{folder}/{name}", schema(columns, day=DATE), ["day"])
            for name, columns in (("matches", MATCHED_ALERTS), ("trades", TICKS))
        )
        self._horizon = horizon

    def start(
        self,
        silver: DataFrame,
        ticks: DataFrame,
        topics: DataFrame,
        schedule: StreamConfig,
        threshold: float = ALERT_THRESHOLD,
    ) -> StreamingQuery:
        """Start consuming both streams, tolerating out-of-order data and any lag between them."""
        news = select_alerts(
            silver, threshold, ("row_id", "topic", "ingestion_timestamp")
        )
        alerts = news.join(get_topic_benchmarks(topics), "topic").select(
            "row_id", "symbol", col("ingestion_timestamp").alias("alerted_at")
        )
        combined = alerts.unionByName(
            filter_benchmark_ticks(filter_valid_ticks(ticks), topics), True
        )
        return schedule.for_each_batch(combined, self._apply)

    def _apply(self, batch: DataFrame, _: str) -> None:
        """Process one micro-batch. Every write is keyed, so full or partial replays are idempotent.

        Time is split into buckets the length of the horizon. A trade can affect alerts in its own
        bucket and the previous one, so those are recomputed along with the new alerts.
        """
        self.trades.recover()
        self.matches.recover()
        batch, buckets = materialize_with_metrics(
            batch,
            traded=collect_set(epoch_period_index("traded_at", self._horizon)),
            alerted=collect_set(epoch_period_index("alerted_at", self._horizon)),
        )
        if buckets["traded"]:
            ticks = batch.dropna(subset="tick_id").select(TICKS.names).distinct()
            existing_ticks = read_time_buckets(
                self.trades, "traded_at", buckets["traded"], self._horizon
            )
            new_ticks = ticks.join(existing_ticks, "tick_id", "left_anti")
            self.trades.append(new_ticks.withColumn("day", utc_date("traded_at")))

        stale_buckets = {
            bucket - offset for bucket in buckets["traded"] for offset in (0, 1)
        }
        trade_buckets = {
            bucket + offset
            for bucket in (*stale_buckets, *buckets["alerted"])
            for offset in (0, 1)
        }
        stale_alerts = read_time_buckets(
            self.matches, "alerted_at", stale_buckets, self._horizon
        )
        new_alerts = batch.dropna(subset="row_id").select(ALERT.names)
        affected_alerts = stale_alerts.select(ALERT.names).union(new_alerts).distinct()
        trades = read_time_buckets(
            self.trades, "traded_at", trade_buckets, self._horizon
        )
        updates = join_alerts_to_trades(
            materialize(affected_alerts), trades, self._horizon
        )
        self.matches.upsert(
            updates.withColumn("day", utc_date("alerted_at")), ["row_id"]
        )


def read_time_buckets(
    table: Table, time_col: str, buckets: Iterable[int], bucket_size: timedelta
) -> DataFrame:
    """Read the rows of a day-partitioned table whose `time_col` falls in one of the given buckets.

    Only the matching partitions are listed, and consecutive buckets are merged into time ranges
    for Parquet predicate pushdown.
    """
    predicates, days = [], set()
    for _, run in groupby(enumerate(sorted(buckets)), lambda pair: pair[1] - pair[0]):
        indices = [index for _, index in run]
        start, end = (
            indices[0] * bucket_size,
            (indices[-1] + 1) * bucket_size - MICROSECOND,
        )
        days.update(range(start // DAY, end // DAY + 1))
        bounds = (
            f"timestamp_micros({bound // MICROSECOND}L)" for bound in (start, end)
        )
        predicates.append(f"{time_col} BETWEEN {' AND '.join(bounds)}")
    partitions = [[str(_EPOCH + day * DAY)] for day in days]
    return table.read(partitions=partitions).filter(" OR ".join(predicates) or "false")


def join_alerts_to_trades(
    alerts: DataFrame, trades: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return each alert with the count, volume and price range of the distinct trades in its horizon.

    An alert's window spans the end of one time bucket and the start of the next. Both segments are
    computed as running aggregates, which avoids joining alerts to individual trades.
    """
    keys = ["symbol", "block"]
    bucket = epoch_period_index("at", horizon)
    price = col("price")
    trade_metrics = trades.withColumn("at", col("traded_at")).withColumns(
        {
            "block": bucket,
            "tick_count": lit(1),
            "volume": col("quantity"),
            "low_price": price,
            "high_price": price,
        }
    )

    def aggregate_segment(boundary: Column, looking_ahead: bool) -> DataFrame:
        as_of_times = alerts.select(
            "symbol", "alerted_at", boundary.alias("at")
        ).withColumn("block", bucket)
        if not looking_ahead:
            as_of_times = as_of_times.filter(
                col("block") > epoch_period_index("alerted_at", horizon)
            )
        return aggregate_as_of(
            trade_metrics,
            as_of_times,
            keys,
            _TRADE_AGGREGATES,
            looking_ahead=looking_ahead,
        )

    end_offset = horizon - MICROSECOND
    head = aggregate_segment(col("alerted_at"), looking_ahead=True).withColumnRenamed(
        "at", "alerted_at"
    )
    tail = aggregate_segment(
        shift_timestamp("alerted_at", end_offset), looking_ahead=False
    )
    tail = tail.withColumn("alerted_at", shift_timestamp("at", -end_offset)).drop("at")
    grouped = head.unionByName(tail).groupBy("symbol", "alerted_at")
    totals = grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in _TRADE_AGGREGATES.items())
    )
    matched = alerts.join(prepare_lookup_table(totals), ["symbol", "alerted_at"])
    return matched.fillna(0, ["tick_count", "volume"]).select(MATCHED_ALERTS.names)
