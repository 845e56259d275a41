"""Detect bursts of news coverage per ticker by sessionizing articles on an inactivity gap.

A streaming session window emits a burst only after it closes, which is too late to act on.
Instead, open bursts are stored in a small table that also serves as the job's only state.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import HOUR, epoch_period_index, shift_timestamp
from newsflow.functions.values import ColumnOrName
from newsflow.operators.rows import explode_tickers
from newsflow.sources.schemas import DOUBLE, BOOLEAN, TIMESTAMP, LONG, STRING, schema
from newsflow.sources.table import Table
from newsflow.streaming.runtime import StreamConfig
from newsflow.workspace import materialize_with_metrics

_BURST_SCHEMA = schema(
    ticker=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    article_count=LONG,
    total_polarity=DOUBLE,
    max_impact=DOUBLE,
    is_open=BOOLEAN,
)
_BURST_KEY = ["ticker", "burst_start"]
_BURST_AGGREGATES = {
    "burst_start": F.min,
    "burst_end": F.max,
    "article_count": F.sum,
    "total_polarity": F.sum,
    "max_impact": F.max,
}


class BurstDetectionJob:
    """Streaming job that maintains the tables of closed (`ended`) and open (`under_way`) bursts.

    Consecutive articles about a ticker belong to the same burst if they are at most `gap` apart.
    A burst is appended to `ended` once, when it closes, if it has at least `min_articles`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = 3 * HOUR,
        min_articles: int = 3,
    ):
        self.ended = Table(spark, f"{folder}/ended", _BURST_SCHEMA)
        # This table's single partition is replaced in the same commit that marks a batch as processed.
        self.under_way = Table(spark, f"{folder}/under_way", _BURST_SCHEMA, ["is_open"])
        self._gap = gap
        self._is_large = col("article_count") >= min_articles

    def start(self, silver: DataFrame, schedule: StreamConfig) -> StreamingQuery:
        """Start consuming a silver stream, which must arrive in ingestion order."""
        mentions = explode_tickers(silver).select(
            "ticker",
            col("ingestion_timestamp").alias("burst_start"),
            col("ingestion_timestamp").alias("burst_end"),
            lit(1).alias("article_count"),
            col("sentiment_polarity").alias("total_polarity"),
            col("impact_score").alias("max_impact"),
        )
        return schedule.for_each_batch(mentions, self._apply)

    def read(self) -> DataFrame:
        """Return closed and open bursts, with the open ones flagged by `is_open`."""
        closed_bursts = self.ended.read()
        # While a batch is in progress, a burst that just closed can appear in both tables.
        open_bursts = (
            self.under_way.read()
            .filter(self._is_large)
            .join(closed_bursts, _BURST_KEY, "left_anti")
        )
        avg_sentiment = (col("total_polarity") / col("article_count")).alias(
            "avg_sentiment"
        )
        return closed_bursts.unionByName(open_bursts).select(
            *_BURST_KEY,
            "burst_end",
            "article_count",
            avg_sentiment,
            "max_impact",
            "is_open",
        )

    def _apply(self, mentions: DataFrame, load_id: str) -> None:
        self.under_way.recover()
        if self.under_way.has_load(load_id):
            return
        # Mentions in the same gap-sized bucket share a burst, so pre-aggregate them to reduce ticker skew.
        partial_bursts = _aggregate_bursts(
            mentions, ["ticker", epoch_period_index("burst_start", self._gap)]
        )
        open_bursts = self.under_way.read().drop("is_open")
        bursts, metrics = materialize_with_metrics(
            self._joined_up(open_bursts.unionByName(partial_bursts)),
            now=unix_micros(F.max("burst_end")),
        )
        is_open = unix_micros(shift_timestamp("burst_end", self._gap)) >= metrics["now"]
        bursts = bursts.withColumn("is_open", is_open)
        self.ended.append_once(
            bursts.filter(~is_open & self._is_large), _BURST_KEY, load_id
        )
        self.under_way.replace_partitions(bursts.filter(is_open), load_id)

    def _joined_up(self, partial_bursts: DataFrame) -> DataFrame:
        window = Window.partitionBy("ticker").orderBy("burst_start")
        previous_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_bursts.withColumn(
            "is_new", col("burst_start") > shift_timestamp(previous_end, self._gap)
        )
        sessionized = flagged.withColumn("burst", count_if("is_new").over(window))
        return _aggregate_bursts(sessionized, ["ticker", "burst"])


def _aggregate_bursts(
    partial_bursts: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    aggregates = (
        agg_func(name).alias(name) for name, agg_func in _BURST_AGGREGATES.items()
    )
    return (
        partial_bursts.groupBy(*keys)
        .agg(*aggregates)
        .select("ticker", *_BURST_AGGREGATES)
    )
