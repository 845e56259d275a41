"""Daily sentiment across polled articles and wire stories, updated incrementally from both streams.

Polled articles are never retracted, so only their daily aggregates are stored. Wire stories can be
corrected or withdrawn, and a maximum cannot be reversed by subtraction. Their scores are therefore
logged by publish date, and the dates affected by a batch are re-aggregated from that log.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import month_start, utc_date, parse_local_date
from newsflow.operators.enrich import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    enrich,
)
from newsflow.operators.joins import prepare_lookup_table, join_null_safe
from newsflow.operators.sentiment import Scorer
from newsflow.plans.daily_merge import (
    merge_daily_sentiment,
    merged_daily_table,
    daily_sentiment_rollup_aggregates,
)
from newsflow.plans.gold import daily_sentiment
from newsflow.sources.schemas import (
    ARTICLE,
    DATE,
    DOUBLE,
    FLOAT,
    INT,
    LONG,
    STRING,
    schema,
)
from newsflow.sources.table import Table
from newsflow.sources.wire import KILL, wire_articles
from newsflow.streaming.runtime import StreamConfig
from newsflow.workspace import materialize, materialize_with_metrics

FEEDS_DAILY_SENTIMENT = schema(
    publish_date=DATE,
    topic=STRING,
    avg_sentiment=DOUBLE,
    article_count=LONG,
    wire_count=LONG,
    positive_count=LONG,
    negative_count=LONG,
    neutral_count=LONG,
    avg_impact_score=DOUBLE,
    max_impact_score=DOUBLE,
)
# An entry with a null topic only records, in that date's partition, the revision the item has reached.
_WIRE_LOG = schema(
    item_id=LONG,
    revision=INT,
    publish_date=DATE,
    topic=STRING,
    sentiment_polarity=FLOAT,
    sentiment_label=STRING,
    impact_score=DOUBLE,
)
_VERSION_KEY = ["item_id", "revision", "publish_date"]


class FeedsToGoldJob:
    """Streaming job that maintains the `gold` table and its upstream tables under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    ):
        self.gold = Table(spark, f"{folder}/gold", FEEDS_DAILY_SENTIMENT)
        self._polled_days = merged_daily_table(spark, f"{folder}/polled_days")
        self._wire_log = Table(spark, f"{folder}/wire_log", _WIRE_LOG, ["publish_date"])
        self._scorer, self._rules = scorer, rules

    def start(
        self, bronze: DataFrame, messages: DataFrame, schedule: StreamConfig
    ) -> StreamingQuery:
        """Start consuming both streams, tolerating out-of-order data and any lag between them."""
        combined = bronze.select("row_id", *ARTICLE.names).unionByName(messages, True)
        return schedule.for_each_batch(combined, self._apply)

    def _apply(self, batch: DataFrame, load_id: str) -> None:
        """Process one micro-batch idempotently: each load is merged once and log reads are deduplicated."""
        batch = materialize(batch)
        polled = batch.dropna(subset="row_id")
        merge_daily_sentiment(
            self._polled_days, enrich(polled, self._scorer, self._rules), load_id
        )
        entries = self._log_entries(batch.dropna(subset="item_id"))
        self._wire_log.append(entries)
        polled_dates = polled.select(parse_local_date("published_at"))
        self._sum_up(entries.select("publish_date").union(polled_dates))

    def _log_entries(self, messages: DataFrame) -> DataFrame:
        """Return the new scores, plus each item's latest revision for every date it has appeared on."""
        scored = enrich(wire_articles(messages), self._scorer, self._rules).select(
            _WIRE_LOG.names
        )
        kills = messages.filter(col("message_type") == KILL)
        kills = kills.withColumn("publish_date", utc_date("sent_at")).select(
            _VERSION_KEY
        )
        new_entries, id_range = materialize_with_metrics(
            scored.unionByName(kills, True),
            first=F.min("item_id"),
            last=F.max("item_id"),
        )
        logged = self._wire_log.read().filter(
            col("item_id").between(id_range["first"], id_range["last"])
        )
        history = logged.join(
            prepare_lookup_table(new_entries.select("item_id").distinct()),
            "item_id",
            "left_semi",
        )
        by_item_date = new_entries.unionByName(history).groupBy(
            "item_id", "publish_date"
        )
        max_revision = F.max(F.max("revision")).over(Window.partitionBy("item_id"))
        return materialize(
            new_entries.unionByName(
                by_item_date.agg(max_revision.alias("revision")), True
            )
        )

    def _sum_up(self, affected_dates: DataFrame) -> None:
        dates, partitions = materialize_with_metrics(
            affected_dates.distinct().withColumn("month", month_start("publish_date")),
            polled=self._polled_days.partitions_of_rows(),
            wire=self._wire_log.partitions_of_rows(),
        )
        revision_window = Window.partitionBy("item_id").orderBy(desc("revision"))
        current_stories = (
            self._wire_log.read(partitions=partitions["wire"])
            .withColumn("place", rank().over(revision_window))
            .filter("place = 1 AND topic IS NOT NULL")
            .distinct()
        )
        wire_daily = daily_sentiment(current_stories).withColumn(
            "wire_count", col("article_count")
        )
        polled_daily = self._polled_days.read(partitions=partitions["polled"])
        combined = wire_daily.unionByName(
            join_null_safe(polled_daily, dates, ["publish_date"], "left_semi"), True
        )
        recomputed = combined.groupBy("publish_date", "topic").agg(
            *daily_sentiment_rollup_aggregates(),
            zeroifnull(F.sum("wire_count")).alias("wire_count"),
        )
        unchanged = join_null_safe(
            self.gold.read(), dates, ["publish_date"], "left_anti"
        )
        self.gold.overwrite(unchanged.unionByName(recomputed))
