"""Streaming bronze, silver and gold loads that use the same tables as the batch jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.identity import IDENTITY_COLUMNS, hash_columns
from newsflow.functions.scores import pooled_mean
from newsflow.functions.times import month_start
from newsflow.functions.values import quoted
from newsflow.operators.enrich import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    enrich,
)
from newsflow.operators.sentiment import Scorer
from newsflow.plans.bronze import BronzeLoader
from newsflow.plans.gold import COMMODITY_ANALYSIS, commodity_analysis
from newsflow.plans.silver import find_missing_rows, to_silver
from newsflow.sources.landing import explode_articles, parse_responses
from newsflow.sources.schemas import DATE, SILVER, schema
from newsflow.sources.table import Table
from newsflow.streaming.runtime import (
    StreamConfig,
    use_rocksdb_state_store,
    pre_deduplicate,
)
from newsflow.workspace import materialize


def start_bronze(
    responses: DataFrame, loader: BronzeLoader, schedule: StreamConfig
) -> StreamingQuery:
    """Load landing zone responses into bronze; the loader logs each batch's counts."""
    return schedule.for_each_batch(responses, lambda batch, _: loader.load(batch))


def live_silver_table(spark: SparkSession, path: str) -> Table:
    """Return the append-only silver table that the streaming jobs read from.

    The partitioned silver table gets compacted, and a stream would treat the rewritten files as new rows.
    """
    return Table(spark, path, SILVER, id_column="row_id")


def start_silver(
    bronze: DataFrame,
    silver: Table,
    scorer: Scorer,
    schedule: StreamConfig,
    rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    origin: Table | None = None,
) -> StreamingQuery:
    """Enrich each incoming bronze row and append it to silver exactly once.

    Rows already loaded by a batch job are skipped, so the stream can take over from that job.
    A stream's schema is fixed at startup. If the bronze table is passed as `origin`, columns added
    to it while the stream is running are read from that table.
    """
    high_water_mark = silver.highest_id()

    def append_batch(batch: DataFrame, load_id: str) -> None:
        if not batch.filter(col("row_id") <= high_water_mark).isEmpty():
            batch, _ = find_missing_rows(silver, batch)
        if origin:
            batch = _with_evolved_columns(batch, origin)
        silver.append_once(to_silver(batch, scorer, rules), ["row_id"], load_id)

    return schedule.for_each_batch(bronze, append_batch)


def _with_evolved_columns(batch: DataFrame, origin: Table) -> DataFrame:
    new_fields = [
        field for field in origin.added_columns() if field.name not in batch.columns
    ]
    if not new_fields:
        return batch
    (partitions,) = batch.agg(origin.partitions_of_rows()).first()
    evolved = origin.read(new_fields, partitions).select(
        "row_id", *(quoted(field.name) for field in new_fields)
    )
    return batch.join(evolved, "row_id", "left")


def start_deduplication(
    bronze: DataFrame,
    path: str,
    schedule: StreamConfig,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate articles, appending each to the table at `path` in the batch where it first appears."""
    with use_rocksdb_state_store(bronze.sparkSession):
        return schedule.append_to(
            deduplicate_stream(bronze, IDENTITY_COLUMNS, horizon), path
        )


def live_commodity_table(spark: SparkSession, path: str) -> Table:
    """Return the commodity analysis table, partitioned by month so updates rewrite only affected months."""
    return Table(spark, path, schema(COMMODITY_ANALYSIS, month=DATE), ["month"])


def start_commodity_analysis(
    responses: DataFrame,
    table: Table,
    scorer: Scorer,
    schedule: StreamConfig,
    rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> StreamingQuery:
    """Incrementally update the commodity analysis directly from the landing zone.

    An article is counted once no matter how often it is fetched, and again if its text changes.
    Late-arriving articles update past dates.
    """
    dedup_keys = (*IDENTITY_COLUMNS, "description", "content")
    articles = explode_articles(parse_responses(responses)).select(*dedup_keys)

    def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        means = (
            pooled_mean(name, "mention_count")
            for name in ("avg_sentiment", "avg_impact")
        )
        grouped = existing.unionByName(updates).groupBy(
            "month", "commodity", "publish_date"
        )
        return grouped.agg(F.sum("mention_count").alias("mention_count"), *means)

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        # Consume the whole batch exactly once, even on a replay, because reading it updates the state store.
        updates = commodity_analysis(enrich(materialize(batch), scorer, rules))
        table.merge(
            updates.withColumn("month", month_start("publish_date")),
            merge_aggregates,
            load_id,
        )

    with use_rocksdb_state_store(responses.sparkSession):
        return schedule.for_each_batch(
            deduplicate_stream(articles, dedup_keys), merge_batch
        )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], horizon: timedelta | None = None
) -> DataFrame:
    """Keep the first row for each combination of `keys`.

    Duplicates can arrive months apart, so by default the state holds one hash per article
    indefinitely; the RocksDB state store configured in `newsflow.session` keeps it on disk. For a
    stream in ingestion order, `horizon` bounds the state, but later duplicates may be emitted again.
    """
    keyed = pre_deduplicate(stream.withColumn("_key", hash_columns(keys)), ["_key"])
    if horizon is None:
        return keyed.dropDuplicates(["_key"]).drop("_key")
    watermarked = keyed.withWatermark(
        "ingestion_timestamp", f"{horizon.total_seconds():f} seconds"
    )
    return watermarked.dropDuplicatesWithinWatermark(["_key"]).drop("_key")
