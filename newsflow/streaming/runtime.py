"""File sources, triggers and sinks shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from newsflow.functions.values import quoted
from newsflow.session import RECOMMENDED_SETTINGS, STATE_STORE_SETTING
from newsflow.sources.schemas import (
    BRONZE,
    BRONZE_PARTITIONS,
    RESPONSES,
    SILVER,
    TICKS,
    WIRE_MESSAGES,
)
from newsflow.sources.table import Table


def response_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream API responses from the landing zone's JSON Lines files."""
    reader = spark.readStream.schema(RESPONSES).options(**options)
    return reader.json(folder, recursiveFileLookup=True)


def bronze_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream rows appended to a partitioned or unpartitioned bronze table.

    The stream's schema includes every column that the table has at the time of the call.
    """
    return _read_append_stream(Table(spark, folder, BRONZE, BRONZE_PARTITIONS), options)


def silver_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream rows appended to a `layers.live_silver_table`."""
    return _read_append_stream(Table(spark, folder, SILVER), options)


def _read_append_stream(table: Table, options: Mapping[str, str]) -> DataFrame:
    # Spark moves partition columns to the end and resolves a batch's columns by position. Declare
    # them last, or the columns would be misaligned if the table has no partitions at startup.
    table_schema = StructType([*table.declared, *table.added_columns()])
    data_columns = [
        name for name in table_schema.names if name not in table.partition_by
    ]
    read_schema = StructType(
        [table_schema[name] for name in (*data_columns, *table.partition_by)]
    )
    table.folder.create()
    stream = (
        table.spark.readStream.schema(read_schema)
        .options(**options)
        .parquet(table.path)
    )
    # Partition paths encode an empty topic as null.
    return stream.fillna({"topic": ""}).select(*map(quoted, table_schema.names))


def wire_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream wire messages from a folder of Parquet files."""
    return spark.readStream.schema(WIRE_MESSAGES).options(**options).parquet(folder)


def tick_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream trade ticks from a folder of Parquet files."""
    return spark.readStream.schema(TICKS).options(**options).parquet(folder)


def pre_deduplicate(
    stream: DataFrame, keys: Sequence[str], first_by: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch, choosing the lowest `first_by` if given.

    Streaming deduplication and custom stateful operators have no map-side combine, so all
    duplicates of a hot key would be shuffled to one task. This provides that step, and needs no
    shuffle or state of its own.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(first_by) if first_by else batch
            yield ordered.filter(
                pa.array(~ordered.select(keys).to_pandas().duplicated())
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured."""
    is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_SETTING, RECOMMENDED_SETTINGS[STATE_STORE_SETTING])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_SETTING)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming job.

    With an `interval` such as "1 minute", the job runs until stopped. Without one, it processes all
    available data and stops. Restarting with the same `checkpoint` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet table with exactly-once semantics."""
        return self._start(stream.writeStream.format("parquet").option("path", path))

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler(batch, load_id)` per micro-batch. Load IDs are unique and stable across replays."""

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch, f"{query_id}-{batch_id}")

        return self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
