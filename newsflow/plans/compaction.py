"""Compact the small files created by frequent appends into fewer, larger files."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnull, pmod, xxhash64

from newsflow.operators.joins import prepare_lookup_table, join_null_safe
from newsflow.session import temporary_settings
from newsflow.sources.table import Partition, Table, WriteResult
from newsflow.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024**2
# Article data is larger in a shuffle than in Parquet.
_SHUFFLED_BYTES_PER_FILE_BYTE = 1.5
# Concurrent writers let a task with few output files skip the default in-memory sort of its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class CompactionReport:
    """Partition and file counts for one compaction run."""

    partitions_rewritten: int
    files_replaced: int


def get_partition_sizes(
    table: Table, partitions: list[Partition] | None = None
) -> DataFrame:
    """Return the data file count (`files`) and total size (`bytes`) of each partition."""
    files_by_partition = table.files(partitions).groupBy(table.partition_by)
    return files_by_partition.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions: list[Partition] | None = None,
) -> CompactionReport:
    """Rewrite each partition whose file count would at least halve at the target file size.

    This threshold avoids rewriting a large partition after one small append. If `partitions` is
    given, no others are listed or read. Existing files are replaced only after the complete copy
    has passed row count and checksum validation.
    """
    if target_file_bytes <= 0:
        raise ValueError("the target file size must be positive")
    table.recover()
    target_file_count = ceil(col("bytes") / target_file_bytes)
    sizes_df = get_partition_sizes(table, partitions).withColumn(
        "_wanted", target_file_count
    )
    fragmented_df, metrics = materialize_with_metrics(
        sizes_df.filter(col("files") >= 2 * target_file_count),
        partitions=table.partitions_of_rows(),
        old_files=F.sum("files"),
        new_files=F.sum("_wanted"),
    )
    if not metrics["partitions"]:
        return CompactionReport(0, 0)
    source_df = table.read_evolved(metrics["partitions"])
    # Compute the source checksum during the write, so validation only has to scan the copy.
    observed_df, source_checksum = observe_metrics(
        source_df, **_checksum_aggregates(source_df.columns)
    )

    def validate_checksum(compacted_df: DataFrame) -> None:
        if not have_same_rows(source_df, compacted_df, source_checksum.get):
            raise RuntimeError(
                f"the compacted copy differs from {table.path}; nothing replaced"
            )

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        # The window has one row per partition. Schedule the largest files first, as they take longest.
        size_window = Window.orderBy(
            (col("bytes") / col("_wanted")).desc(), *table.partition_by
        )
        first_task_id = (F.sum("_wanted").over(size_window) - col("_wanted")).alias(
            "_first_task"
        )
        task_ranges_df = prepare_lookup_table(
            fragmented_df.select(*table.partition_by, "_wanted", first_task_id)
        )
        task_id = (col("_first_task") + pmod(xxhash64(*df.columns), "_wanted")).cast(
            "int"
        )
        joined_df = join_null_safe(df, task_ranges_df, table.partition_by, "left")
        return joined_df.repartitionById(metrics["new_files"], task_id).drop(
            "_wanted", "_first_task"
        )

    with temporary_settings(table.spark, _CONCURRENT_WRITER_SETTINGS):
        table.replace_partitions(
            observed_df, audit=validate_checksum, layout=repartition_by_output_file
        )
    report = CompactionReport(len(metrics["partitions"]), metrics["old_files"])
    log.info("%s", report)
    return report


def append_large_files(table: Table, rows: DataFrame) -> WriteResult:
    """Append `rows` in files of up to roughly the target size, so they need no compaction.

    By default, Spark splits a large partition into files small enough to trigger compaction at once.
    """
    advisory_bytes = str(int(TARGET_FILE_BYTES * _SHUFFLED_BYTES_PER_FILE_BYTE))
    settings = {
        **_CONCURRENT_WRITER_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_bytes,
    }
    with temporary_settings(rows.sparkSession, settings):
        return table.append(rows)


def compact_written_partitions(
    table: Table, write_result: WriteResult
) -> CompactionReport:
    """Compact the partitions an append wrote to. No Spark job runs if each has a single file."""
    folders = table.folder.partitions(table.partition_by, write_result.partitions)
    candidates = [
        partition
        for partition, folder in zip(write_result.partitions, folders)
        if folder.file_count() > 1
    ]
    return (
        compact(table, partitions=candidates) if candidates else CompactionReport(0, 0)
    )


def have_same_rows(
    one: DataFrame, other: DataFrame, cached_checksum: dict[str, Any] | None = None
) -> bool:
    """Return whether both DataFrames have the same row count and order-independent checksum.

    Pass the precomputed values for `one` as `cached_checksum` to avoid scanning it again.
    """
    aggs = [agg.alias(name) for name, agg in _checksum_aggregates(one.columns).items()]
    return (cached_checksum or one.agg(*aggs).first().asDict()) == other.agg(
        *aggs
    ).first().asDict()


def _checksum_aggregates(columns: list[str]) -> dict[str, Column]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    return {"rows": count("*"), "hashes": F.sum(row_hash)}
