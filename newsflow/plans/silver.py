"""Silver layer: enriched bronze rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, length, lit, when

from newsflow.functions.identity import ARRIVAL_ORDER, hash_columns
from newsflow.functions.times import parse_local_date
from newsflow.operators.enrich import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    enrich,
    with_commodities,
    with_impact,
)
from newsflow.operators.joins import prepare_lookup_table, join_null_safe
from newsflow.operators.ranking import first_per_group
from newsflow.operators.rows import with_run_timestamp
from newsflow.operators.sentiment import Scorer
from newsflow.plans.compaction import append_large_files, compact_written_partitions
from newsflow.session import temporary_settings
from newsflow.sources.schemas import SILVER
from newsflow.sources.table import Table
from newsflow.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)

# Spark packs the largest files into the same task, which becomes a straggler at one task per core.
_SCAN_TASKS_PER_CORE = 8


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table at `path`."""
    partition_columns = ["transformation_date", "topic", "sentiment_label"]
    return Table(spark, path, SILVER, partition_columns, id_column="row_id")


@dataclass(frozen=True)
class SilverReport:
    """Input and output row counts for one silver load."""

    rows_read: int
    rows_written: int


def to_silver(
    bronze: DataFrame,
    scorer: Scorer,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    moment: datetime | None = None,
) -> DataFrame:
    """Enrich bronze rows and add the run's transformation timestamp."""
    return with_run_timestamp(enrich(bronze, scorer, config), "transformation", moment)


def load_silver(
    bronze: DataFrame,
    silver: Table,
    scorer: Scorer,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
    *,
    whole_history: bool = False,
) -> SilverReport:
    """Append every bronze row missing from silver, including re-fetched articles.

    Compaction then runs on the written partitions only. Set `whole_history` when the input is the
    entire bronze table, which lets `find_missing_rows` skip a scan.
    """
    silver.recover()
    missing_df, compared_count = find_missing_rows(
        silver, bronze, whole_history=whole_history
    )
    enriched_df = to_silver(missing_df, scorer, config)
    num_tasks = _SCAN_TASKS_PER_CORE * silver.spark.sparkContext.defaultParallelism
    with temporary_settings(
        silver.spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}
    ):
        write_result = append_large_files(silver, enriched_df)
        report = SilverReport(compared_count or write_result.rows, write_result.rows)
        log.info("%s", report)
        compact_written_partitions(silver, write_result)
    return report


def load_new_articles(
    bronze: DataFrame,
    silver: Table,
    scorer: Scorer,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> SilverReport:
    """Deduplicate articles and append the first fetch of each one missing from silver.

    Duplicates share a publish date, so only silver rows with the input's dates are compared.
    """
    silver.recover()
    dates_df = prepare_lookup_table(
        bronze.select(parse_local_date("published_at").alias("publish_date")).distinct()
    )
    existing_df = join_null_safe(silver.read(), dates_df, ["publish_date"], "left_semi")

    article_key = hash_columns().alias("_article")
    deduplicated_df = first_per_group(
        bronze.select("*", article_key), ["_article"], ARRIVAL_ORDER
    )
    new_df = _read_full_rows(
        bronze,
        deduplicated_df.join(existing_df.select(article_key), "_article", "left_anti"),
    )
    report = SilverReport(
        bronze.count(), silver.append(to_silver(new_df, scorer, config)).rows
    )
    log.info("%s", report)
    return report


def find_missing_rows(
    silver: Table, bronze: DataFrame, *, whole_history: bool = False
) -> tuple[DataFrame, int]:
    """Return the bronze rows whose `row_id` isn't in silver, and the number of rows compared.

    The count covers all input rows, or is 0 if the ID range alone shows that every row is missing.
    """
    if (overlap_filter := _id_overlap_filter(silver, bronze, whole_history)) is None:
        return bronze, 0
    match_subquery = silver.read().filter(
        overlap_filter & (col("row_id") == col("offered.row_id").outer())
    )
    flagged_df = bronze.alias("offered").select(
        "row_id", "extraction_date", match_subquery.exists().alias("is_stored")
    )
    # Count after the join, in the job's final stage, so task retries aren't double-counted.
    keys_df, observation = observe_metrics(flagged_df, rows=count("*"))
    missing_df = _read_full_rows(bronze, keys_df.filter(~col("is_stored")))
    return missing_df, observation.get["rows"]


def _id_overlap_filter(
    silver: Table, bronze: DataFrame, whole_history: bool
) -> Column | None:
    """Return a filter for silver rows whose IDs may be in the input, or None if there is no overlap.

    Row IDs increase with each load, so an input of recent rows lets the scan skip older silver files.
    The ID range of the full history would prune nothing, so it isn't worth a scan to compute.
    """
    if (max_silver_id := silver.highest_id()) is None:
        return None
    if whole_history:
        in_silver_range = col("row_id") <= max_silver_id
        # `first` stops at the first task that finds a row; `isEmpty` would launch all tasks.
        return (
            in_silver_range
            if bronze.filter(in_silver_range).select("row_id").first()
            else None
        )
    min_id, max_id = bronze.agg(F.min("row_id"), F.max("row_id")).first()
    return (
        None
        if min_id is None or min_id > max_silver_id
        else col("row_id").between(min_id, max_id)
    )


def _read_full_rows(bronze: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the full bronze rows for the keys in `selected_df`.

    Selecting rows shuffles only their keys; text is read only for the matching extraction dates.
    """
    keys_df, metrics = materialize_with_metrics(
        selected_df.select("row_id", "extraction_date"),
        days=collect_set("extraction_date"),
    )
    pruned_df = bronze.filter(col("extraction_date").isin(metrics["days"]))
    return pruned_df.join(
        prepare_lookup_table(keys_df.select("row_id")), "row_id", "left_semi"
    )


def parse_extraction_date() -> Column:
    """Parse `extraction_date` as a date; null unless it is formatted exactly as yyyy-MM-dd."""
    return when(length("extraction_date") == 10, parse_local_date("extraction_date"))


def extracted_between(start_date: date, end_date: date) -> Column:
    """Return a non-null predicate for rows extracted within the inclusive date range.

    The range is also applied to the raw string column, so scans can skip files for other dates.
    """
    start_str, end_str = (lit(day).cast("string") for day in (start_date, end_date))
    in_range = parse_extraction_date().between(start_date, end_date).eqNullSafe(True)
    return col("extraction_date").between(start_str, end_str) & in_range


def backfill_keywords(
    silver: Table,
    start_date: date,
    end_date: date,
    keywords: Sequence[str],
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> None:
    """Recompute commodity mentions and impact with new keywords for an extraction date range.

    Sentiment doesn't depend on the keywords, so rows stay in their partitions, and only
    partitions containing rows in the range are rewritten.
    """
    silver.recover()
    config = replace(config, commodity_keywords=keywords)
    in_range = extracted_between(start_date, end_date)
    (partitions,) = (
        silver.read().filter(in_range).agg(silver.partitions_of_rows()).first()
    )
    affected_df = silver.read_evolved(partitions)
    recomputed_df = with_impact(
        with_commodities(affected_df.filter(in_range), config), config
    )
    silver.replace_partitions(affected_df.filter(~in_range).unionByName(recomputed_df))
