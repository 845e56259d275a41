"""Table jobs exposed as queries: each runs on a data folder and returns the table it wrote.

Every call writes to a new folder in the shared workspace and leaves the data folder untouched.
"""

import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    countDistinct,
    date_sub,
    desc,
    length,
    lit,
    size,
    zeroifnull,
)

from newsflow.functions.mentions import EXTENDED_COMMODITY_KEYWORDS
from newsflow.functions.times import month_start, utc_date
from newsflow.inputs import InputReader
from newsflow.plans import (
    compaction,
    daily_merge,
    feeds,
    gold,
    silver,
    upserts,
    validation,
)
from newsflow.plans.bronze import BronzeLoader, bronze_table
from newsflow.plans.full_load import Warehouse, bronze_to_silver
from newsflow.plans.revisions import build_revision_history
from newsflow.session import temporary_settings
from newsflow.sources.schemas import (
    BRONZE,
    DATE,
    BOOLEAN,
    INT,
    LANDING_ORIGIN,
    STRING,
    schema,
)
from newsflow.sources.table import Table
from newsflow.streaming.layers import start_silver
from newsflow.streaming.runtime import StreamConfig, bronze_stream
from newsflow.workspace import materialize, new_work_folder

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_EVOLVED_SCHEMA = schema(LANDING_ORIGIN, section=STRING, paywalled=BOOLEAN)
_EVOLVED_OUTPUT_COLUMNS = [
    *LANDING_ORIGIN.names,
    *("topic", "title", "url", "extraction_date", "section", "paywalled"),
]


def silver_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every bronze row and write it to silver."""
    return _build_silver_warehouse(spark, data_dir).silver.read()


def gold_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sentiment, label counts and impact per day and topic."""
    return _build_and_read_gold(spark, data_dir, "gold_daily_sentiment").orderBy(
        "publish_date", "topic"
    )


def gold_commodity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mentions, sentiment and impact per commodity and day."""
    return _build_and_read_gold(spark, data_dir, "gold_commodity_analysis").orderBy(
        desc("mention_count")
    )


def gold_high_impact_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct headlines among the 100 highest-impact articles."""
    return _build_and_read_gold(spark, data_dir, "gold_high_impact_articles")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all gold tables, overwrite them with a second refresh, and summarize their contents."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    for _ in range(2):
        gold.refresh_gold(warehouse.silver, warehouse.gold)
    return _summarize_tables(
        {name: table.read() for name, table in warehouse.gold.items()}
    )


def named_tables_run(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Load two batches into catalog tables stage by stage, summarizing the tables after each.

    The tables are created in the schema `name`, which defaults to a newly generated one.
    """
    inputs = InputReader(spark, data_dir)
    schema_name = name or f"news_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"), schema_name)
    articles_df = inputs["raw_articles"]
    is_history = _before_last_week(inputs)
    summaries = []
    # By default, reading a catalog table launches one task per partition just to list files.
    listing_settings = {
        _LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    for load_number, load_filter in enumerate([is_history, ~is_history], start=1):
        warehouse.bronze.append_once(
            articles_df.filter(load_filter), ["row_id"], str(load_number)
        )
        bronze_to_silver(warehouse, inputs.scorer)
        gold.refresh_gold(warehouse.silver, warehouse.gold)
        catalog_dfs = {
            key: spark.table(table.name) for key, table in warehouse.tables.items()
        }
        summary_df = _summarize_tables(catalog_dfs).select(
            lit(load_number).alias("load_number"), "*"
        )
        with temporary_settings(spark, listing_settings):
            summaries.append(materialize(summary_df))
    return reduce(DataFrame.union, summaries)


def incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new articles incrementally: the history, all of bronze, then a rerun that is a no-op."""
    inputs = InputReader(spark, data_dir)
    table = silver.silver_table(spark, new_work_folder(spark, "silver"))
    articles_df = inputs.articles
    history_df = articles_df.filter(_before_last_week(inputs))
    for load_number, source_df in enumerate(
        [history_df, articles_df, articles_df], start=1
    ):
        batch_df = source_df.withColumn("load_number", lit(load_number))
        silver.load_new_articles(batch_df, table, inputs.scorer)
    return table.read(schema(load_number=INT)).select(
        "row_id",
        "source",
        "topic",
        "url",
        "title",
        "published_at",
        "publish_date",
        "sentiment_label",
        "sentiment_polarity",
        "impact_score",
        "load_number",
    )


def incremental_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical daily sentiment, merge in the last week, and report each row's merge action."""
    inputs = InputReader(spark, data_dir)
    table = daily_merge.merged_daily_table(
        spark, new_work_folder(spark, "daily-sentiment")
    )
    is_history = _before_last_week(inputs)
    daily_merge.merge_daily_sentiment(
        table, inputs.silver.filter(is_history), "history"
    )
    daily_merge.merge_daily_sentiment(
        table, inputs.silver.filter(~is_history), "last-week"
    )
    action = daily_merge.merge_action("last-week").alias("merge_action")
    return table.read().select(*gold.DAILY_SENTIMENT.names, action)


def silver_keyword_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then backfill its last 30 days with the extended commodity keywords."""
    table = _build_silver_warehouse(spark, data_dir).silver
    latest_date = F.max(silver.parse_extraction_date())
    date_range = table.read().agg(date_sub(latest_date, 29), latest_date).first()
    silver.backfill_keywords(table, *date_range, EXTENDED_COMMODITY_KEYWORDS)
    return table.read().select(
        "row_id",
        "extraction_date",
        "mentioned_commodities",
        "commodity_count",
        "impact_score",
        silver.extracted_between(*date_range).alias("reprocessed"),
    )


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each source to silver separately, compact the table, and return partition statistics."""
    inputs = InputReader(spark, data_dir)
    table = silver.silver_table(spark, new_work_folder(spark, "silver"))
    now = datetime.now(UTC)
    for (source,) in inputs["raw_articles"].select("source").distinct().collect():
        source_df = inputs.articles.filter(col("source") == source)
        table.append(silver.to_silver(source_df, inputs.scorer, moment=now))

    partition_keys = ["topic", "sentiment_label"]

    def get_file_counts(alias: str) -> DataFrame:
        return compaction.get_partition_sizes(table).select(
            *partition_keys, col("files").alias(alias)
        )

    files_before_df = materialize(get_file_counts("files_before"))
    compaction.compact(table)
    grouped = table.read().groupBy(partition_keys)
    stats_df = grouped.agg(
        count("*").alias("row_count"),
        countDistinct("url").alias("distinct_urls"),
        F.sum(length("clean_content")).alias("content_chars"),
        F.sum("impact_score").alias("total_impact"),
    )
    return stats_df.join(files_before_df, partition_keys).join(
        get_file_counts("files_after"), partition_keys
    )


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid bronze rows, quarantine invalid ones, and return each row's validation result."""
    folder = new_work_folder(spark, "validation")
    accepted_table = Table(spark, f"{folder}/accepted", BRONZE)
    quarantine_table = Table(spark, f"{folder}/quarantine", validation.QUARANTINE)
    raw_df = spark.read.parquet(InputReader(spark, data_dir).path("raw_articles"))
    validation.validate_and_quarantine(raw_df, accepted_table, quarantine_table)
    results_df = (
        accepted_table.read()
        .withColumn("problems", array())
        .unionByName(quarantine_table.read())
    )
    return results_df.select(
        "row_id", (size("problems") == 0).alias("accepted"), "problems"
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, adding two fields for the last two days, and read it with the evolved schema."""
    table = bronze_table(spark, new_work_folder(spark, "bronze"))
    for loader, responses_df in _schema_evolution_loads(
        InputReader(spark, data_dir), table
    ):
        loader.load(responses_df)
    return table.read(_EVOLVED_SCHEMA).select(_EVOLVED_OUTPUT_COLUMNS)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate new bronze columns to two silver tables, one batch and one streaming."""
    inputs = InputReader(spark, data_dir)
    folder = new_work_folder(spark, "warehouse")
    warehouse = Warehouse(spark, folder)
    streaming_table = silver.silver_table(spark, f"{folder}/streamed_silver")
    stream_config = StreamConfig(f"{folder}/checkpoint")
    for loader, responses_df in _schema_evolution_loads(inputs, warehouse.bronze):
        loader.load(responses_df)
        bronze_to_silver(warehouse, inputs.scorer)
        bronze_stream_df = bronze_stream(spark, warehouse.bronze.path)
        start_silver(
            bronze_stream_df, streaming_table, inputs.scorer, stream_config
        ).awaitTermination()

    output_columns = [
        *_EVOLVED_OUTPUT_COLUMNS,
        "sentiment_label",
        "impact_score",
        "publish_date",
    ]
    batch_result_df, stream_result_df = (
        table.read(_EVOLVED_SCHEMA).select(
            lit(mode).alias("load_mode"), *output_columns
        )
        for mode, table in (("batch", warehouse.silver), ("stream", streaming_table))
    )
    return batch_result_df.union(stream_result_df)


def multi_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write polled articles and live wire stories to one table."""
    inputs = InputReader(spark, data_dir)
    table = Table(spark, new_work_folder(spark, "all-feeds"), feeds.ALL_FEEDS)
    table.overwrite(feeds.union_feeds(inputs["raw_articles"], inputs["wire_items"]))
    return table.read()


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze month by month into a table with the latest version of each URL."""
    bronze_df = InputReader(spark, data_dir)["raw_articles"]
    table = upserts.latest_articles_table(
        spark, new_work_folder(spark, "latest-articles")
    )
    for month, batch_df in _split_into_monthly_loads(bronze_df, "ingestion_date"):
        upserts.upsert_articles(table, batch_df, load_id=month)
    return table.read().select(upserts.LATEST_ARTICLES.names)


def wire_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge wire messages month by month into a table of live, scored stories."""
    inputs = InputReader(spark, data_dir)
    table = upserts.wire_stories_table(spark, new_work_folder(spark, "wire-stories"))
    for _, messages_df in _split_into_monthly_loads(inputs["wire_items"], "sent_at"):
        upserts.apply_wire_messages(table, messages_df, inputs.scorer)
    return upserts.read_live_stories(table)


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's text versions with their validity intervals."""
    return build_revision_history(InputReader(spark, data_dir).articles)


def _build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    silver.load_silver(inputs.articles, warehouse.silver, inputs.scorer)
    return warehouse


def _build_and_read_gold(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    warehouse = _build_silver_warehouse(spark, data_dir)
    gold.refresh_gold(warehouse.silver, {table_name: warehouse.gold[table_name]})
    return warehouse.gold[table_name].read()


def _summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per warehouse table with its row count, article coverage and date range."""
    coverage_aggs = {
        "bronze": countDistinct("row_id"),
        "silver": countDistinct("row_id"),
        "gold_daily_sentiment": F.sum("article_count"),
        "gold_commodity_analysis": F.sum("mention_count"),
        "gold_high_impact_articles": count("*"),
    }

    def summarize_table(name: str) -> DataFrame:
        date_column = "ingestion_date" if name == "bronze" else "publish_date"
        return tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(coverage_aggs[name]).alias("articles_covered"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables))


def _schema_evolution_loads(
    inputs: InputReader, bronze: Table
) -> Iterator[tuple[BronzeLoader, DataFrame]]:
    """Yield two (loader, responses) pairs; the second covers the last two days and adds two fields."""
    responses_df = inputs.spread("api_responses")
    fetch_date = utc_date("fetched_at")
    is_recent = (
        fetch_date >= responses_df.agg(date_sub(F.max(fetch_date), 1)).first()[0]
    )
    yield BronzeLoader(bronze), responses_df.filter(~is_recent)
    yield BronzeLoader(bronze, ["section"], ["paywalled"]), responses_df.filter(
        is_recent
    )


def _before_last_week(inputs: InputReader) -> Column:
    """Return a predicate for rows ingested at least seven days before the latest ingestion date."""
    cutoff = inputs["raw_articles"].agg(date_sub(F.max("ingestion_date"), 7)).first()[0]
    return col("ingestion_date") <= cutoff


def _split_into_monthly_loads(
    df: DataFrame, column: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (load ID, DataFrame) pair for each UTC month of a date or timestamp column.

    Each load uses a range filter to allow predicate pushdown.
    """
    is_date = df.schema[column].dataType == DATE
    month = month_start(column if is_date else utc_date(column))
    for bounds in sorted(df.select(month, add_months(month, 1)).distinct().collect()):
        start, end = (
            bounds
            if is_date
            else (datetime.combine(day, time(), UTC) for day in bounds)
        )
        yield str(bounds[0]), df.filter((col(column) >= start) & (col(column) < end))
