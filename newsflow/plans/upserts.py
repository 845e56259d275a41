"""Upserts into tables that hold one current row per article URL or wire story.

A key stays in the date partition of its first arrival. News is usually revised soon after
publication, so a load rewrites the most recent partitions and few others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
    struct,
)

from newsflow.functions.identity import has_url
from newsflow.functions.times import utc_date
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.sentiment import Scorer, with_sentiment
from newsflow.sources.schemas import (
    DATE,
    FLOAT,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    schema,
)
from newsflow.sources.table import Table
from newsflow.sources.wire import KILL, STORY_TEXT, get_latest_revisions
from newsflow.workspace import materialize

LATEST_ARTICLES = schema(
    url=STRING,
    row_id=LONG,
    title=STRING,
    content=STRING,
    published_at=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    fetch_count=LONG,
    topics=STRING_ARRAY,
)
WIRE_STORIES = schema(
    item_id=LONG,
    revision=INT,
    provider=STRING,
    sent_at=TIMESTAMP,
    headline=STRING,
    link=STRING,
    sentiment_polarity=FLOAT,
    sentiment_label=STRING,
)


def latest_articles_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each URL's latest version, first and last fetch time, and fetch count."""
    return Table(spark, path, schema(LATEST_ARTICLES, home_day=DATE), ["home_day"])


def upsert_articles(table: Table, bronze: DataFrame, load_id: str) -> None:
    """Upsert one load of bronze rows. Loads are idempotent and may arrive in any order."""
    fetches = bronze.filter(has_url()).withColumns(
        {
            "first_seen": col("ingestion_timestamp"),
            "last_seen": col("ingestion_timestamp"),
            "fetch_count": lit(1),
            "topics": array("topic"),
        }
    )
    updates = _with_partition_date(
        _merge_fetches_by_url(fetches, ["url"]), table, "url", col("first_seen")
    )
    keys = ["url", "home_day"]
    table.merge(
        updates,
        lambda old, new: _merge_fetches_by_url(old.unionByName(new), keys),
        load_id,
    )


def _merge_fetches_by_url(df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate to one row per URL. Associative, so raw and already merged rows can be mixed."""
    latest = F.max(struct("last_seen", "row_id", "title", "content", "published_at"))
    merged = df.groupBy(keys).agg(
        latest.alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("fetch_count").alias("fetch_count"),
        sort_array(array_distinct(flatten(collect_set("topics")))).alias("topics"),
    )
    return merged.select("*", "latest.*").drop("latest")


def wire_stories_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each wire item's latest revision.

    Kill messages are kept as tombstones, so a late message can't restore a withdrawn story.
    """
    table_schema = schema(WIRE_STORIES, message_type=STRING, home_day=DATE)
    return Table(spark, path, table_schema, ["home_day"])


def apply_wire_messages(table: Table, messages: DataFrame, scorer: Scorer) -> None:
    """Upsert a message batch. The highest revision wins, so order and duplicates don't matter."""
    scored = with_sentiment(get_latest_revisions(messages), scorer, STORY_TEXT)
    stories = scored.select("*", "story.*").select(*WIRE_STORIES.names, "message_type")
    updates = _with_partition_date(stories, table, "item_id", col("sent_at"))
    table.merge(updates, lambda old, new: get_latest_revisions(old.unionByName(new)))


def read_live_stories(table: Table) -> DataFrame:
    """Read the stories in a wire table that have not been withdrawn."""
    return table.read().filter(col("message_type") != KILL).select(WIRE_STORIES.names)


def _with_partition_date(
    updates: DataFrame, table: Table, key: str, arrival_time: Column
) -> DataFrame:
    """Add `home_day`: the stored partition for existing keys, or the arrival date for new ones.

    A semi join filters the table scan down to the keys in this load.
    """
    table.recover()
    updates = materialize(updates)
    key_partitions = table.read().select(key, "home_day")
    existing_keys = key_partitions.join(
        prepare_lookup_table(updates.select(key)), key, "left_semi"
    )
    with_partition = updates.join(existing_keys, key, "left")
    return with_partition.withColumn(
        "home_day", coalesce("home_day", utc_date(arrival_time))
    )
