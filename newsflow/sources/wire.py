"""The newswire feed format: push messages that publish, correct or retract (kill) a story."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    desc,
    explode_outer,
    lower,
    size,
    timestamp_millis,
    transform,
    trim,
    when,
)

from newsflow.functions.times import format_utc
from newsflow.operators.ranking import first_per_group
from newsflow.sources.schemas import ARTICLE

KILL = "kill"
UNTAGGED = "untagged"
# Story fields that map to an article's title, description and content.
STORY_TEXT = ("story.headline", "story.summary", "story.body")

_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def get_latest_revisions(messages: DataFrame) -> DataFrame:
    """Deduplicate items by highest revision, as sender clocks and arrival order are unreliable."""
    return first_per_group(messages, ["item_id"], [desc("revision")])


def live_stories(messages: DataFrame) -> DataFrame:
    """Return each item's latest revision, excluding items whose latest revision is a kill."""
    return get_latest_revisions(messages).filter(col("message_type") != KILL)


def subject_tags() -> Column:
    """Return a message's distinct `subjects`, lowercased and trimmed. The result is never null."""
    normalized_tags = transform(array_compact("subjects"), lambda tag: trim(lower(tag)))
    return coalesce(array_distinct(normalized_tags), array())


def wire_articles(messages: DataFrame) -> DataFrame:
    """Map live stories to `item_id`, `revision` and the article columns, with one row per tag."""
    title, description, content = map(col, STORY_TEXT)
    bylines = array_compact("bylines")
    published_ms = col("published_ms")
    is_in_range = published_ms.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    published_at = timestamp_millis(when(is_in_range, published_ms))
    mapped = live_stories(messages).withColumns(
        {
            "source": col("provider"),
            "title": title,
            "description": description,
            "content": content,
            "url": col("story.link"),
            "author": when(size(bylines) > 0, array_join(bylines, ", ")),
            "published_at": format_utc(published_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        }
    )
    tagged = mapped.withColumn("topic", explode_outer(array_remove(subject_tags(), "")))
    return tagged.fillna({"topic": UNTAGGED}).select(
        "item_id", "revision", *ARTICLE.names
    )
