"""Article deduplication keys and outlet extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
)

# Feeds provide no article ID, so these columns form the natural key for deduplication.
IDENTITY_COLUMNS = ("source", "topic", "url", "title", "published_at")
TEXT_FIELDS = ("title", "description", "content")
ARRIVAL_ORDER = ("ingestion_timestamp", "row_id")


def hash_columns(columns: Sequence[str] = IDENTITY_COLUMNS) -> Column:
    """Return a null-safe 32-byte hash key of the columns. Null and empty strings hash differently.

    The key replaces long strings in shuffles and streaming state.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))


def has_url() -> Column:
    """Return a predicate for rows whose `url` is neither null nor empty."""
    return col("url") != ""


def outlet() -> Column:
    """Extract the lowercase host from `url` without a leading "www."; null if not HTTP(S)."""
    host = regexp_extract(lower("url"), r"\Ahttps?://(?:www\.)?([^/:?#]*)", 1)
    return nullif(host, lit(""))
