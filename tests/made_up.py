"""Builders for small test DataFrames. All articles, feeds and prices are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsflow.sources import schemas

MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
SENTIMENT_LEXICON = {
    "good": (700, 600),
    "superb": (900, 1000),
    "fair": (100, 200),
    "flat": (0, 300),
    "dull": (-100, 400),
    "bad": (-500, 800),
}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after `MONDAY` (midnight UTC)."""
    return MONDAY + timedelta(hours=hours)


def day(days: int) -> date:
    """Return the date `days` days after `MONDAY`."""
    return at(24 * days).date()


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def lexicon(spark: SparkSession) -> DataFrame:
    return frame(
        spark,
        schemas.LEXICON,
        [(word, *scores) for word, scores in SENTIMENT_LEXICON.items()],
    )


def article(
    row_id: int, title: str | None = None, hour: float = 0, **overrides
) -> dict:
    """Build a bronze row that was published, extracted and ingested at `hour`."""
    return {
        "row_id": row_id,
        "source": "api",
        "topic": "gold",
        "title": title,
        "url": f"https://news.example/{row_id}",
        "published_at": at(hour).isoformat(),
        "extracted_at": at(hour).isoformat(),
        "extraction_date": at(hour).date().isoformat(),
        "ingestion_timestamp": at(hour),
        "ingestion_date": at(hour).date(),
    } | overrides


def bronze(spark: SparkSession, *articles: dict) -> DataFrame:
    return frame(spark, schemas.BRONZE, list(articles))


def news(row_id: int, hour: float, polarity: float, *tickers: str, **overrides) -> dict:
    """Build a silver row with the given polarity and tickers, published and ingested at `hour`."""
    label = (
        "positive" if polarity > 0.1 else "negative" if polarity < -0.1 else "neutral"
    )
    return article(row_id, f"title {row_id}", hour) | {
        "clean_title": f"title {row_id}",
        "sentiment_polarity": polarity,
        "sentiment_subjectivity": 0.5,
        "sentiment_label": label,
        "mentioned_commodities": [],
        "mentioned_tickers": list(tickers),
        "impact_score": 1.0,
        "publish_timestamp": at(hour),
        "publish_date": at(hour).date(),
        **overrides,
    }


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.SILVER, list(rows))


def make_api_response(
    response_id: int, *articles: object, hour: float = 0, **overrides
) -> dict:
    """Build a successful API response containing the given articles."""
    return {
        "response_id": response_id,
        "source": "api",
        "topic": "gold",
        "fetched_at": at(hour),
        "http_status": 200,
        "body": json.dumps({"status": "ok", "articles": articles}, indent=1),
    } | overrides


def responses(spark: SparkSession, *records: dict) -> DataFrame:
    return frame(spark, schemas.RESPONSES, list(records))


def make_wire_message(
    item_id: int, revision: int, headline: str | None, hour: float = 0, **overrides
) -> dict:
    """Build a newswire message: a publish if it has a headline, otherwise a kill (retraction)."""
    story = {"headline": headline, "link": f"https://wire.example/{item_id}"}
    return {
        "item_id": item_id,
        "revision": revision,
        "message_type": "publish" if headline else "kill",
        "provider": "wire",
        "sent_at": at(hour),
        "story": story if headline else None,
    } | overrides


def make_tick(tick_id: int, hour: float, price: float | None, **overrides) -> dict:
    return {
        "tick_id": tick_id,
        "symbol": "XQGOL",
        "traded_at": at(hour),
        "price": price,
        "quantity": 10,
    } | overrides
