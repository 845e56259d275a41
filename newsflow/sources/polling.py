"""Poll a news API for the latest articles on each topic.

Every request, including a failed one, yields one unparsed record. A load can therefore be replayed
from the landing zone without consuming API quota.
"""

import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from newsflow.sources.schemas import TIMESTAMP, INT, RESPONSES, STRING, schema
from newsflow.workspace import materialize

PAGE_SIZE = 100
# Search terms polled by default.
DEFAULT_TOPICS = ("stocks", "crypto", "commodities")
_FETCH_RESULT_SCHEMA = schema(
    topic=STRING, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

# Takes a URL and a timeout in seconds. Returns (status, body), or (None, None) without a response.
Fetch = Callable[[str, float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class FeedApi:
    """Configuration for a search endpoint and its rate limits.

    `key_variable` names the environment variable that holds the API key on the executors, which
    keeps the key out of query plans, logs and tables. Each of the `connections` waits
    `pause_seconds` after every request.
    """

    source: str
    url: str
    key_variable: str
    language: str = "en"
    page_size: int = PAGE_SIZE
    timeout_seconds: float = 30
    connections: int = 4
    pause_seconds: float = 0

    def search_url(self, topic: str) -> str:
        """Build the request URL for a topic's most recently published articles."""
        # Query parameter names follow the convention of news search APIs.
        parameters = {
            "q": topic,
            "language": self.language,
            "sortBy": "publishedAt",
            "apiKey": os.environ[self.key_variable],
            "pageSize": self.page_size,
        }
        return f"{self.url}?{urlencode(parameters)}"


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Return a GET request's status and body, or (None, None) on a timeout or connection error."""
    try:
        try:
            response = urlopen(url, timeout=timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


def poll(topics: DataFrame, api: FeedApi, fetch: Fetch = http_get) -> DataFrame:
    """Fetch one `RESPONSES` record per distinct `topic` on the executors.

    The result is materialised, so reusing it does not repeat the requests.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for topic in batch["topic"].to_pylist():
                status, body = fetch(api.search_url(topic), api.timeout_seconds)
                columns = [[topic], [datetime.now(UTC)], [status], [body]]
                yield pa.record_batch(
                    columns, schema=to_arrow_schema(_FETCH_RESULT_SCHEMA)
                )
                time.sleep(api.pause_seconds)

    distinct_topics = (
        topics.select("topic").dropna().distinct().repartition(api.connections)
    )
    responses = materialize(
        distinct_topics.mapInArrow(fetch_partition, _FETCH_RESULT_SCHEMA)
    ).withColumn("source", lit(api.source))
    with_ids = responses.withColumn(
        "response_id", xxhash64("source", "topic", "fetched_at")
    )
    return with_ids.select(RESPONSES.names)
