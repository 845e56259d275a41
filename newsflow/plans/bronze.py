"""Bronze layer: one raw row per article fetch."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if

from newsflow.functions.times import utc_date
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.rows import with_run_timestamp, with_surrogate_ids
from newsflow.sources.landing import OUTCOMES, explode_articles, parse_responses
from newsflow.sources.schemas import (
    BRONZE,
    BRONZE_PARTITIONS,
    BOOLEAN,
    LANDING_ORIGIN,
    STRING,
    schema,
)
from newsflow.sources.table import Table
from newsflow.workspace import observe_metrics

log = logging.getLogger(__name__)

# Bronze metadata key for the extraction dates that have gained rows since the last silver load.
PENDING_SILVER_DAYS = "days-for-silver"


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the bronze table at `path`."""
    return Table(spark, path, BRONZE, BRONZE_PARTITIONS, id_column="row_id")


@dataclass(frozen=True)
class BronzeReport:
    """Article counts for one load, and outcome counts for the responses not already in bronze."""

    responses_by_outcome: dict[str, int]
    articles_by_topic: dict[str, int]
    articles_loaded: int


class BronzeLoader:
    """Appends articles from landed responses to bronze, assigning each a unique `row_id`.

    Invalid responses are counted and skipped. Already loaded responses are filtered out before
    parsing, so reruns are idempotent and cheap; the same article in a different response is a new
    fetch and is kept. `extra_texts` and `extra_flags` name additional string and boolean article
    fields, which are added as columns without rewriting existing files.
    """

    def __init__(
        self,
        bronze: Table,
        extra_texts: Sequence[str] = (),
        extra_flags: Sequence[str] = (),
    ):
        self._bronze = bronze
        self._extras = (extra_texts, extra_flags)

    def read(self) -> DataFrame:
        """Read bronze with every column this loader writes; new columns are null in older rows."""
        string_fields, boolean_fields = self._extras
        extra_columns = dict.fromkeys(string_fields, STRING) | dict.fromkeys(
            boolean_fields, BOOLEAN
        )
        return self._bronze.read(schema(LANDING_ORIGIN, **extra_columns))

    def load(
        self, responses: DataFrame, loaded_at: datetime | None = None
    ) -> BronzeReport:
        """Load a batch of responses. Nothing is written if it contains no new articles."""
        self._bronze.recover()
        parsed_df, observation = observe_metrics(
            parse_responses(self._not_yet_loaded(responses), *self._extras),
            days=_collect_fetch_dates(),
            **{name: count_if(col("outcome") == name) for name in OUTCOMES},
        )
        new_df, _ = with_surrogate_ids(
            explode_articles(parsed_df), "row_id", self._bronze.highest_id() or 0
        )
        outcome_counts = observation.get
        fetch_dates = outcome_counts.pop("days")

        topic_counts = dict(sorted(new_df.groupBy("topic").count().collect()))
        if topic_counts:
            if (
                pending_dates := self._bronze.folder.read_note(PENDING_SILVER_DAYS)
            ) is not None:
                self._bronze.folder.write_note(
                    PENDING_SILVER_DAYS, sorted({*pending_dates, *fetch_dates})
                )
            self._bronze.append(with_run_timestamp(new_df, "ingestion", loaded_at))

        report = BronzeReport(outcome_counts, topic_counts, sum(topic_counts.values()))
        log.info("%s", report)
        return report

    def _not_yet_loaded(self, responses: DataFrame) -> DataFrame:
        """Filter out responses that are already in bronze.

        A response's articles are written to a single file, so it is never partially loaded.
        """
        if LANDING_ORIGIN["response_id"] not in self._bronze.added_columns():
            return responses
        (fetch_dates,) = responses.agg(_collect_fetch_dates()).first()
        existing_df = self.read().filter(col("extraction_date").isin(fetch_dates))
        loaded_ids_df = prepare_lookup_table(
            existing_df.select("response_id").distinct()
        )
        return responses.join(loaded_ids_df, "response_id", "left_anti")


def _collect_fetch_dates() -> Column:
    return collect_set(utc_date("fetched_at").cast("string"))
