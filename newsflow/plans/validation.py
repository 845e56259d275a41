"""Validate bronze rows and quarantine the invalid ones with their validation errors."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    size,
    when,
)

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.text import has_letter_or_number, null_to_empty
from newsflow.functions.times import parse_timestamp
from newsflow.operators.rows import select_without_pushdown
from newsflow.sources.schemas import BRONZE, STRING_ARRAY, require_schema, schema
from newsflow.sources.table import Table
from newsflow.workspace import observe_metrics

log = logging.getLogger(__name__)

QUARANTINE = schema(BRONZE, problems=STRING_ARRAY)


def _rules() -> dict[str, Column]:
    """Return the failure condition of each validation rule, in reporting order."""
    has_title, has_description, has_content = map(has_letter_or_number, TEXT_FIELDS)
    raw_published = col("published_at")
    parsed_published = col("_published")
    return {
        "no_text": ~(has_title | has_description | has_content),
        "bad_url": ~null_to_empty("url").rlike(r"(?i)\Ahttps?://"),
        "missing_date": raw_published.isNull(),
        "bad_date": raw_published.isNotNull() & parsed_published.isNull(),
        "future_date": parsed_published > col("ingestion_timestamp"),
    }


def with_validation_errors(bronze: DataFrame) -> DataFrame:
    """Add `problems`, an array of the rule names that the row fails; empty for a valid row."""
    failed_rules = array(
        *(when(condition, name) for name, condition in _rules().items())
    )
    parsed = bronze.withColumn("_published", parse_timestamp("published_at"))
    return select_without_pushdown(
        parsed, *bronze.columns, array_compact(failed_rules).alias("problems")
    )


def validate_and_quarantine(
    bronze: DataFrame, accepted: Table, quarantine: Table
) -> dict[str, int]:
    """Write each row to exactly one of the two tables and return the failure count per rule."""
    require_schema(bronze, BRONZE)
    validated = with_validation_errors(bronze)
    is_valid = size("problems") == 0
    error_counts = {
        name: count_if(array_contains("problems", name)) for name in _rules()
    }
    observed, observation = observe_metrics(validated, **error_counts)

    accepted.overwrite(validated.filter(is_valid).drop("problems"))
    quarantine.overwrite(observed.filter(~is_valid))
    log.info("problems in bronze: %s", observation.get)
    return observation.get
