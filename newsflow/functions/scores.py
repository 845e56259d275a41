"""Sentiment labels, the impact score, and related aggregate expressions for reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from newsflow.functions.values import ColumnOrName, as_column

LABELS = ("positive", "negative", "neutral")
# Absolute polarity must be strictly greater than this to be labelled positive or negative.
NEUTRAL_BAND = 0.1
# Articles with an impact score at or above this are considered potentially market-moving.
ALERT_THRESHOLD = 2.5


@dataclass(frozen=True)
class ImpactWeights:
    """Coefficients of the impact score: an intercept (`base`) and one weight per feature."""

    base: float = 0.7
    abs_polarity: float = 2.0
    commodity_count: float = 0.3
    ticker_count: float = 0.1


DEFAULT_IMPACT_WEIGHTS = ImpactWeights()


def impact_features() -> dict[str, Column]:
    """Return the feature expression for each impact weight, in summation order."""
    return {
        "abs_polarity": F.abs(col("sentiment_polarity").cast("double")),
        "commodity_count": col("commodity_count").cast("double"),
        "ticker_count": col("ticker_count").cast("double"),
    }


def impact_score(weights: ImpactWeights = DEFAULT_IMPACT_WEIGHTS) -> Column:
    """Estimate an article's market impact from its sentiment strength and mention counts."""
    terms = (
        feature * getattr(weights, name) for name, feature in impact_features().items()
    )
    return sum(terms, start=lit(float(weights.base)))


def classify_by_threshold(
    value: Column, labels: tuple, threshold: float | Column = NEUTRAL_BAND
) -> Column:
    """Return the first label above `threshold`, the second below `-threshold`, else the third.

    Null values get the third label.
    """
    above, below, within = labels
    return (
        when(value > threshold, above).when(value < -threshold, below).otherwise(within)
    )


def sentiment_label(polarity: ColumnOrName) -> Column:
    """Label a double-precision polarity. A 32-bit 0.1 would incorrectly exceed the threshold."""
    return classify_by_threshold(as_column(polarity), LABELS)


def round_score(score: ColumnOrName) -> Column:
    """Round to six decimals so that floating-point noise doesn't affect rankings or thresholds."""
    return F.round(score, 6)


def impact_sort_order() -> list[Column]:
    """Return the sort order for all impact rankings: score descending, then `row_id` ascending."""
    return [round_score("impact_score").desc(), col("row_id").asc()]


def impact_sort_struct(*payload_columns: str) -> Column:
    """Return a struct, with the payload columns, whose min is first in `impact_sort_order`."""
    return struct(
        (-round_score("impact_score")).alias("order"), "row_id", *payload_columns
    )


def label_counts(labels: tuple[str, ...] = LABELS) -> list[Column]:
    """Return one count aggregate per label: `positive_count`, `negative_count` and so on."""
    label = col("sentiment_label")
    return [count_if(label == name).alias(f"{name}_count") for name in labels]


def count_and_sentiment_aggs(count_alias: str = "article_count") -> list[Column]:
    """Return the row count and `avg_sentiment` aggregates used by most reports."""
    return [
        count("*").alias(count_alias),
        avg("sentiment_polarity").alias("avg_sentiment"),
    ]


def pooled_mean(mean_column: str, count_column: str) -> Column:
    """Combine partial means into an overall mean, weighted by their row counts."""
    return try_divide(
        F.sum(col(mean_column) * col(count_column)), F.sum(count_column)
    ).alias(mean_column)
