"""Exact quantiles of groups that are too large for one task.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module instead
uses an approximate sketch to split the values into bands. Exact counts then identify the narrow
band containing each target rank, and only that band is sorted. Sketch accuracy affects
performance, not correctness.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, percentile_approx

from newsflow.operators.joins import prepare_lookup_table, join_null_safe

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named quantiles and additional `aggregates` of each group's non-null values.

    Quantile q is interpolated linearly at position q * (n - 1) of the ascending values. `rows` is
    scanned three times and never shuffled, so materialise it if it is expensive to compute.
    """
    value_col = col(value)
    values = rows.select(*keys, value_col.cast("double")).filter(value_col.isNotNull())

    margins = (-2 / SKETCH_ACCURACY, 2 / SKETCH_ACCURACY)
    probabilities = [
        min(max(q + margin, 0.0), 1.0) for q in quantiles.values() for margin in margins
    ]
    boundaries = percentile_approx(value, probabilities, SKETCH_ACCURACY).alias("_cuts")
    summary = prepare_lookup_table(values.groupBy(*keys).agg(boundaries, *aggregates))
    band = sum(
        (value_col > col("_cuts")[i]).cast("int") for i in range(len(probabilities))
    )
    with_boundaries = join_null_safe(
        values, summary.select(*keys, "_cuts"), keys, "inner"
    )
    banded = with_boundaries.select(*keys, value, band.alias("_band"))

    group_window = Window.partitionBy(*keys)
    band_counts = _count_by_keys(banded, [*keys, "_band"]).withColumns(
        {
            "_total": F.sum("_count").over(group_window),
            "_before": F.sum("_count").over(group_window.orderBy("_band"))
            - col("_count"),
        }
    )
    target_bands = band_counts.filter(
        sum(map(_interpolation_weight, quantiles.values())) > 0
    ).drop("_count")

    band_window = Window.partitionBy(*keys, "_band").orderBy(value)
    candidates = join_null_safe(
        banded, prepare_lookup_table(target_bands), [*keys, "_band"], "inner"
    )
    ranked = _count_by_keys(candidates, candidates.columns).withColumn(
        "_before", col("_before") + F.sum("_count").over(band_window) - col("_count")
    )
    interpolated = ranked.groupBy(*keys).agg(
        *(
            F.sum(value_col * _interpolation_weight(q)).alias(name)
            for name, q in quantiles.items()
        )
    )
    return join_null_safe(interpolated, summary.drop("_cuts"), keys, "inner")


def _count_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("_count"))


def _interpolation_weight(q: float) -> Column:
    """Return the weight of a range of ranks: its overlap with [position, position + 1)."""
    start = col("_before") - (col("_total") - 1) * q
    overlap = least(start + col("_count"), lit(1.0)) - greatest(start, lit(0.0))
    return greatest(overlap, lit(0.0))
