"""Ordinary least squares for a small number of features.

A fit needs only sums of products. These are additive across groups and windows, so any number of
models, such as one per week over an expanding window, can be fitted in one pass over the examples.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pandas_udf, zeroifnull

from newsflow.operators.rows import select_without_pushdown

# Relative residual variation at or below which a variable is treated as constant or collinear.
_SINGULARITY_TOLERANCE = 1e-11


def compute_product_sums(
    examples: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Sum the pairwise products of 1, the features and the target per group, as `sum_i_j`."""
    terms = [lit(1.0), *(col(name).cast("double") for name in (*features, target))]
    indices = _upper_triangle_indices(len(terms))
    return examples.groupBy(*keys).agg(
        *(F.sum(terms[i] * terms[j]).alias(name) for name, (i, j) in indices.items())
    )


def solve_normal_equations(product_sums: DataFrame, feature_count: int) -> DataFrame:
    """Replace each row's product sums with `example_count`, `weights` and `r_squared`.

    `weights` lists the intercept first. Both `weights` and `r_squared` are null if the solution is
    not unique; `r_squared` is also null if the target is constant.
    """
    matrix_size = feature_count + 2

    def fit(sums: np.ndarray) -> tuple[list[float] | None, float | None]:
        upper = np.zeros((matrix_size, matrix_size))
        upper[np.triu_indices(matrix_size)] = sums
        products = upper + np.triu(upper, 1).T
        gram = products[:-1, :-1]
        xty = products[:-1, -1]
        yty = products[-1, -1]
        if not np.isfinite(products).all() or not gram.diagonal().all():
            return None, None
        scale = np.sqrt(gram.diagonal())
        scaled_gram = gram / np.outer(scale, scale)
        if np.linalg.eigvalsh(scaled_gram)[0] <= _SINGULARITY_TOLERANCE:
            return None, None
        weights = np.linalg.solve(scaled_gram, xty / scale) / scale
        ss_total = yty - xty[0] ** 2 / gram[0, 0]
        has_variance = ss_total > yty * _SINGULARITY_TOLERANCE
        return weights.tolist(), (
            1 - (yty - weights @ xty) / ss_total if has_variance else None
        )

    @pandas_udf("weights array<double>, r_squared double")
    def fit_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit, batch), columns=["weights", "r_squared"])

    sum_cols = list(_upper_triangle_indices(matrix_size))
    fitted = select_without_pushdown(
        product_sums,
        *product_sums.drop(*sum_cols).columns,
        zeroifnull(sum_cols[0]).cast("long").alias("example_count"),
        fit_batch(array(*sum_cols)).alias("fit"),
    )
    return fitted.select("*", "fit.*").drop("fit")


def _upper_triangle_indices(size: int) -> dict[str, tuple[int, int]]:
    """Map each `sum_i_j` column to its index in the matrix's upper triangle, in row-major order."""
    return {
        f"sum_{i}_{j}": (i, j) for i, j in combinations_with_replacement(range(size), 2)
    }
