"""Linear regression models of price moves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_date

from newsflow.functions.scores import (
    DEFAULT_IMPACT_WEIGHTS,
    ImpactWeights,
    impact_features,
)
from newsflow.functions.times import week_start
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.regression import compute_product_sums, solve_normal_equations
from newsflow.workspace import materialize


def fit_impact_weights(
    reactions: DataFrame, current_weights: ImpactWeights = DEFAULT_IMPACT_WEIGHTS
) -> DataFrame:
    """Fit the impact weights to the absolute 24-hour return, in percent, by least squares.

    `reactions` contains silver rows with `return_24h`. The result has one row per term of the
    score; `fitted_weight` is null if the regression has no unique solution.
    """
    features = impact_features()
    examples = reactions.dropna(subset="return_24h").withColumns(
        {**features, "move": 100 * F.abs("return_24h")}
    )
    model = solve_normal_equations(
        compute_product_sums(examples, [], list(features), "move"), len(features)
    )
    term_structs = [
        struct(
            lit(term).alias("term"),
            lit(float(getattr(current_weights, term))).alias("current_weight"),
            col("weights")[i].alias("fitted_weight"),
        )
        for i, term in enumerate(["base", *features])
    ]
    return model.select(inline(array(*term_structs)), "example_count", "r_squared")


def forecast_returns_walk_forward(
    closes: DataFrame, min_examples: int = 30
) -> DataFrame:
    """Forecast each bar's next return from its sentiment and daily return, refitting weekly.

    `closes` comes from `markets.backtest.sentiment_at_closes`. Each week's model is shared by all
    topics and, to avoid look-ahead bias, is trained only on returns known before that Monday.
    """
    features = ["sentiment", "daily_return"]
    examples = materialize(closes.dropna(subset=features))
    forecast_inputs = examples.withColumn("week", week_start("bar_date"))
    weekly_sums = compute_product_sums(
        examples.withColumn("week", week_start("next_bar_date")),
        ["week"],
        features,
        "next_return",
    )
    # The unpartitioned window stays small: at most two rows per calendar week.
    prior_weeks = Window.orderBy(unix_date("week")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    training_sums = (
        weekly_sums.unionByName(
            forecast_inputs.select("week", lit(True).alias("is_due")).distinct(), True
        )
        .withColumns(
            {
                name: F.sum(name).over(prior_weeks)
                for name in weekly_sums.drop("week").columns
            }
        )
        .filter("is_due")
    )
    weights = col("weights")
    train_count = col("example_count")
    models = solve_normal_equations(training_sums, len(features)).filter(
        weights.isNotNull() & (train_count >= min_examples)
    )
    terms = (weights[i] * col(name) for i, name in enumerate(features, start=1))
    return forecast_inputs.join(prepare_lookup_table(models), "week").select(
        "topic",
        "bar_date",
        train_count.alias("train_count"),
        sum(terms, start=weights[0]).alias("predicted_return"),
        col("next_return").alias("actual_return"),
    )
