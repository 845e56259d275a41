"""A naive Bayes text classifier with feature hashing, stored as a table of weights.

Training is a single counting pass. Hashing bounds the model size regardless of the vocabulary, so
the model is shipped in the task closure and each row is scored without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    col,
    collect_list,
    exp,
    explode,
    get,
    lit,
    log,
    map_from_entries,
    pmod,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from newsflow.functions.text import null_to_empty, tokens
from newsflow.functions.values import constant
from newsflow.workspace import materialize

NUM_FEATURES = 2**20
# Weights are fixed-point log-odds (integer millionths), so sums don't depend on addition order.
_SCALE = 1_000_000


@dataclass(frozen=True)
class TextClassifier:
    """A trained model: `labels`, their log `priors`, and per-label weights of selected `features`."""

    labels: list[str]
    priors: list[int]
    features: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text: Column,
        label_col: str,
        smoothing: float = 4.0,
        min_chi_square: float = 3.0,
    ) -> "TextClassifier":
        """Train on word-label co-occurrence counts, counting each word once per example.

        A word is selected if its chi-square statistic against the labels is at least
        `min_chi_square` per degree of freedom. Without feature selection, noise from the many
        uninformative words would outweigh the few informative ones.
        """
        label = col(label_col).alias("label")
        occurrences = train_df.select(
            label, explode(_hashed_features(text)).alias("feature")
        )
        counts = materialize(occurrences.groupBy("feature", "label").count())
        class_sizes = dict(sorted(train_df.groupBy(label).count().collect()))
        word_counts = dict(counts.groupBy("label").sum("count").collect())
        labels = list(class_sizes)
        class_totals = [
            word_counts.get(name, 0) + size for name, size in class_sizes.items()
        ]
        class_shares = constant(
            [total / sum(class_totals) for total in class_totals], "array<double>"
        )

        def build_contingency_cell(name: Column, share: Column) -> Column:
            observed = zeroifnull(try_element_at("by_label", name))
            return struct(
                observed.alias("seen"), (col("total") * share).alias("expected")
            )

        def log_odds(cell: Column) -> Column:
            odds = (cell["seen"] + smoothing) / (cell["expected"] + smoothing)
            return (log(odds) * _SCALE).cast("int")

        def add_chi_square_term(acc: Column, cell: Column) -> Column:
            return acc + (cell["seen"] - cell["expected"]) ** 2 / cell["expected"]

        feature_counts = counts.groupBy("feature").agg(
            map_from_entries(collect_list(struct("label", "count"))).alias("by_label"),
            F.sum("count").alias("total"),
        )
        cells = zip_with(
            constant(labels, "array<string>"), class_shares, build_contingency_cell
        )
        chi_square = aggregate("cells", lit(0.0), add_chi_square_term)
        selected_features = (
            feature_counts.withColumn("cells", cells)
            .filter(chi_square >= min_chi_square * (len(labels) - 1))
            .select("feature", transform("cells", log_odds).alias("weights"))
        )
        return cls(
            labels,
            [int(math.log(size) * _SCALE) for size in class_sizes.values()],
            selected_features,
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory, with labels and priors as column metadata."""
        metadata = {"labels": self.labels, "priors": self.priors}
        self.features.withMetadata("weights", metadata).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a saved model."""
        features = spark.read.parquet(path)
        metadata = features.schema["weights"].metadata
        return cls(metadata["labels"], metadata["priors"], features)

    def predict(self, df: DataFrame, keys: list[str], text: Column) -> DataFrame:
        """Return each row's `keys` columns with the most likely label and its probability.

        These are added as `prediction` and `confidence`; a model without labels returns null and 0.
        """
        if not self.labels:
            null_prediction = lit(None).cast("string").alias("prediction")
            return df.select(*keys, null_prediction, lit(0.0).alias("confidence"))
        max_score = array_max("scores")
        label_index = array_position("scores", max_score).cast("int") - 1
        softmax_denominator = aggregate(
            "scores",
            lit(0.0),
            lambda acc, score: acc + exp((score - max_score) / _SCALE),
        )
        return df.select(
            *keys, self._scores(_hashed_features(text)).alias("scores")
        ).select(
            *keys,
            get(constant(self.labels, "array<string>"), label_index).alias(
                "prediction"
            ),
            (1 / softmax_denominator).alias("confidence"),
        )

    def _scores(self, features: Column) -> Column:
        """Return one score per label: its prior plus the summed weights of `features`."""
        model_table = self.features.toArrow()
        priors = np.array(self.priors)
        known_features = model_table["feature"].combine_chunks()
        weights = (
            pc.list_flatten(model_table["weights"]).to_numpy().reshape(-1, len(priors))
        )

        @arrow_udf("array<bigint>")
        def score_batch(batch: pa.Array) -> pa.Array:
            feature_indices = pc.index_in(batch.flatten(), known_features)
            row_indices = (
                pc.list_parent_indices(batch)
                .filter(feature_indices.is_valid())
                .to_numpy()
            )
            matched_indices = feature_indices.drop_null().to_numpy()
            sums = [
                np.bincount(row_indices, label_weights[matched_indices], len(batch))
                for label_weights in weights.T
            ]
            return pa.array(
                list(np.array(sums, np.int64).T + priors), pa.list_(pa.int64())
            )

        return score_batch(features)


def _hashed_features(text: Column) -> Column:
    hashed = transform(
        tokens(null_to_empty(text)), lambda word: pmod(F.hash(word), NUM_FEATURES)
    )
    return array_distinct(hashed)
