"""Deterministic, size-bounded sampling for training the small models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from newsflow.functions.values import ColumnOrName
from newsflow.llm.texts import sanitize_text
from newsflow.workspace import IntermediateStore


def draw(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2**53


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts, their class indices into `labels`, and the total row count per label."""

    texts: pa.Array
    classes: np.ndarray
    labels: list
    population: np.ndarray


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Take a roughly class-balanced sample of whole texts, within `max_rows` and `max_bytes`.

    `documents` has columns (`doc_id`, `text`) and `labels` has (`doc_id`, `label`). Null ids and
    labels are never sampled. Every other label is sampled at least once, so a ValueError is raised
    if there are more than `max_rows` labels. For duplicate ids the minimum text is used. A text is
    dropped if it exceeds its label's share of the byte budget. Ids are sampled first, so only the
    sampled texts are shuffled.
    """
    spark = documents.sparkSession
    labels = labels.select("doc_id", "label").dropna()
    id_hash = draw("doc_id")
    label_stats = labels.groupBy("label").agg(
        count("*").alias("count"), F.min(id_hash).alias("least")
    )
    counts = label_stats.limit(max_rows + 1).toArrow().sort_by("label")
    if counts.num_rows > max_rows:
        raise ValueError(
            f"There are more labels than the {max_rows} texts the sample may hold"
        )

    quota = max_rows / max(counts.num_rows, 1)
    approx_rank = id_hash * col("count")
    # Prioritise each label's first row so that neither the row nor the byte limit drops a label.
    priority = when(id_hash == col("least"), -1.0).otherwise(approx_rank)
    sampled_ids = (
        labels.join(
            broadcast(spark.createDataFrame(counts, label_stats.schema)), "label"
        )
        .select(
            "doc_id", "label", approx_rank.alias("turn"), priority.alias("admission")
        )
        .filter(col("admission") < quota)
        .orderBy("admission", "label")
        .limit(max_rows)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id"
    )
    store = IntermediateStore()
    texts, _ = store.save(
        sampled_docs.groupBy(sampled_ids.columns)
        .agg(F.min(sanitize_text("text")).alias("text"))
        .withColumn("bytes", octet_length("text"))
        .filter(col("bytes") <= max_bytes / max(counts.num_rows, 1))
    )
    sizes = texts.select("admission", "bytes").toArrow().sort_by("admission")
    over_budget = sizes["admission"].to_numpy()[
        sizes["bytes"].to_numpy().cumsum() > max_bytes
    ]
    sample = texts.filter(
        col("admission") < float(over_budget.min(initial=quota))
    ).toArrow()
    store.keep_only()

    sample = sample.sort_by([("turn", "ascending"), ("label", "ascending")])
    label_names = counts["label"].to_pylist()
    population = counts["count"].to_numpy()
    classes = np.array(
        [label_names.index(label) for label in sample["label"].to_pylist()], np.intp
    )
    return LabelledSample(
        sample["text"].combine_chunks(), classes, label_names, population
    )
