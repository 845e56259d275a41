"""Train, save, apply and evaluate the article tone and wire story topic classifiers."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    avg,
    col,
    date_sub,
    size,
    sort_array,
    when,
)

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.text import joined
from newsflow.functions.values import constant
from newsflow.models.analysts import get_majority_labels
from newsflow.models.text_classifier import TextClassifier
from newsflow.sources.wire import STORY_TEXT, live_stories, subject_tags
from newsflow.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClassificationResult:
    """Predictions and their accuracy on held-out rows, which is None if there are no such rows."""

    predictions: DataFrame
    accuracy: float | None


def classify_tone(
    bronze: DataFrame, labels: DataFrame, model_path: str, test_days: int = 21
) -> ClassificationResult:
    """Train a tone classifier on the analysts' majority labels and predict every article's tone.

    Labelled articles from the last `test_days` are held out, because a deployed model also scores
    news more recent than its training data. Accuracy is the macro-averaged recall on that test set.
    """
    tone = col("analyst_tone")
    split = col("data_split")
    last_training_day = bronze.agg(
        date_sub(F.max("ingestion_date"), test_days)
    ).scalar()
    split_by_date = when(col("ingestion_date") <= last_training_day, "train").otherwise(
        "test"
    )
    labelled = bronze.join(get_majority_labels(labels), "row_id")
    split_labels = materialize(
        labelled.select("row_id", split_by_date.alias("data_split"), tone)
    )
    text = joined(*TEXT_FIELDS)
    train_df = bronze.join(split_labels.filter(split == "train"), "row_id")
    model = _train_and_reload_model(train_df, text, "analyst_tone", model_path)

    predictions = materialize(
        model.predict(bronze, ["row_id"], text)
        .join(split_labels, "row_id", "left")
        .fillna({"data_split": "unlabelled", "prediction": "neutral"})
        .select(
            "row_id",
            split,
            tone,
            col("prediction").alias("predicted_tone"),
            "confidence",
        )
    )
    recall = _fraction_where(tone == col("predicted_tone")).alias("recall")
    recall_by_tone = predictions.filter(split == "test").groupBy(tone).agg(recall)
    accuracy = recall_by_tone.agg(avg("recall")).first()[0]
    log.info("mean recall on the held-out articles: %s", accuracy)
    return ClassificationResult(predictions, accuracy)


def classify_wire_topics(
    bronze: DataFrame, wire_messages: DataFrame, model_path: str
) -> ClassificationResult:
    """Train a topic classifier on the polled articles and predict every live wire story's topic.

    The wire's own tags are used only for evaluation: accuracy is the fraction of tagged stories
    whose predicted topic is in their `tagged_topics`.
    """
    model = _train_and_reload_model(bronze, joined(*TEXT_FIELDS), "topic", model_path)
    known_tags = array_intersect(
        subject_tags(), constant(model.labels, "array<string>")
    )
    stories = live_stories(wire_messages).withColumn(
        "tagged_topics", sort_array(known_tags)
    )
    keys = ["item_id", "revision", "tagged_topics"]
    scored = model.predict(stories, keys, joined(*STORY_TEXT))
    predictions = materialize(
        scored.select(*keys, col("prediction").alias("predicted_topic"))
    )

    matches_tag = array_contains("tagged_topics", col("predicted_topic"))
    accuracy = (
        predictions.filter(size("tagged_topics") > 0)
        .agg(_fraction_where(matches_tag))
        .first()[0]
    )
    log.info("agreement with the wire's tags: %s", accuracy)
    return ClassificationResult(predictions, accuracy)


def _train_and_reload_model(
    train_df: DataFrame, text: Column, label_col: str, path: str
) -> TextClassifier:
    """Train, save and reload a model, so that evaluation uses the artifact that is deployed."""
    TextClassifier.fit(train_df, text, label_col).save(path)
    return TextClassifier.load(train_df.sparkSession, path)


def _fraction_where(condition: Column) -> Column:
    return avg(condition.cast("int"))
