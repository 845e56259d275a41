"""Aggregate analyst sentiment labels and use them to evaluate the lexicon."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    when,
)

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.scores import LABELS
from newsflow.functions.text import joined, tokens


def get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return each `row_id` with its most-voted tone as `analyst_tone`, dropping tied articles."""
    vote_counts = labels.groupBy("row_id").agg(
        *(count_if(col("tone") == tone).alias(tone) for tone in LABELS)
    )

    def tone_if_most_voted(tone: str) -> Column:
        other_tones = [other for other in LABELS if other != tone]
        return when(col(tone) > greatest(*other_tones), tone)

    majority_tone = coalesce(*map(tone_if_most_voted, LABELS))
    return vote_counts.select("row_id", majority_tone.alias("analyst_tone")).dropna()


def compute_label_confusion_matrix(labelled_silver: DataFrame) -> DataFrame:
    """Compute the confusion matrix of `analyst_tone` and `sentiment_label`.

    On the diagonal, `share_of_tone` is the scorer's recall and `share_of_label` is its precision.
    """
    counts = labelled_silver.groupBy("analyst_tone", "sentiment_label").agg(
        count("*").alias("article_count")
    )

    def share_of(partition_col: str) -> Column:
        return col("article_count") / F.sum("article_count").over(
            Window.partitionBy(partition_col)
        )

    return counts.withColumns(
        {
            "share_of_tone": share_of("analyst_tone"),
            "share_of_label": share_of("sentiment_label"),
        }
    )


def learn_word_polarities(
    articles: DataFrame, labels: DataFrame, lexicon: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Estimate each word's polarity from analyst labels and join its current lexicon polarity.

    The estimate compares the word's Laplace-smoothed document frequencies in positive and
    negative articles.
    """
    tone = col("analyst_tone")
    labelled = articles.join(
        get_majority_labels(labels).filter(tone != "neutral"), "row_id"
    )
    tone_count_aggs = [
        count_if(tone == label).alias(f"{label}_articles") for label in LABELS[:2]
    ]
    total_positive, total_negative = labelled.agg(*tone_count_aggs).first()

    word = explode(array_distinct(tokens(joined(*TEXT_FIELDS)))).alias("word")
    word_counts = labelled.select(tone, word).groupBy("word").agg(*tone_count_aggs)
    pos_count = col("positive_articles")
    neg_count = col("negative_articles")
    pos_rate = (pos_count + 1) / (total_positive + 2)
    neg_rate = (neg_count + 1) / (total_negative + 2)
    current_polarities = lexicon.select(
        "word", col("polarity_milli").alias("current_polarity_milli")
    )
    return (
        word_counts.filter(pos_count + neg_count >= min_articles)
        .withColumn("learned_polarity", (pos_rate - neg_rate) / (pos_rate + neg_rate))
        .join(current_polarities, "word", "left")
    )
