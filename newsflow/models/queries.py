"""Queries that train models or evaluate the hand-tuned rules against the data."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.inputs import InputReader
from newsflow.markets.backtest import sentiment_at_closes
from newsflow.markets.bars import build_topic_bars
from newsflow.markets.reactions import with_price_reaction
from newsflow.models import analysts, labelling, returns
from newsflow.operators.sentiment import with_sentiment
from newsflow.workspace import new_work_folder


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of lexicon labels against the analysts' majority labels."""
    inputs = InputReader(spark, data_dir)
    labelled = inputs.articles.join(
        analysts.get_majority_labels(inputs["analyst_labels"]), "row_id"
    )
    return analysts.compute_label_confusion_matrix(
        with_sentiment(labelled, inputs.scorer)
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word polarities from analyst labels to find missing or incorrect lexicon entries."""
    inputs = InputReader(spark, data_dir)
    return analysts.learn_word_polarities(
        inputs.articles, inputs["analyst_labels"], inputs["sentiment_lexicon"]
    )


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every article's tone with a model trained on analyst labels."""
    inputs = InputReader(spark, data_dir)
    model_path = new_work_folder(spark, "tone-model")
    result = labelling.classify_tone(
        inputs.articles, inputs["analyst_labels"], model_path
    )
    return result.predictions


def wire_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every live wire story's topic with a model trained on the polled articles."""
    inputs = InputReader(spark, data_dir)
    model_path = new_work_folder(spark, "topic-model")
    result = labelling.classify_wire_topics(
        inputs.articles, inputs["wire_items"], model_path
    )
    return result.predictions


def impact_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the impact score weights to the price moves observed after articles."""
    inputs = InputReader(spark, data_dir)
    reactions = with_price_reaction(
        inputs.silver,
        inputs["tracked_topics"],
        inputs["price_ticks"],
        horizon_hours=(24,),
    )
    return returns.fit_impact_weights(reactions)


def walk_forward_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each benchmark's next return with models refitted weekly on past data only."""
    inputs = InputReader(spark, data_dir)
    topic_bars = build_topic_bars(inputs["price_ticks"], inputs["tracked_topics"])
    return returns.forecast_returns_walk_forward(
        sentiment_at_closes(inputs.silver, topic_bars)
    )
