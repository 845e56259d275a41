"""Detect enrichment errors caused by markup.

For example, "<IMG>" is extracted as a ticker and "<strong>" is scored as positive.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct, when

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.text import normalize_text, null_to_empty
from newsflow.operators.enrich import (
    DEFAULT_ENRICHMENT_CONFIG,
    EnrichmentConfig,
    with_impact,
    with_mentions,
)
from newsflow.operators.sentiment import Scorer, with_sentiment


def rescore_on_clean_text(
    articles: DataFrame,
    scorer: Scorer,
    config: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> DataFrame:
    """Compute sentiment, mentions and impact on cleaned text, and flag differences from raw text.

    `differs_from_raw` compares the label and both mention lists. Raw text is only scored where
    cleaning changed it.
    """

    def with_sentiment_and_mentions(df: DataFrame) -> DataFrame:
        return with_mentions(
            with_sentiment(df, scorer), replace(config, use_clean_text=False)
        )

    result_struct = struct(
        "sentiment_label", "mentioned_commodities", "mentioned_tickers"
    )
    raw_and_clean = articles.select(
        "row_id",
        *TEXT_FIELDS,
        array(*map(normalize_text, TEXT_FIELDS)).alias("cleaned")
    ).withColumn("changed", col("cleaned") != array(*map(null_to_empty, TEXT_FIELDS)))

    raw_columns = {name: when(col("changed"), col(name)) for name in TEXT_FIELDS}
    clean_columns = [
        col("cleaned")[index].alias(name) for index, name in enumerate(TEXT_FIELDS)
    ]
    raw_scored = with_sentiment_and_mentions(
        raw_and_clean.withColumns(raw_columns)
    ).select("row_id", "changed", result_struct.alias("raw_verdict"), *clean_columns)
    return with_impact(with_sentiment_and_mentions(raw_scored), config).select(
        "row_id",
        "sentiment_polarity",
        "sentiment_label",
        "mentioned_commodities",
        "mentioned_tickers",
        "impact_score",
        (col("changed") & (result_struct != col("raw_verdict"))).alias(
            "differs_from_raw"
        ),
    )
