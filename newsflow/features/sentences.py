"""Per-commodity sentiment, for articles that are positive on one and negative on another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, count, explode, size

from newsflow.functions.mentions import COMMODITY_KEYWORDS, extract_commodities
from newsflow.functions.text import normalize_text, split_sentences
from newsflow.functions.values import array_sum, ratio_or_zero
from newsflow.operators.rows import explode_commodities, select_without_pushdown
from newsflow.operators.sentiment import LexiconScorer


def score_sentence_sentiment(
    articles: DataFrame,
    scorer: LexiconScorer,
    keywords: Sequence[str] = COMMODITY_KEYWORDS,
) -> DataFrame:
    """Compute polarity per article and commodity from the sentences that mention the commodity.

    The title counts as one sentence. Sentences without a commodity are never scored.
    """
    all_sentences = array_prepend(
        split_sentences(normalize_text("content")), normalize_text("title")
    )
    sentences = articles.select("row_id", explode(all_sentences).alias("sentence"))
    mentions = extract_commodities("sentence", keywords).alias("mentioned_commodities")
    commodity_sentences = select_without_pushdown(sentences, "*", mentions).filter(
        size("mentioned_commodities") > 0
    )
    scored = scorer.match(commodity_sentences, "sentence").withColumn(
        "milli", array_sum(col("matches.polarity_milli"))
    )
    matched_token_count = F.sum("matched_tokens")
    grouped = explode_commodities(scored).groupBy("row_id", "commodity")
    return grouped.agg(
        count("*").cast("int").alias("sentence_count"),
        matched_token_count.cast("int").alias("matched_tokens"),
        ratio_or_zero(F.sum("milli"), matched_token_count * 1000).alias("polarity"),
    )
