"""Word-level signals: top sentiment words per topic and trending headline terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sort_array,
)

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.text import normalize_text, joined, lag_words, tokens
from newsflow.functions.times import calendar_window, week_start, parse_local_date
from newsflow.operators.ranking import top_n_per_group
from newsflow.operators.rows import select_without_pushdown
from newsflow.operators.words import WordLookup


def find_top_sentiment_words(
    articles: DataFrame, lexicon: DataFrame, count: int = 10
) -> DataFrame:
    """Return the lexicon words with the largest absolute total polarity per topic and week."""
    keys = ["topic", "week_start"]
    polar_words = lexicon.filter(col("polarity_milli") != 0)
    lookup = WordLookup(
        polar_words.select("word", col("word").alias("spelling"), "polarity_milli")
    )
    tokenised = articles.withColumn("tokens", tokens(joined(*TEXT_FIELDS)))
    matched = lookup.look_up(tokenised, "tokens", into="matches").select(
        "topic",
        week_start(parse_local_date("published_at")).alias("week_start"),
        sort_array("matches").alias("matches"),
    )
    # Each article's matches are sorted, so comparing with the previous match identifies a word's
    # first occurrence and avoids a distinct count.
    with_previous = arrays_zip("matches", lag_words("matches.spelling"))
    occurrences = matched.select(
        *keys, inline(with_previous).alias("match", "previous")
    )
    word = col("match.spelling")
    word_stats = occurrences.groupBy(*keys, word.alias("word")).agg(
        F.count("*").alias("occurrences"),
        count_if(~word.eqNullSafe(col("previous"))).alias("article_count"),
        F.sum("match.polarity_milli").alias("total_milli"),
    )
    words = word_stats.dropna(subset=["week_start", "word"])
    ranked = top_n_per_group(
        words, keys, [F.abs("total_milli").desc(), "word"], count, "word_rank"
    )
    return ranked.select(
        *keys, "word_rank", "word", "occurrences", "article_count", "total_milli"
    )


def find_trending_terms(
    articles: DataFrame, count: int = 10, prior_days: int = 7, min_titles: int = 2
) -> DataFrame:
    """Return each day's top headline terms by frequency relative to the previous `prior_days`.

    Headlines are deduplicated per day, so a syndicated story does not register as a trend.
    """
    titles = select_without_pushdown(
        articles,
        parse_local_date("published_at").alias("publish_date"),
        normalize_text("title").alias("title"),
    )
    term = explode(array_distinct(tokens("title"))).alias("term")
    daily_counts = (
        titles.dropna(subset="publish_date")
        .distinct()
        .select("publish_date", term)
        .groupBy("publish_date", "term")
        .agg(F.count("*").alias("title_count"))
    )
    prior_window = calendar_window("term", "publish_date").rangeBetween(-prior_days, -1)
    scored = (
        daily_counts.withColumn(
            "prior_count", coalesce(F.sum("title_count").over(prior_window), lit(0))
        )
        .filter(col("title_count") >= min_titles)
        .withColumn("trend_score", col("title_count") / (col("prior_count") + 1))
    )
    order_by = [desc("trend_score"), "term"]
    return top_n_per_group(
        scored, ["publish_date"], order_by, count, "term_rank"
    ).select(
        "publish_date", "term_rank", "term", "title_count", "prior_count", "trend_score"
    )
