"""Commodity mentions from a table of keywords and aliases, matched as whole words and phrases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    posexplode_outer,
    size,
    sort_array,
)

from newsflow.functions.text import joined, tokens


def find_keyword_mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per article and commodity, with the matched `keywords` and `match_count`.

    A keyword matches where its tokens appear consecutively in the title and content, regardless of
    separators. Keywords that start at the same token count as one match. The join key is each
    phrase's first token, so the cost doesn't grow with the size of the keyword table.
    """
    phrases = keywords.withColumn("phrase", tokens("keyword"))
    max_phrase_length = phrases.agg(F.max(size("phrase"))).first()[0] or 0
    token_windows = (
        articles.select("row_id", tokens(joined("title", "content")).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "word"))
        .withColumn("ahead", F.slice("tokens", col("place") + 1, max_phrase_length))
    )
    matches = token_windows.join(
        phrases.withColumn("word", get("phrase", 0)), "word"
    ).filter(F.slice("ahead", 1, size("phrase")) == col("phrase"))
    return matches.groupBy("row_id", "commodity").agg(
        sort_array(collect_set("keyword")).alias("keywords"),
        size(collect_set("place")).alias("match_count"),
    )
