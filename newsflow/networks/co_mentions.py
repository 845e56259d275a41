"""Co-occurrence counts and graph of tickers mentioned in the same article.

The output consists of pairs, so generating them is unavoidable. They are generated only within an
article's ticker list, once per distinct list, and partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    reverse,
    sequence,
    sort_array,
)

from newsflow.operators.joins import prepare_lookup_table, get_salt_count
from newsflow.operators.rows import select_without_pushdown
from newsflow.operators.words import WordLookup
from newsflow.workspace import materialize_with_metrics, materialize_as_table

# To limit skew, long lists are split across tasks in chunks of this many `ticker_a` values.
_TICKERS_PER_CHUNK = 32


def compute_co_mentions(silver: DataFrame) -> DataFrame:
    """Count the articles for each co-mentioned ticker pair and compute the pair's `lift`."""
    ticker_lists, totals = materialize_with_metrics(
        _count_ticker_lists(silver), articles=F.sum("articles")
    )
    mentions = ticker_lists.select(explode("tickers").alias("ticker"), "articles")
    ticker_counts = prepare_lookup_table(
        mentions.groupBy("ticker").agg(F.sum("articles"))
    )
    pairs = (
        _explode_ticker_pairs(ticker_lists)
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("articles").alias("pair_count"))
    )
    for side in "ab":
        pairs = pairs.join(
            ticker_counts.toDF(f"ticker_{side}", f"count_{side}"), f"ticker_{side}"
        )
    lift_numerator = col("pair_count").cast("double") * totals["articles"]
    lift = (lift_numerator / (col("count_a").cast("double") * col("count_b"))).alias(
        "lift"
    )
    return pairs.select(
        "ticker_a", "ticker_b", "pair_count", "count_a", "count_b", lift
    )


def build_co_mention_graph(silver: DataFrame, listings: DataFrame) -> DataFrame:
    """Build bidirectional edges (`node`, `neighbour`, `weight`) between co-mentioned listed tickers.

    An article with n listed tickers adds 1 / (n - 1) to each pair's weight, so a round-up of a
    hundred tickers contributes far less per edge than a story about two. The graph's size depends
    on the number of listed symbols, not on the number of articles.
    """
    symbol_lookup = WordLookup(
        listings.select(col("symbol").alias("word"), "symbol").distinct()
    )
    matched = symbol_lookup.look_up(silver, "mentioned_tickers", into="listed")
    listed_mentions = select_without_pushdown(
        matched, sort_array("listed.symbol").alias("mentioned_tickers")
    )
    weight = F.sum(col("articles") / (col("list_size") - 1)).alias("weight")
    edges = (
        _explode_ticker_pairs(_count_ticker_lists(listed_mentions))
        .groupBy("ticker_a", "ticker_b")
        .agg(weight)
    )
    endpoints = array("ticker_a", "ticker_b")
    both_directions = inline(arrays_zip(endpoints, reverse(endpoints))).alias(
        "node", "neighbour"
    )
    return materialize_as_table(edges.select(both_directions, "weight"))


def _count_ticker_lists(silver: DataFrame) -> DataFrame:
    grouped = silver.groupBy(col("mentioned_tickers").alias("tickers"))
    return grouped.agg(count("*").alias("articles"))


def _explode_ticker_pairs(ticker_lists: DataFrame) -> DataFrame:
    """Explode each sorted ticker list into pairs in which `ticker_a` precedes `ticker_b`."""
    size, start = col("list_size"), col("start")
    chunks = (
        ticker_lists.withColumn("list_size", F.size("tickers"))
        .filter(size > 1)
        .withColumn(
            "start", explode(sequence(lit(1), size - 1, lit(_TICKERS_PER_CHUNK)))
        )
        .withColumn("rest", F.slice("tickers", start, size - start + 1))
        .repartition(get_salt_count(ticker_lists), "rest")
    )
    ticker_a = posexplode(F.slice("rest", 1, _TICKERS_PER_CHUNK)).alias(
        "place", "ticker_a"
    )
    ticker_b = explode(F.slice("rest", col("place") + 2, size)).alias("ticker_b")
    return chunks.select("*", ticker_a).select(
        "ticker_a", ticker_b, "articles", "list_size"
    )
