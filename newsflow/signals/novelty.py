"""Novelty scores for articles, relative to recent coverage of each ticker they mention."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    count,
    explode,
    expr,
    min_by,
    pmod,
    row_number,
    shiftright,
    size,
    split,
    xxhash64,
    zeroifnull,
)

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.text import joined, tokens
from newsflow.functions.times import (
    HOUR,
    MICROSECOND,
    epoch_period_index,
    shift_timestamp,
)
from newsflow.functions.values import ratio_or_zero
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.rows import explode_tickers
from newsflow.operators.timeline import aggregate_as_of
from newsflow.workspace import observe_metrics, materialize_as_table

_BLOCK_BITS = 20
# An occurrence ("use") is one (word, article, ticker) combination. Each task gets several slices
# to balance the load.
_WORD_OCCURRENCES_PER_TASK = 1_000_000
_USES_PER_SLICE = _WORD_OCCURRENCES_PER_TASK // 4


def compute_news_novelty(
    articles: DataFrame, lookback: timedelta = 168 * HOUR
) -> DataFrame:
    """Compute, per article and ticker, the share of distinct words absent from prior coverage.

    `articles` must have `mentioned_tickers`. Prior coverage is every article that mentions the
    ticker and was ingested earlier (by timestamp, then `row_id`) within `lookback`. Articles are
    never compared pairwise, so the cost stays linear even for a heavily covered ticker.
    """
    words = array_distinct(tokens(joined(*TEXT_FIELDS))).alias("words")
    ingested_at = col("ingestion_timestamp").alias("at")
    tokenized = articles.select("row_id", ingested_at, "mentioned_tickers", words)
    # A single string takes far less space than an array of words in a shuffle or sort.
    packed_cols = {"word_count": size("words"), "words": array_join("words", " ")}
    mentions = explode_tickers(materialize_as_table(tokenized.withColumns(packed_cols)))
    keys = ["row_id", "ticker"]
    word_counts = mentions.select(*keys, "at", "word_count")
    new_word_count = zeroifnull("new_words").cast("int")
    return (
        _with_prior_mention_count(word_counts, lookback)
        .join(_count_new_words(mentions, lookback), keys, "left")
        .select(
            *keys,
            "earlier_count",
            "word_count",
            new_word_count.alias("new_words"),
            ratio_or_zero(new_word_count, col("word_count")).alias("novelty"),
        )
    )


def _count_new_words(mentions: DataFrame, lookback: timedelta) -> DataFrame:
    """Count, per article and ticker, the words not seen within the lookback.

    Periods are as long as the lookback, so only a word's first occurrence in a slice of a period
    can be new. Whether it is depends on the last occurrence in the slices that had the word
    earlier, so only the first and last timestamps per word and slice are needed.
    """
    non_empty = mentions.filter(col("word_count") > 0)
    salted, num_partitions = _assign_slices(
        non_empty.withColumn("period", epoch_period_index("at", lookback))
    )
    keys = ["ticker", "period", "slice"]
    # Numbering the articles avoids sorting all their words, which `min` of a struct would need.
    arrival_rank = row_number().over(Window.partitionBy(keys).orderBy("at", "row_id"))
    word_spans = (
        salted.repartition(num_partitions, *keys)
        .withColumn("place", arrival_rank)
        .withColumn("word", explode(split("words", " ")))
        .groupBy(*keys, "word")
        .agg(
            min_by("row_id", "place").alias("row_id"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .repartition(num_partitions, "ticker", "word")
    )
    word_window = Window.partitionBy("ticker", "word").orderBy("first", "row_id")
    last_seen = F.max("last").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_known = (col("first") <= shift_timestamp(last_seen, lookback)).eqNullSafe(True)
    new_words = word_spans.withColumn("is_known", is_known).filter(~col("is_known"))
    return new_words.groupBy("row_id", "ticker").agg(count("*").alias("new_words"))


def _assign_slices(mentions: DataFrame) -> tuple[DataFrame, int]:
    """Return the mentions with a `slice` salt column, and the partition count their words need.

    Only (ticker, period) groups with too many words for one slice are salted, which spreads a hot
    ticker across many tasks.
    """
    keys = ["ticker", "period"]
    period_sizes, observation = observe_metrics(
        mentions.groupBy(keys).agg(F.sum("word_count").alias("uses")),
        uses=zeroifnull(F.sum("uses")),
    )
    slice_counts = period_sizes.select(
        *keys, ceil(col("uses") / _USES_PER_SLICE).alias("slices")
    )
    skewed_keys = prepare_lookup_table(slice_counts.filter(col("slices") > 1))
    salt = zeroifnull(pmod(xxhash64("row_id"), "slices"))
    salted = mentions.join(skewed_keys, keys, "left").withColumn("slice", salt)
    parallelism = mentions.sparkSession.sparkContext.defaultParallelism
    return salted, max(
        parallelism, math.ceil(observation.get["uses"] / _WORD_OCCURRENCES_PER_TASK)
    )


def _with_prior_mention_count(mentions: DataFrame, lookback: timedelta) -> DataFrame:
    """Add `earlier_count`, the number of prior mentions of the ticker within the lookback.

    This is the cumulative count before the row's load, minus the count before the lookback
    starts, plus the row's offset within the load. Each load is split into blocks of row IDs, so
    `row_number` only runs over one block at a time.
    """
    keys = ["ticker", "at", "block"]
    with_block = mentions.withColumn("block", shiftright("row_id", _BLOCK_BITS))
    block_counts = materialize_as_table(with_block.groupBy(keys).count())
    cutoffs = {
        "before_load": shift_timestamp("at", -MICROSECOND),
        "before_lookback": shift_timestamp("at", -lookback - MICROSECOND),
    }
    as_of_times = block_counts.select(
        "ticker", explode(array(*cutoffs.values())).alias("at")
    )
    totals = prepare_lookup_table(
        aggregate_as_of(block_counts, as_of_times, ["ticker"], {"count": F.sum}).fillna(
            0
        )
    )

    running_count = F.sum("count").over(
        Window.partitionBy("ticker", "at").orderBy("block")
    )
    block_counts = block_counts.withColumn("before_block", running_count - col("count"))
    for name, cutoff in cutoffs.items():
        cutoff_totals = totals.select(
            "ticker", col("at").alias("edge"), col("count").alias(name)
        )
        block_counts = block_counts.withColumn("edge", cutoff).join(
            cutoff_totals, ["ticker", "edge"]
        )
    offset_in_block = row_number().over(Window.partitionBy(keys).orderBy("row_id")) - 1
    prior_count = expr("before_load - before_lookback + before_block") + offset_in_block
    return with_block.join(block_counts, keys).withColumn("earlier_count", prior_count)
