"""Segment concatenated names such as `cheapflights` into words with a unigram Viterbi decoder.

The vocabulary can be a table of any size. It is joined to the substrings of the distinct names, so
it is never truncated, collected or broadcast, and each name receives only the words it contains.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    when,
)

from newsflow.functions.values import ColumnOrName
from newsflow.llm.texts import sanitize_text

MAX_WORD_LETTERS = 24
# Maximum length of a hostname label. Longer runs of letters are split into multiple names.
MAX_NAME_LETTERS = 63

_ALPHABET_SIZE = 26
_SUBSTRINGS_SQL = f"""
    array_distinct(flatten(transform(sequence(1, length(name)), start -> transform(
        sequence(1, least({MAX_WORD_LETTERS}, length(name) - start + 1)),
        letters -> substring(name, start, letters)))))
"""


def extract_letter_runs(text: ColumnOrName) -> Column:
    """Extract the lowercased runs of letters from a text. Null yields an empty array."""
    pattern = lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}")
    return regexp_extract_all(lower(sanitize_text(text)), pattern, 0)


def count_words(df: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Return each distinct `word` in the texts with its `count`."""
    return (
        df.select(explode(extract_letter_runs(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def find_best_segmentation(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the segmentation of `name` that maximises the product of word probabilities.

    An out-of-vocabulary word gets a count of one, scaled by the probability of drawing its letters
    at random, so unknown spans are not split. Ties are broken in favour of longer final words.
    """
    log_normalizer = math.log(total_count + 2)
    best = [(0.0, 0)]

    def path_cost(start: int, end: int) -> float:
        count = counts.get(name[start:end])
        word_cost = (
            -math.log(count) if count else (end - start) * math.log(_ALPHABET_SIZE)
        )
        return best[start][0] + log_normalizer + word_cost

    for end in range(1, len(name) + 1):
        best.append(min((path_cost(start, end), start) for start in range(end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct `name`, as produced by `extract_letter_runs`, into `words`.

    `word_counts` has one row per `word`. It is read twice, so it should be materialised.
    """
    total_count = word_counts.agg(F.sum("count")).first()[0] or 0

    @arrow_udf("array<string>")
    def segment_udf(names: pa.Array, vocabularies: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), vocabularies.to_pylist())
        words = [
            find_best_segmentation(name, dict(counts), total_count)
            for name, counts in pairs
        ]
        return pa.array(words, pa.list_(pa.string()))

    entry = when(col("count") > 0, struct("word", "count"))
    return (
        names.select("name")
        .distinct()
        .withColumn("word", explode(expr(_SUBSTRINGS_SQL)))
        .join(word_counts.select("word", "count"), "word", "left")
        .groupBy("name")
        .agg(map_from_entries(collect_list(entry)).alias("known"))
        .select("name", segment_udf("name", "known").alias("words"))
    )
