"""Look up the tokens of a text in a word table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    collect_list,
    explode,
    expr,
    get,
    pmod,
    struct,
    transform,
)

from newsflow.functions.identity import hash_columns
from newsflow.functions.text import is_token
from newsflow.functions.values import constant, quoted

MAX_INLINE_WORDS = 50_000


class WordLookup:
    """A lookup table with one row per `word`; the remaining columns form the word's entry.

    A table of at most `max_inline_words` rows is inlined into the plan as a literal. The lookup is
    then a plain projection: articles are never shuffled, and unused scores are pruned from the
    plan. A larger table is joined instead, with the same result. Both strategies require a batch
    DataFrame, so streams must be processed one micro-batch at a time.
    """

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        entry = struct(*(name for name in table.columns if name != "word"))
        self._table = table.filter(is_token("word")).select(
            "word", entry.alias("entry")
        )
        head_rows = self._table.withColumn("hash", F.hash("word")).take(
            max_inline_words + 1
        )
        self._inline_rows = head_rows if len(head_rows) <= max_inline_words else None

    def look_up(self, df: DataFrame, tokens_col: str, into: str) -> DataFrame:
        """Set column `into` to the entries of the matching words in `tokens_col`, in any order."""
        if df.isStreaming:
            raise ValueError(
                "score a stream batch by batch, as streaming.layers.start_silver does"
            )
        if self._inline_rows is not None:
            return df.withColumn(into, self._inline_entries(tokens_col))
        return self._join_entries(df, tokens_col, into)

    def _inline_entries(self, tokens_col: str) -> Column:
        """Build the lookup expression, using hash buckets because Spark scans maps linearly."""
        buckets = [[] for _ in range(len(self._inline_rows) // 2 + 1)]
        for row in self._inline_rows:
            buckets[row.hash % len(buckets)].append(row)
        entry_type = self._table.schema["entry"].dataType.simpleString()
        words = constant(
            [[row.word for row in b] for b in buckets], "array<array<string>>"
        )
        entries = constant(
            [[row.entry.asDict() for row in b] for b in buckets],
            f"array<array<{entry_type}>>",
        )

        def get_entry(word: Column) -> Column:
            bucket = pmod(F.hash(word), len(buckets))
            index = array_position(get(words, bucket), word).cast("int") - 1
            return get(get(entries, bucket), index)

        # Most tokens don't match, and IN rejects them fastest. Tokens never need SQL escaping.
        in_list = ", ".join(f"'{row.word}'" for row in self._inline_rows) or "NULL"
        matched_tokens = expr(
            f"filter({quoted(tokens_col)}, token -> token IN ({in_list}))"
        )
        return transform(matched_tokens, get_entry)

    def _join_entries(self, df: DataFrame, tokens_col: str, into: str) -> DataFrame:
        """Look up each distinct token array once, then join the entries back to all rows."""
        keyed = df.withColumn("_text", hash_columns([tokens_col]))
        entries_by_text = (
            keyed.select("_text", tokens_col)
            .distinct()
            .select("_text", explode(tokens_col).alias("word"))
            .join(self._table, "word")
            .groupBy("_text")
            .agg(collect_list("entry").alias("_entries"))
        )
        # Rebalance so both join sides come from a shuffle; otherwise Spark can't split skewed keys.
        return (
            keyed.join(entries_by_text.hint("rebalance"), "_text", "left")
            .withColumn(into, coalesce("_entries", array()))
            .drop("_text", "_entries")
        )
