"""Builders for small test corpora. All texts are synthetic."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "address bytes component component_id count draw fingerprint identity ids item_id key label"
    " length mask name offset piece rank row score section shard start task text_digest weight"
    " window word words"
).split()

_SYLLABLES = ["ba", "do", "ke", "li", "mo", "nu", "pe", "ra", "si", "tu", "vo", "za"]
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))


def prose(seed: object, num_words: int = 200) -> str:
    """Generate synthetic text with Zipfian word frequencies, deterministic for a given seed."""
    return " ".join(
        random.Random(str(seed)).choices(
            _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


# Exceeds the chunk size used when passing texts to NumPy.
VERY_LONG_TEXT = prose("long", 230_000)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "12 %%% 34"),
    (5, "Ünïcode 日本語 😀 \x00 <|endoftext|> İß"),
    (6, prose(6)),
    (6, prose(6)),
    (7, prose(6)),
    (8, prose(8)),
    (8, prose("another text under the same id")),
    (None, prose("no id")),
    (None, prose("no id either")),
    (-9, VERY_LONG_TEXT),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with null."""
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
