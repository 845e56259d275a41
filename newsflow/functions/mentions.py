"""Extraction of commodity and ticker mentions from text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from newsflow.functions.text import WORD_CHARACTERS
from newsflow.functions.values import ColumnOrName, constant, let

# Default commodity keywords. Mentions are returned in this order.
COMMODITY_KEYWORDS = (
    "gold",
    "silver",
    "copper",
    "oil",
    "crude",
    "natural gas",
    "wheat",
    "corn",
    "soybeans",
    "coffee",
    "sugar",
    "cotton",
)
# The default keywords plus three additional metals.
EXTENDED_COMMODITY_KEYWORDS = (*COMMODITY_KEYWORDS, "platinum", "palladium", "aluminum")

# Common words that look like tickers in all-caps headlines.
TICKER_STOP_WORDS = ("THE", "AND", "FOR", "ARE", "BUT", "NOT", "YOU", "ALL")

# Matches a whole word of two to five uppercase letters. Placing the lookbehind after the first
# letter halves the scan time. Java's lookbehind only steps by whole code points if the pattern
# contains a character above U+FFFF, which is why U+10000 is included.
_TICKER_PATTERN = (
    f"[A-Z](?<![{WORD_CHARACTERS}\U00010000].)[A-Z]{{1,4}}+(?![{WORD_CHARACTERS}])"
)


def extract_commodities(
    text: ColumnOrName, keywords: Sequence[str] = COMMODITY_KEYWORDS
) -> Column:
    """Return the keywords found in the text, in keyword order, ignoring case.

    Matching is by substring, so "turmoil" matches "oil". `features.keywords` matches whole words.
    """
    keyword_array = constant(
        list(dict.fromkeys(map(str.lower, keywords))), "array<string>"
    )
    return let(
        lower(text),
        lambda lowered: F.filter(keyword_array, lambda k: lowered.contains(k)),
    )


def extract_tickers(
    text: ColumnOrName, stop_words: Sequence[str] = TICKER_STOP_WORDS
) -> Column:
    """Return the sorted, distinct words of two to five letters A-Z, excluding stop words."""
    candidates = regexp_extract_all(text, lit(_TICKER_PATTERN), 0)
    return sort_array(
        array_except(candidates, constant(list(stop_words), "array<string>"))
    )


def may_contain_tickers() -> Column:
    """Return a cheap prefilter for two consecutive uppercase letters, which every ticker has."""
    return col("title").rlike("[A-Z][A-Z]") | col("content").rlike("[A-Z][A-Z]")
