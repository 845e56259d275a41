"""Normalization and tokenization of article text."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
    zip_with,
)

from newsflow.functions.values import ColumnOrName, let

# Regex character classes for word characters and whitespace (the Unicode White_Space property
# plus the four ASCII separator control characters).
WORD_CHARACTERS = r"\p{L}\p{N}_"
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# A tag ends at the next ">" on the same line. The group captures all other text. It consumes an
# unclosed "<" and the rest of its line in one match, so runtime stays linear on text full of them.
_TAG_OR_TEXT_PATTERN = r"<[^>\n]*+>|(<[^>\n]*+|[^<]++)"

# Unicode classes are slow to match, so these two patterns try an ASCII fast path first.
_PLAIN_SPACED_TEXT_PATTERN = rf"(?:[ -~]+|[^{WHITE_SPACE}])++"
_WORDS_AND_SPACES_PATTERN = (
    f"(?:[ {string.ascii_lowercase}{string.digits}]+|[{WORD_CHARACTERS}])++"
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def joined(*fields: ColumnOrName) -> Column:
    """Concatenate fields with spaces. A null field is treated as empty and keeps its separator."""
    return concat_ws(" ", *map(null_to_empty, fields))


def strip_tags(text: ColumnOrName) -> Column:
    """Remove markup tags. The result is never null and has the same tokens as `normalize_text`."""
    raw = null_to_empty(text)
    return when(
        raw.contains("<"), regexp_replace(raw, _TAG_OR_TEXT_PATTERN, "$1")
    ).otherwise(raw)


def normalize_text(text: ColumnOrName) -> Column:
    """Remove markup tags, collapse whitespace to single spaces and trim. Never returns null.

    Entities, text between tags, and tags that span multiple lines are preserved.
    """

    def collapse_spaces(line: Column) -> Column:
        return when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(
            line
        )

    return trim(
        let(
            _join_regex_matches(strip_tags(text), _PLAIN_SPACED_TEXT_PATTERN),
            collapse_spaces,
        )
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(f"[^{WHITE_SPACE}]")


def has_letter_or_number(text: ColumnOrName) -> Column:
    """Check whether the text contains a Unicode letter or number."""
    return null_to_empty(text).rlike(r"[\p{L}\p{N}]")


def is_token(text: ColumnOrName) -> Column:
    """Check whether the text is a single token of letters, numbers and underscores."""
    return null_to_empty(text).rlike(rf"\A[{WORD_CHARACTERS}]+\z")


def tokens(text: ColumnOrName) -> Column:
    """Split the text into lowercase tokens of letters, numbers and underscores, in order."""
    return array_remove(
        split(_join_regex_matches(lower(text), _WORDS_AND_SPACES_PATTERN), " "), ""
    )


def lag_words(words: ColumnOrName) -> Column:
    """Shift the array right by one, so that zipping pairs each word with its predecessor."""
    return concat(array(lit(None).cast("string")), words)


def words_after(words: ColumnOrName, markers: Sequence[str]) -> Column:
    """Return the words that immediately follow any of the markers."""
    return F.filter(words, lambda _, index: get(words, index - 1).isin(*markers))


def extract_bigrams(text: ColumnOrName) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""

    def to_bigrams(words: Column) -> Column:
        return zip_with(lag_words(words), words, lambda a, b: concat(a, lit(" "), b))

    return array_compact(let(tokens(text), to_bigrams))


def split_sentences(clean_text: ColumnOrName) -> Column:
    """Split cleaned text into sentences at each space that follows ".", "?" or "!"."""
    return split(clean_text, r" (?<=[.?!] )")


def _join_regex_matches(text: Column, pattern: str) -> Column:
    """Extract all matches of the pattern and join them with spaces."""
    return concat_ws(" ", regexp_extract_all(text, lit(pattern), 0))
