"""Sentiment scoring with a pluggable scorer.

`with_sentiment` implements the shared logic: selecting the input text, treating blank text as
neutral and mapping polarity to a label. A scorer only supplies polarity and subjectivity.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    greatest,
    least,
    lit,
    pandas_udf,
    signum,
    size,
    transform,
    when,
)

from newsflow.functions.identity import TEXT_FIELDS
from newsflow.functions.scores import sentiment_label
from newsflow.functions.text import (
    normalize_text,
    is_blank,
    joined,
    tokens,
    words_after,
)
from newsflow.functions.values import ColumnOrName, array_sum, ratio_or_zero
from newsflow.operators.words import MAX_INLINE_WORDS, WordLookup

# Negations flip and halve the next word's polarity; intensifiers amplify it. Factors are in tenths.
NEGATIONS = ("not", "no", "never", "hardly")
NEGATION_TENTHS = -5
INTENSIFIERS = ("very", "extremely", "highly")
INTENSIFIER_TENTHS = 13


class Scorer(Protocol):
    """Interface for computing the polarity and subjectivity of text."""

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the double columns `polarity` (-1 to 1) and `subjectivity` (0 to 1)."""


def with_sentiment(
    articles: DataFrame,
    scorer: Scorer,
    fields: Sequence[str] = TEXT_FIELDS,
    *,
    use_clean_text: bool = False,
) -> DataFrame:
    """Add `sentiment_polarity`, `sentiment_subjectivity` and `sentiment_label`.

    The scorer receives the fields joined by spaces. Any extra columns it adds are preserved.
    """
    text, sentiment_columns = _build_text_and_sentiment_columns(
        tuple(fields), use_clean_text
    )
    return scorer.score(articles, text).withColumns(sentiment_columns)


@lru_cache
def _build_text_and_sentiment_columns(
    names: tuple[str, ...], cleaned: bool
) -> tuple[Column, dict[str, Column]]:
    fields = [normalize_text(name) if cleaned else name for name in names]
    all_blank = reduce(operator.and_, map(is_blank, fields))
    polarity, subjectivity = (
        when(all_blank, 0.0).otherwise(col(name))
        for name in ("polarity", "subjectivity")
    )
    return joined(*fields), {
        "sentiment_polarity": polarity.cast("float"),
        "sentiment_subjectivity": subjectivity.cast("float"),
        "sentiment_label": when(all_blank, "neutral").otherwise(
            sentiment_label("polarity")
        ),
    }


@lru_cache
def _mean_score_columns() -> dict[str, Column]:
    denominator = col("matched_tokens") * 1000.0
    return {
        name: ratio_or_zero(array_sum(col(f"matches.{name}_milli")), denominator)
        for name in ("polarity", "subjectivity")
    }


class LexiconScorer:
    """Default scorer that averages the scores of a text's lexicon words, counting each occurrence.

    The lexicon has the columns `word`, `polarity_milli` and `subjectivity_milli`. Scores are
    summed as integer thousandths and divided once, so a mean of exactly 0.1 stays neutral.
    """

    def __init__(self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        word_scores = lexicon.select("word", "polarity_milli", "subjectivity_milli")
        self._words = WordLookup(word_scores, max_inline_words)

    def match(self, df: DataFrame, text: ColumnOrName) -> DataFrame:
        """Add `tokens`, their lexicon scores as `matches`, and the `matched_tokens` count."""
        tokenised = df.withColumn("tokens", tokens(text))
        matched = self._words.look_up(tokenised, "tokens", into="matches")
        return matched.withColumn("matched_tokens", size("matches"))

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the mean `polarity` and `subjectivity`, along with the columns from `match`."""
        return self.match(df, text).withColumns(_mean_score_columns())


class NegationScorer(LexiconScorer):
    """Lexicon scorer that handles negations ("not good") and intensifiers ("very good").

    Only the token directly before a lexicon word modifies it.
    """

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the scores, `negated_tokens` and `intensified_tokens`."""
        scored = super().score(df, text)
        for column, modifiers in (
            ("negated", NEGATIONS),
            ("intensified", INTENSIFIERS),
        ):
            modified = scored.withColumn(column, words_after("tokens", modifiers))
            scored = self._words.look_up(modified, column, into=column)

        def intensify(polarity_milli: Column) -> Column:
            return greatest(
                lit(-10_000), least(polarity_milli * INTENSIFIER_TENTHS, lit(10_000))
            )

        def sum_polarity(column: str) -> Column:
            return array_sum(col(f"{column}.polarity_milli"))

        weighted_sum = (
            10
            * (
                sum_polarity("matches")
                - sum_polarity("negated")
                - sum_polarity("intensified")
            )
            + NEGATION_TENTHS * sum_polarity("negated")
            + array_sum(transform("intensified.polarity_milli", intensify))
        )
        return scored.withColumns(
            {
                "polarity": ratio_or_zero(
                    weighted_sum, col("matched_tokens") * 10_000.0
                ),
                "negated_tokens": size("negated"),
                "intensified_tokens": size("intensified"),
            }
        )


class WordBalanceScorer(LexiconScorer):
    """Scorer that counts positive and negative words, ignoring the magnitude of their scores.

    Polarity is (positive - negative) / (positive + negative). Subjectivity is the fraction of all
    tokens that are positive or negative.
    """

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the count-based `polarity` and `subjectivity`."""
        signs = transform(
            "matches.polarity_milli", lambda polarity: signum(polarity).cast("int")
        )
        with_signs = self.match(df, text).withColumn("signs", array_remove(signs, 0))
        return with_signs.withColumns(
            {
                "polarity": ratio_or_zero(array_sum(col("signs")), size("signs")),
                "subjectivity": ratio_or_zero(size("signs"), size("tokens")),
            }
        )


@dataclass(frozen=True)
class FunctionScorer:
    """Scorer that wraps a Python function mapping text to `(polarity, subjectivity)`.

    Texts arrive in Arrow batches. The function is called once per distinct text in a batch, and
    never on blank text.
    """

    function: Callable[[str], tuple[float, float]]

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the `polarity` and `subjectivity` returned by the function."""
        score_fn = self.function

        @pandas_udf("polarity double, subjectivity double")
        def score_batch(texts: pd.Series) -> pd.DataFrame:
            scores = {
                t: tuple(score_fn(t)) if t.strip() else (0.0, 0.0) for t in set(texts)
            }
            pairs = [scores[t] for t in texts]
            return pd.DataFrame(
                pairs, columns=["polarity", "subjectivity"], dtype="float64"
            )

        return df.withColumn("_scores", score_batch(text)).select(
            *df.columns, "_scores.*"
        )
