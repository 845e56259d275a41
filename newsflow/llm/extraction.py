"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often tokens in the same context
were content on labelled pages. A single linear scan finds the best contiguous region. Boilerplate
embedded in that region, such as an advert between two paragraphs, is then removed.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from newsflow.functions.values import ColumnOrName
from newsflow.llm.html_layout import LayoutContext, Token, tokenize_page
from newsflow.llm.sampling import draw
from newsflow.llm.texts import TextFunction, map_texts, sanitize_text

MAX_LABELLED_PAGES = 5000

# Each context feature's contribution to the prior log odds that a token is content.
_PRIOR_BY_FRAME = {"article": 3.0, "undeclared": 0.0, "outside": -3.0}
_PRIOR_BY_KIND = {
    "headline": 3.5,
    "prose": 1.0,
    "other": 0.0,
    "tag": 1.0,
    "links": -9.0,
}
_PRIOR_IN_CORE = 3.0
_PRIOR_OFF_CORE = -2.0
_PRIOR_LONG = 0.5
_PRIOR_FURNITURE = -12.0
# Strength of the prior, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 20
_LEAST_WORD_SCORE, _LEAST_TAG_COST = 1e-6, 0.01
_ARTICLE_TAG_PATTERN = r"(?i)<article[\s/>]"
_CONTEXT_COUNTS_SCHEMA = (
    "frame string, in_core boolean, kind string, is_long boolean, is_furniture boolean,"
    " content bigint, total bigint"
)


@dataclass(frozen=True)
class Extractor:
    """Main text extraction model, holding (content, total) labelled token counts per context."""

    counts: Mapping[LayoutContext, tuple[int, int]] = field(default_factory=dict)

    def weight(self, context: LayoutContext) -> float:
        """Return the score for a context: positive for a word, negative for a tag."""
        content_count, total_count = self.counts.get(context, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * _prior_probability(context)) / (
            total_count + _PRIOR_TOKENS
        )
        if context.kind == "tag":
            return -max(1 - probability, _LEAST_TAG_COST)
        return max(2 * probability - 1, _LEAST_WORD_SCORE)

    def main_text(self, html: ColumnOrName) -> Column:
        """Extract a page's article text: one line per block, entities decoded, whitespace collapsed.

        The result is empty for null, empty or boilerplate-only pages. If regions tie on score,
        the first is used.
        """
        return map_texts(html, self.extractor, "string")

    def extractor(self) -> TextFunction:
        """Return a function that applies the `main_text` extraction to an Arrow array."""
        cached_weight = cache(self.weight)

        def extract(html: str) -> str:
            tokens = tokenize_page(html)
            scores = (
                cached_weight(token.context) * (token.words if token.text else 1)
                for token in tokens
            )
            return "\n".join(
                _group_text_by_line(
                    filter(_is_body_text, tokens[find_max_subarray(scores)])
                ).values()
            )

        return lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string())


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice using Kadane's algorithm; empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for idx, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = idx, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, idx + 1)
            best_sum = running_sum
    return best_slice


def fit_extractor(
    pages: DataFrame,
    known_text: ColumnOrName | None = None,
    max_pages: int = MAX_LABELLED_PAGES,
) -> Extractor:
    """Fit context counts on about `max_pages` distinct labelled pages, sampled by a hash of `html`.

    `known_text` is a page's ground-truth main text, one line per block. If it is omitted, null or
    empty, labels come from the page's `<article>` element, and pages without one are skipped. Each
    page is also counted as if it had no semantic markup, to generalize to pages that lack it.

    Only distinct pages with a known text or an `<article>` tag are sampled, however rare they are.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for batch in batches:
            for html, label_text in zip(batch["html"], batch["known"]):
                for context, is_content in _label_tokens(
                    tokenize_page(html.as_py()), label_text.as_py()
                ):
                    for variant in {
                        context,
                        context._replace(frame="undeclared", is_furniture=False),
                    }:
                        content_counts[variant] += is_content
                        total_counts[variant] += 1
        rows = [
            {
                **ctx._asdict(),
                "content": content_counts[ctx],
                "total": total_counts[ctx],
            }
            for ctx in total_counts
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    known_text_col = sanitize_text(lit(None) if known_text is None else known_text)
    labelled_pages = pages.select(
        sanitize_text("html").alias("html"), known_text_col.alias("known")
    )
    labelled_pages = labelled_pages.filter(
        (col("known") != "") | col("html").rlike(_ARTICLE_TAG_PATTERN)
    )
    num_pages = labelled_pages.select(xxhash64("html", "known")).distinct().count()
    sample = labelled_pages.filter(draw("html") * num_pages < max_pages).distinct()
    counts = (
        sample.mapInArrow(count_contexts, _CONTEXT_COUNTS_SCHEMA)
        .groupBy(*LayoutContext._fields)
        .sum("content", "total")
    )
    return Extractor({LayoutContext(*row[:-2]): row[-2:] for row in counts.collect()})


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from `html`.

    Duplicate rows are kept, other columns pass through unchanged (including nulls), and empty
    input produces empty output.
    """
    return pages.withColumn("text", extractor.main_text("html"))


def _label_tokens(
    tokens: Sequence[Token], known_text: str
) -> Iterator[tuple[LayoutContext, bool]]:
    """Yield (context, is_content) pairs. Tags between the first and last content words are content."""
    if known_text:
        known_lines = {" ".join(line.split()) for line in known_text.splitlines()}
        body_lines = _group_text_by_line(filter(_is_body_text, tokens))
        content_lines = {
            line_number
            for line_number, line in body_lines.items()
            if line in known_lines
        }
    else:
        content_lines = {
            token.line for token in tokens if token.context.frame == "article"
        }
    content_indices = {
        idx
        for idx, token in enumerate(tokens)
        if token.words and token.line in content_lines and _is_body_text(token)
    }
    if content_indices:
        content_range = range(min(content_indices), max(content_indices))
        for idx, token in enumerate(tokens):
            if token.words or not token.text:
                yield token.context, idx in (
                    content_indices if token.words else content_range
                )


def _is_body_text(token: Token) -> bool:
    return not token.context.is_furniture and token.context.kind not in ("tag", "links")


def _group_text_by_line(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the text of each non-empty line, keyed by line number."""
    lines = groupby(tokens, attrgetter("line"))
    words_by_line = (
        (line_number, "".join(token.text for token in line).split())
        for line_number, line in lines
    )
    return {
        line_number: " ".join(words) for line_number, words in words_by_line if words
    }


def _prior_probability(context: LayoutContext) -> float:
    log_odds = (
        _PRIOR_BY_FRAME[context.frame]
        + _PRIOR_BY_KIND[context.kind]
        + (_PRIOR_IN_CORE if context.in_core else _PRIOR_OFF_CORE)
        + _PRIOR_LONG * context.is_long
        + _PRIOR_FURNITURE * context.is_furniture
    )
    return 1 / (1 + math.exp(-log_odds))
