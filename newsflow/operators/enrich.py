"""Enrich raw articles with the derived columns of the silver layer.

Each value depends on a single article, so enrichment is one projection without a shuffle, and
Spark prunes columns that are unused downstream. Streams are enriched one micro-batch at a time.

Building the expressions takes thousands of calls into the JVM. They hold no data, so they are
cached per configuration instead of being rebuilt for every load or micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    from_utc_timestamp,
    lit,
    size,
)

from newsflow.functions import mentions, times
from newsflow.functions.scores import (
    DEFAULT_IMPACT_WEIGHTS,
    ImpactWeights,
    impact_score,
)
from newsflow.functions.text import normalize_text, joined
from newsflow.functions.values import ColumnOrName
from newsflow.operators.sentiment import Scorer, with_sentiment
from newsflow.sources.schemas import ENRICHMENT


@dataclass(frozen=True)
class EnrichmentConfig:
    """Configuration for article enrichment.

    `market_hours` gives the first and last hour, both inclusive, in the `market_zone` time zone.
    With `use_clean_text`, markup is stripped before sentiment scoring and mention extraction.
    """

    commodity_keywords: Sequence[str] = mentions.COMMODITY_KEYWORDS
    ticker_stop_words: Sequence[str] = mentions.TICKER_STOP_WORDS
    impact_weights: ImpactWeights = DEFAULT_IMPACT_WEIGHTS
    market_hours: Sequence[int] = (9, 16)
    market_zone: str = "UTC"
    use_clean_text: bool = False

    def __post_init__(self):
        for name in ("commodity_keywords", "ticker_stop_words", "market_hours"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def read(self, *fields: str) -> list[ColumnOrName]:
        """Return the text fields for mention extraction, normalised if `use_clean_text` is set."""
        return [
            normalize_text(field) if self.use_clean_text else field for field in fields
        ]


DEFAULT_ENRICHMENT_CONFIG = EnrichmentConfig()


def enrich(
    articles: DataFrame,
    scorer: Scorer,
    rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG,
) -> DataFrame:
    """Add cleaned text, sentiment, mentions, impact score and time features to the articles."""
    scored = with_sentiment(articles, scorer, use_clean_text=rules.use_clean_text)
    parsed = scored.withColumns(
        _clean_text_columns() | _mention_columns(rules) | _publish_date_columns()
    )
    derived = parsed.withColumns(
        _mention_count_columns() | _time_feature_columns(rules)
    )
    return with_impact(derived, rules).select(*articles.columns, *ENRICHMENT.names)


def with_clean_text(articles: DataFrame) -> DataFrame:
    """Add `clean_title` and `clean_content`."""
    return articles.withColumns(_clean_text_columns())


def with_mentions(
    articles: DataFrame, rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG
) -> DataFrame:
    """Add `mentioned_commodities`, `mentioned_tickers` and their counts, from title and content."""
    return articles.withColumns(_mention_columns(rules)).withColumns(
        _mention_count_columns()
    )


def with_commodities(
    articles: DataFrame, rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG
) -> DataFrame:
    """Add or replace only `mentioned_commodities` and `commodity_count`."""
    column = "mentioned_commodities"
    extracted = articles.withColumn(column, _mention_columns(rules)[column])
    return extracted.withColumn("commodity_count", size(column))


def with_impact(
    scored: DataFrame, rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG
) -> DataFrame:
    """Add `impact_score`. The input must have the polarity and both mention count columns."""
    return scored.withColumns(_impact_columns(rules))


def with_time_features(
    articles: DataFrame, rules: EnrichmentConfig = DEFAULT_ENRICHMENT_CONFIG
) -> DataFrame:
    """Add the publication timestamp, local date, UTC hour and weekday, and `is_market_hours`.

    Weekdays run from 1 (Sunday) to 7. An unparseable timestamp yields nulls and sets
    `is_market_hours` to false.
    """
    return articles.withColumns(_publish_date_columns()).withColumns(
        _time_feature_columns(rules)
    )


@lru_cache
def _clean_text_columns() -> dict[str, Column]:
    return {
        "clean_title": normalize_text("title"),
        "clean_content": normalize_text("content"),
    }


@lru_cache
def _mention_columns(rules: EnrichmentConfig) -> dict[str, Column]:
    text = joined(*rules.read("title", "content"))
    return {
        "mentioned_commodities": mentions.extract_commodities(
            text, rules.commodity_keywords
        ),
        "mentioned_tickers": mentions.extract_tickers(text, rules.ticker_stop_words),
    }


@lru_cache
def _mention_count_columns() -> dict[str, Column]:
    return {
        "commodity_count": size("mentioned_commodities"),
        "ticker_count": size("mentioned_tickers"),
    }


@lru_cache
def _impact_columns(rules: EnrichmentConfig) -> dict[str, Column]:
    return {"impact_score": impact_score(rules.impact_weights)}


@lru_cache
def _publish_date_columns() -> dict[str, Column]:
    return {
        "publish_timestamp": times.parse_timestamp("published_at"),
        "publish_date": times.parse_local_date("published_at"),
    }


@lru_cache
def _time_feature_columns(rules: EnrichmentConfig) -> dict[str, Column]:
    publish_ts = col("publish_timestamp")
    market_hour = times.utc_hour(from_utc_timestamp(publish_ts, rules.market_zone))
    return {
        "publish_hour": times.utc_hour(publish_ts),
        "publish_day_of_week": dayofweek(times.utc_date(publish_ts)),
        "is_market_hours": coalesce(
            market_hour.between(*rules.market_hours), lit(False)
        ),
    }
