"""Test sketch-based estimates against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from newsflow.functions.text import normalize_text, tokens
from newsflow.inputs import InputReader
from newsflow.sketches import distributions, queries, urls
from tests.compare import collect_rows


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputReader(spark, awkward_dir)


def test_distinct_urls_at_every_grain(spark, inputs):
    fetches = collect_rows(
        inputs.articles.filter("url != ''").select("topic", "ingestion_date", "url")
    )
    first_day_by_topic = {topic: day for topic, day, _ in sorted(fetches, reverse=True)}
    urls_by_period = defaultdict(list)
    for topic, day, url in fetches:
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "all": first_day_by_topic[topic],
        }
        for grain, start in period_starts.items():
            urls_by_period[topic, grain, start].append(url)

    result_rows = collect_rows(queries.approx_distinct_articles(spark, inputs.data_dir))
    assert sorted(row[:3] for row in result_rows) == sorted(urls_by_period)
    for *period, row_count, estimate in result_rows:
        period_urls = urls_by_period[tuple(period)]
        assert row_count == len(period_urls)
        assert estimate == pytest.approx(len(set(period_urls)), rel=0.05, abs=2)


def test_feed_overlaps(spark, inputs):
    api_urls_df = inputs["raw_articles"].select("source", "url")
    urls_by_feed = defaultdict(set)
    for feed, url in collect_rows(
        api_urls_df.union(inputs["wire_items"].select("provider", "story.link"))
    ):
        if url:
            urls_by_feed[feed].add(url)
    expected = [
        (
            a,
            b,
            len(urls_by_feed[a] | urls_by_feed[b]),
            len(urls_by_feed[a] & urls_by_feed[b]),
        )
        for a, b in combinations(sorted(urls_by_feed), 2)
    ]
    assert (
        sorted(collect_rows(queries.approx_source_overlap(spark, inputs.data_dir)))
        == expected
    )


def test_url_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark, inputs
):
    fetches_df = spark.range(2_000_000).selectExpr(
        "if(id < 1000000, 'a', 'b') AS source",
        "string(id % 1600000) AS url",
        "'gold' AS topic",
        "date_add(DATE '2024-03-04', int(id / 500000)) AS ingestion_date",
    )
    ((*_, union_size, intersection_size),) = collect_rows(
        urls.estimate_feed_overlaps(fetches_df, inputs["wire_items"].limit(0))
    )
    assert union_size == pytest.approx(1_600_000, rel=0.03)
    assert intersection_size == pytest.approx(400_000, abs=16_000)
    periods_df = urls.estimate_distinct_urls_by_period(
        urls.build_daily_url_sketches(fetches_df)
    )
    assert periods_df.filter("grain = 'week'").first().approx_urls == pytest.approx(
        1_600_000, rel=0.05
    )


def test_impact_quantiles_are_within_rank_error_bound(spark, inputs):
    scores = defaultdict(list)
    articles_df = inputs.silver.select("topic", "ingestion_date", "impact_score")
    for topic, day, score in collect_rows(articles_df):
        scores[topic, day.replace(day=1)].append(score)

    result_rows = collect_rows(queries.approx_impact_quantiles(spark, inputs.data_dir))
    assert len(result_rows) == 4 * len(scores)
    for topic, month, percentile, count, estimate in result_rows:
        values = np.array(scores[topic, month])
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1


def assert_frequent_phrases(result_df, articles_df):
    counts = defaultdict(Counter)
    for topic, words in collect_rows(
        articles_df.select("topic", tokens(normalize_text("title")))
    ):
        counts[topic].update(map(" ".join, zip(words, words[1:])))
    totals = {topic: phrases.total() for topic, phrases in counts.items()}

    result_rows = collect_rows(result_df)
    for topic, phrase, total, estimate in result_rows:
        assert total == totals[topic]
        assert counts[topic][phrase] >= 0.0025 * total
        assert abs(estimate - counts[topic][phrase]) <= 0.0025 * total
    assert {row[:2] for row in result_rows} >= {
        (topic, phrase)
        for topic, phrases in counts.items()
        for phrase, count in phrases.items()
        if count >= 0.005 * totals[topic]
    }


def test_frequent_phrases(spark, inputs):
    result_df = queries.approx_frequent_phrases(spark, inputs.data_dir)
    assert_frequent_phrases(result_df, inputs.articles)


def test_frequent_phrases_are_found_when_cardinality_exceeds_sketch_size(spark):
    phrase_suffix = when(col("id") % 3 == 0, col("id") % 50).otherwise(col("id"))
    articles_df = spark.range(150_000).select(
        lit("gold"), concat(lit("up "), phrase_suffix)
    )
    articles_df = articles_df.toDF("topic", "title")
    assert_frequent_phrases(
        distributions.find_frequent_phrases(articles_df), articles_df
    )
