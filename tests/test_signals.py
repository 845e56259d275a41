"""Test signals and alerts on synthetic data with hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from newsflow.signals import novelty, sessions, topics, words
from newsflow.sources.schemas import SESSIONS
from tests.compare import assert_rows, get_physical_plan
from tests.made_up import article, at, bronze, day, frame, lexicon, news, silver


def make_daily_articles(spark, polarity_by_day):
    """Build a silver DataFrame with one article per day offset and one with a null publish date."""
    rows = [
        news(day_offset, 24 * day_offset, polarity)
        for day_offset, polarity in polarity_by_day.items()
    ]
    return silver(spark, *rows, news(-1, 0, 1.0, publish_date=None))


def test_trend_uses_calendar_window_and_skips_days_without_articles(spark):
    result_df = topics.compute_sentiment_trend(
        make_daily_articles(spark, {0: 0.5, 6: 0.25, 7: -0.75})
    )
    assert_rows(
        result_df.select("publish_date", "trailing_sentiment", "trailing_days"),
        [(day(0), 0.5, 1), (day(6), 0.375, 2), (day(7), -0.25, 2)],
    )


def test_day_without_articles_resets_streak(spark):
    result_df = topics.signals(
        make_daily_articles(spark, {0: 0.5, 1: 0.25, 3: 0.25, 4: -0.5, 9: 0.1})
    )
    assert_rows(
        result_df.drop("topic", "avg_sentiment"),
        [
            (day(0), "bullish", None, None, 1),
            (day(1), "bullish", "bullish", -0.25, 2),
            (day(3), "bullish", None, None, 1),
            (day(4), "bearish", "bullish", -0.75, 1),
            (day(9), "flat", None, None, 1),
        ],
    )


def test_volume_spike_requires_more_than_three_times_baseline(spark):
    volumes = {
        "exactly": {0: 28, 14: 6},
        "above": {-1: 99, 0: 28, 14: 7},
        "few": {0: 1, 14: 4},
        "no baseline": {14: 50},
    }
    topic_days = [
        (t, n)
        for t, counts in volumes.items()
        for n in counts
        for _ in range(counts[n])
    ]
    silver_df = silver(
        spark,
        *(
            news(0, 24 * day_offset, 0.5, topic=topic)
            for topic, day_offset in topic_days
        ),
    )
    result_df = topics.detect_volume_spikes(
        topics.aggregate_topic_daily(silver_df)
    ).filter(f"publish_date = '{day(14)}'")
    assert_rows(result_df, [("above", day(14), 7, 2.0, 3.5, 0.5)])


def test_late_article_affects_history_only_from_its_ingestion_date(spark):
    silver_df = silver(spark, news(1, 0, 0.5), news(2, 72, 0.0, publish_date=day(0)))
    assert_rows(
        topics.build_point_in_time_history(silver_df).drop("topic", "publish_date"),
        [(day(0), day(3), 1, 0.5), (day(3), None, 2, 0.25)],
    )


def test_decayed_index_has_three_day_half_life(spark):
    silver_df = silver(spark, news(1, 0, 0.5, impact_score=2.0), news(2, 72, -1.0))
    decayed_rows = [
        (day(age), int(age == 0), 2 * 0.5 ** (age / 3), 0.5) for age in range(3)
    ]
    assert_rows(
        topics.compute_decayed_index(silver_df).drop("topic"),
        [*decayed_rows, (day(3), 1, 2.0, -0.25)],
    )


def test_sentiment_words_are_ranked_by_absolute_total_contribution(spark):
    bronze_df = bronze(
        spark, article(1, "Bad bad good flat"), article(2, "bad dull fair", 6 * 24)
    )
    assert_rows(
        words.find_top_sentiment_words(bronze_df, lexicon(spark), count=3).drop(
            "topic", "week_start"
        ),
        [(1, "bad", 3, 2, -1500), (2, "good", 1, 1, 700), (3, "dull", 1, 1, -100)],
    )


def test_trending_terms_compare_distinct_headlines_with_previous_seven_days(spark):
    titles = [
        (0, "frost"),
        (1, "oil"),
        *[(8, "oil frost frost")] * 3,
        (8, "Frost, oil, ice"),
    ]
    bronze_df = bronze(
        spark, *(article(0, title, 24 * day_offset) for day_offset, title in titles)
    )
    expected = [(day(8), 1, "frost", 2, 0, 2.0), (day(8), 2, "oil", 2, 1, 1.0)]
    assert_rows(words.find_trending_terms(bronze_df), expected)


def test_article_at_market_close_belongs_to_next_session(spark):
    calendar = [(1, "X", day(0), at(9), at(16)), (2, "X", day(1), at(33), at(40))]
    polarity_by_hour = {-152.5: 1.0, -152: 0.25, 9: 0.5, 16: -0.5, 40: 1.0}
    silver_df = silver(
        spark, *(news(0, hour, polarity) for hour, polarity in polarity_by_hour.items())
    )
    result_df = sessions.aggregate_session_sentiment(
        silver_df, frame(spark, SESSIONS, calendar)
    )
    expected = [(1, 1, 1, 0.25, 0.5), (2, 1, 0, -0.5, None)]
    assert_rows(result_df.drop("topic", "venue", "trade_date"), expected)


def test_novelty_lookback_window_is_exactly_168_hours(spark):
    rows = [
        news(2, 0, 0, "QAA", title="mine strike"),
        news(1, 0, 0, "QAA", "QBB", title="Mine flood flood"),
        news(3, 168, 0, "QAA", title="strike ends"),
        news(4, 168.001, 0, "QAA", title="flood ends mine work"),
    ]
    assert_rows(
        novelty.compute_news_novelty(silver(spark, *rows)),
        [
            (1, "QAA", 0, 2, 2, 1.0),
            (1, "QBB", 0, 2, 2, 1.0),
            (2, "QAA", 1, 2, 1, 0.5),
            (3, "QAA", 2, 2, 1, 0.5),
            (4, "QAA", 1, 4, 3, 0.75),
        ],
    )


def test_novelty_plan_avoids_sort_aggregate(spark):
    novelty_df = novelty.compute_news_novelty(silver(spark, news(1, 0, 0, "QAA")))
    assert "SortAggregate" not in get_physical_plan(novelty_df)


def test_task_count_scales_with_word_count_and_skewed_ticker_is_split(spark):
    def get_slice_stats(row_count):
        ticker_expr = "if(id % 3 = 0, 'QAA', string(id % 100)) ticker"
        mentions_df = spark.range(row_count).selectExpr(
            "id row_id", ticker_expr, "0 period", "500 word_count"
        )
        sliced_df, num_tasks = novelty._assign_slices(mentions_df)
        return (
            num_tasks,
            sliced_df.groupBy("ticker", "slice").count().agg(F.max("count")).first()[0],
        )

    (base_tasks, base_max_slice), (scaled_tasks, scaled_max_slice) = get_slice_stats(
        20_000
    ), get_slice_stats(200_000)
    assert scaled_tasks == 10 * base_tasks
    assert scaled_max_slice < 1.2 * base_max_slice


@pytest.mark.parametrize("uses_per_slice", [1, 5, 1000])
def test_novelty_edge_cases_are_independent_of_slice_size(
    spark, monkeypatch, uses_per_slice
):
    monkeypatch.setattr(novelty, "_USES_PER_SLICE", uses_per_slice)
    rows = [
        news(None, 0, 0, "QAA", title="mine"),
        news(9, 0, 0, "QAA", title="mine flood"),
        *[news(2, 1, 0, "QAA", title="flood strike")] * 2,
        news(3, 2, 0, "QAA", None, title=None),
        news(4, 3, 0, "QAA", title="?!"),
        news(5, 0, 0, "QAA", title="ends", ingestion_timestamp=None),
        news(6, 169, 0, "QAA", title="mine flood strike ends"),
        news(7, 0, 0, "QBB", title="pit opens"),
        news(7, 1, 0, "QBB", title="pit shuts for now"),
        news(8, 0, 0, title="no ticker"),
    ]
    assert_rows(
        novelty.compute_news_novelty(silver(spark, *rows)),
        [
            (9, "QAA", 1, 2, 1, 0.5),
            (2, "QAA", 2, 2, 1, 0.5),
            (2, "QAA", 3, 2, 1, 0.5),
            (3, "QAA", 4, 0, 0, 0.0),
            (4, "QAA", 5, 0, 0, 0.0),
            (6, "QAA", 4, 4, 2, 0.5),
            (7, "QBB", 0, 2, 5, 2.5),
            (7, "QBB", 1, 4, 5, 1.25),
        ],
    )


def test_novelty_handles_empty_input_and_null_title(spark):
    assert_rows(novelty.compute_news_novelty(silver(spark)), [])
    null_title_df = silver(spark, news(1, 0, 0, "QAA", title=None))
    assert_rows(novelty.compute_news_novelty(null_title_df), [(1, "QAA", 0, 0, 0, 0.0)])
