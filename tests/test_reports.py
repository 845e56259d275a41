"""Test dashboard metrics and reports on synthetic data with hand-calculated results."""

import math

from newsflow.reports import companies, dashboard, headlines, profiles
from newsflow.reports.archive import ArchiveIndex
from newsflow.sources.schemas import LISTINGS
from tests.compare import assert_rows
from tests.made_up import article, bronze, day, frame, news, silver


def test_articles_today_uses_latest_ingestion_date(spark):
    today_rows = [news(n, 24, 0, url=url) for n, url in enumerate(["a", "a", None])]
    other_rows = [
        news(3, 0, 0),
        *(news(4, 0, 0, publish_date=date) for date in (None, day(2))),
    ]
    assert_rows(
        dashboard.articles_today(silver(spark, *today_rows, *other_rows)),
        [(day(1), 3, 1, 1)],
    )


def test_overall_sentiment_is_weighted_by_article_count(spark):
    silver_df = silver(
        spark, news(1, 0, 0.5), news(2, 0, 0.5), news(3, 0, -0.25, source="other")
    )
    assert_rows(
        dashboard.sentiment_by_source(silver_df),
        [("api", False, 2, 0.5), ("other", False, 1, -0.25), (None, True, 3, 0.25)],
    )


def test_commodity_shares_are_relative_to_total_mentions(spark):
    commodities_by_polarity = {0.5: ["gold", "oil"], -0.25: ["gold"], 1.0: []}
    rows = [
        news(0, 0, polarity, mentioned_commodities=names)
        for polarity, names in commodities_by_polarity.items()
    ]
    assert_rows(
        dashboard.compute_commodity_shares(silver(spark, *rows)),
        [("gold", 2, 2 / 3, 0.125, 1, 1, 0), ("oil", 1, 1 / 3, 0.5, 1, 0, 0)],
    )


def test_quartiles_are_interpolated_and_single_value_has_null_stddev(spark):
    rows = [
        *(news(0, 0, polarity) for polarity in (0.0, 0.0, 0.5, 1.0)),
        news(0, 0, 0.5, topic="oil"),
    ]
    result_df = dashboard.compute_summary_statistics(silver(spark, *rows)).filter(
        "metric = 'polarity'"
    )
    assert_rows(
        result_df.drop("metric"),
        [
            ("gold", 4, 0.375, math.sqrt(0.6875 / 3), 0.0, 0.0, 0.25, 0.625, 1.0),
            ("oil", 1, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5),
        ],
    )


def test_rollup_counts_url_shared_by_two_topics_once(spark):
    rows = [
        news(1, 0, 0.5, url="a"),
        news(2, 0, 0.25, url="a", topic="oil"),
        news(3, 0, 0.0),
    ]
    cube_df = dashboard.build_dashboard_cube(silver(spark, *rows)).filter(
        "rolled_up IN (11, 15)"
    )
    assert_rows(
        cube_df.select("topic", "article_count", "url_count", "avg_sentiment"),
        [("gold", 2, 2, 0.25), ("oil", 1, 1, 0.25), (None, 3, 2, 0.25)],
    )


def test_alert_threshold_is_compared_at_six_decimals(spark):
    impact_scores = [2.5, 2.4999996, 2.4999994]
    silver_df = silver(
        spark,
        *(news(n, 0, 0, impact_score=value) for n, value in enumerate(impact_scores)),
    )
    assert_rows(headlines.select_alerts(silver_df).select("row_id"), [(0,), (1,)])


def test_headline_deduplication_keeps_highest_impact_then_lowest_id(spark):
    titles_and_impacts = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 2.0000001),
        ("b", 2.0),
        ("", 3.0),
        ("c", 1.0),
    ]
    silver_df = silver(
        spark,
        *(
            news(
                n,
                n % 4,
                0,
                title=title,
                clean_title=title,
                impact_score=impact,
                url=str(n % 2),
            )
            for n, (title, impact) in enumerate(titles_and_impacts)
        ),
    )
    deduplicated_df = headlines.deduplicate_headlines(silver_df).select(
        "row_id", "copy_count", "url_count"
    )
    assert_rows(deduplicated_df, [(1, 3, 2), (3, 1, 1), (4, 1, 1), (5, 1, 1)])
    rank_columns = ["impact_rank", "row_id"]
    assert_rows(
        headlines.get_top_headlines(silver_df, 3).select(rank_columns),
        [(1, 4), (2, 1), (3, 3)],
    )
    assert_rows(
        headlines.build_daily_digest(silver_df).select(rank_columns),
        [(1, 1), (2, 3), (3, 5)],
    )
    latest_df = headlines.latest_articles(silver_df, 3).select("recency_rank", "row_id")
    assert_rows(latest_df, [(1, 3), (2, 2), (3, 1)])


def test_article_counts_once_per_ticker_and_once_per_sector(spark):
    listings = [
        (n, symbol, "firm", "mining", "X", day(-9))
        for n, symbol in enumerate(["QA", "QB"])
    ]
    later_rows = [news(2, 7 * 24, -0.5, "QA"), news(3, 21 * 24, 0.25, "QA")]
    silver_df = silver(spark, news(1, 0, 0.5, "QA", "QB", "QZ"), *later_rows)
    assert_rows(
        companies.aggregate_sector_weekly(
            silver_df, frame(spark, LISTINGS, listings)
        ).drop("sector"),
        [
            (day(0), 1, 2, 0.5, None),
            (day(7), 1, 1, -0.5, 0.5),
            (day(21), 1, 1, 0.25, None),
        ],
    )
    monday_df = (
        companies.aggregate_ticker_daily(silver_df)
        .filter(f"publish_date = '{day(0)}'")
        .drop("publish_date")
    )
    assert_rows(
        monday_df, [(ticker, 1, 1, 1, 0, 0.5, 1.0) for ticker in ("QA", "QB", "QZ")]
    )


def test_hourly_topic_share_excludes_null_publish_timestamps(spark):
    rows = [news(0, hour, 0.5, publish_hour=hour) for hour in (9, 9, 9, 20)]
    undated_row = news(0, 0, 0, publish_timestamp=None)
    result_df = profiles.build_hour_of_week_profile(silver(spark, *rows, undated_row))
    shares_df = result_df.select("publish_hour", "article_count", "topic_share")
    assert_rows(shares_df, [(9, 3, 0.75), (20, 1, 0.25)])


def test_outlet_is_compared_with_all_articles_from_same_days(spark):
    rows = [
        news(1, 0, 0.5, url="HTTP://www.A.example:80/x", author="Ann"),
        news(2, 24, 1.0, url="https://a.example?y", author=""),
        news(3, 0, -0.5, url="a.example/z"),
    ]
    assert_rows(
        profiles.build_outlet_profiles(silver(spark, *rows)),
        [("a.example", 2, 2, 1, 0.75, 0.5, 0.5), (None, 1, 1, 0, -0.5, 0.5, 0.0)],
    )


def test_persisted_archive_index_ranks_latest_versions_by_bm25(spark, tmp_path):
    rows = [
        article(1, "gold gold gold", url="revised"),
        article(2, "Gold, gold and oil", 1, url="revised"),
        *(article(n, "oil well") for n in (4, 3)),
        article(5),
        article(6, "gold", url=""),
    ]
    ArchiveIndex(spark, str(tmp_path)).build(bronze(spark, *rows))
    search_rows = [
        ("metal", "GOLD bar"),
        ("metal", "gold"),
        ("fuel", "oil"),
        ("crop", "rye"),
    ]
    searches_df = frame(spark, "search string, text string", search_rows)
    result_df = (
        ArchiveIndex(spark, str(tmp_path))
        .search(searches_df, length=2)
        .drop("url", "title")
    )
    gold_score = math.log(1 + 3.5 / 1.5) * 4.4 / (2 + 1.2 * 1.75)
    oil_score = math.log(1 + 1.5 / 3.5)
    assert_rows(
        result_df,
        [
            ("metal", 1, 2, gold_score),
            ("fuel", 1, 3, oil_score),
            ("fuel", 2, 4, oil_score),
        ],
    )
