"""Tests for joining news to prices and positions, using synthetic rows and hand-computed results."""

import math

from newsflow.markets import backtest, bars, portfolios, reactions, research
from newsflow.sources.schemas import HOLDINGS, TICKS, TOPICS
from tests.compare import assert_rows, get_physical_plan
from tests.made_up import at, day, frame, news, silver, make_tick

# All times in this module are expressed in hours.
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def topics(spark):
    return frame(spark, TOPICS, [("gold", "metals", "XQGOL"), ("rates", "macro", None)])


def make_daily_trades(spark, *prices):
    """Return a ticks DataFrame with one trade per day, at noon."""
    return frame(
        spark,
        TICKS,
        [make_tick(n, 12 + 24 * n, price) for n, price in enumerate(prices)],
    )


def test_daily_bars_deduplicate_valid_ticks_and_compute_returns_across_gaps(spark):
    ticks = [
        *[make_tick(2, 1, 10.0)] * 2,
        make_tick(1, 1, 12.0, quantity=None),
        make_tick(3, 23.9, 8.0),
        *(
            make_tick(n, 23.95, price)
            for n, price in enumerate([None, 0.0, math.nan, math.inf], 4)
        ),
        make_tick(9, 120, 10.0),
    ]
    result_df = bars.build_daily_bars(frame(spark, TICKS, ticks))
    assert_rows(
        result_df.drop("symbol", "previous_close_time", "next_bar_date"),
        [
            (day(0), 12.0, 12.0, 8.0, 8.0, at(23.9), 20, 3, None, 0.25),
            (day(5), 10.0, 10.0, 10.0, 10.0, at(120), 10, 1, 0.25, None),
        ],
    )


def test_as_of_price_includes_tick_exactly_72_hours_old(spark):
    ticks_df = frame(
        spark,
        TICKS,
        [make_tick(1, 0, 5.0), make_tick(2, 0, 10.0), make_tick(3, 73, 15.0)],
    )
    hours = [72, 72 + MICROSECOND_IN_HOURS, 0, 48.5, -1]
    rows = [
        *(news(n, hour, 0) for n, hour in enumerate(hours)),
        news(9, 0, 0, topic="rates"),
    ]
    result_df = reactions.with_price_reaction(
        silver(spark, *rows), topics(spark), ticks_df
    )
    assert_rows(
        result_df.select("row_id", "base_price", "return_1h", "return_24h"),
        [
            (0, 10.0, 0.5, 0.5),
            (1, None, None, None),
            (2, 10.0, 0.0, 0.0),
            (3, 10.0, 0.0, None),
            (4, None, None, None),
        ],
    )


def test_backtest_assigns_news_exactly_at_close_to_same_bar(spark):
    topic_bars_df = bars.build_topic_bars(
        make_daily_trades(spark, 100.0, 150.0, 180.0, 90.0), topics(spark)
    )
    silver_df = silver(
        spark, news(1, 12, 0.5), news(2, 12 + MICROSECOND_IN_HOURS, -0.25)
    )
    equity_curve_df = backtest.run_backtests(silver_df, topic_bars_df)
    assert_rows(
        equity_curve_df.select(
            "bar_date", "sentiment", "exposure", "strategy_return", "equity"
        ),
        [
            (day(0), 0.5, 1, 0.5, 1.5),
            (day(1), -0.25, -1, -0.2, 1.2),
            (day(2), None, 0, 0.0, 1.2),
        ],
    )
    expected_summary = ("gold", 24, 100, 3, 2, 0.5, 0.2, 0.2, 0.1 / math.sqrt(0.13))
    assert_rows(backtest.summarize_backtests(equity_curve_df), [expected_summary])


def test_attribution_window_excludes_previous_close_and_includes_current_close(spark):
    bars_df = bars.build_daily_bars(make_daily_trades(spark, 100.0, 105.0, 110.0, 55.0))
    rows = [
        news(1, 12, 1.0),
        news(2, 36, 0.5, "XQGOL"),
        news(3, 20, 0.0, "XQGOL", topic="rates", impact_score=2.0),
        news(4, 20, 1.0, topic="rates"),
    ]
    assert_rows(
        reactions.attribute_price_moves(
            silver(spark, *rows), topics(spark), bars_df
        ).drop("symbol"),
        [(day(1), 0.05, 2, 0.25, 3, "title 3"), (day(3), -0.5, 0, None, None, None)],
    )


def test_event_on_non_trading_day_starts_at_next_bar(spark):
    returns = [("QAA", day(0), 0.1), ("QAA", day(3), 0.5)]
    returns += [("QBB", day(0), 0.3), ("QBB", day(3), 0.1)]
    bars_df = frame(spark, "symbol string, bar_date date, daily_return double", returns)
    high_impact_rows = [
        news(n, hour, 0.5, "QAA", impact_score=2.5)
        for n, hour in enumerate([24, 25, 96])
    ]
    result_df = reactions.run_event_study(
        silver(spark, *high_impact_rows, news(9, 24, -0.5, "QAA")), bars_df
    )
    assert_rows(
        result_df, [("positive", -1, 1, -0.1, -0.1), ("positive", 0, 1, 0.2, 0.1)]
    )


def test_lead_lag_detects_sentiment_leading_returns_by_one_day(spark):
    polarities = [0.5, -0.25, 0.25]
    silver_df = silver(
        spark, *(news(n, 24 * n, polarity) for n, polarity in enumerate(polarities))
    )
    returns = [
        ("gold", day(n + 1), polarity / 10) for n, polarity in enumerate(polarities)
    ]
    bars_df = frame(spark, "topic string, bar_date date, daily_return double", returns)
    assert_rows(
        research.compute_lead_lag_correlations(silver_df, bars_df),
        [("gold", 1, 3, 1.0)],
    )


def test_quintiles_use_30_day_lookback_excluding_current_day(spark):
    symbols = ["QA", "QB", "QC", "QD", "QE", "QF"]
    rows = [news(n, -24 * 30, n / 8, symbol) for n, symbol in enumerate(symbols)]
    out_of_window_rows = [news(8, 0, 1.0, "QA"), news(9, -24 * 31, 1.0, "QA")]
    returns = [(symbol, day(0), float(n)) for n, symbol in enumerate(symbols)]
    bars_df = frame(spark, "symbol string, bar_date date, next_return double", returns)
    result_df = research.compute_quintile_returns(
        silver(spark, *rows, *out_of_window_rows), bars_df
    ).drop("bar_date")
    assert_rows(
        result_df,
        [(1, 2, 1 / 16, 0.5), *((n, 1, n / 8, float(n)) for n in range(2, 6))],
    )


def test_exposure_excludes_news_exactly_720_hours_old(spark):
    rows = [
        news(1, 720, 0.5, "QAA"),
        news(2, 0, 1.0, "QBB"),
        news(3, MICROSECOND_IN_HOURS, 0, "QAA"),
    ]
    holdings = [
        (1, 1, "QAA", -100, at(720), None),
        (2, 1, "QBB", 300, at(0), at(721)),
        (3, 1, "QAA", 999, at(0), at(720)),
        (4, 2, "QAA", None, at(0), None),
        (5, 3, "QAA", 999, at(721), None),
    ]
    result_df = portfolios.compute_news_exposure(
        silver(spark, *rows), frame(spark, HOLDINGS, holdings)
    )
    assert_rows(result_df, [(1, 2, 400, 100, -25 / 400), (2, 1, 0, 0, None)])


def test_both_lookback_bounds_are_pushed_down_to_scan(sample):
    as_of = portfolios.get_latest_ingestion_time(sample.silver)
    plan = get_physical_plan(
        portfolios.filter_recent_news(sample.silver, as_of, at(720) - at(0))
    )
    assert "GreaterThan(ingestion_timestamp," in plan
    assert "LessThanOrEqual(ingestion_timestamp," in plan


def test_position_news_window_includes_open_time_and_excludes_close_time(spark):
    rows = [
        news(n, n, polarity, "QAA") for n, polarity in enumerate([-0.5, 0.5, -0.5, 0.0])
    ]
    holdings = [
        (1, 1, "QAA", 5, at(0), at(2)),
        (2, 1, "QAA", -5, at(0), None),
        (3, 1, "QAA", 0, at(2), None),
        (4, 1, "QAA", 5, at(2), at(0)),
        (5, 1, "QAA", 5, at(1), at(2)),
    ]
    result_df = portfolios.summarize_adverse_news(
        silver(spark, *rows), frame(spark, HOLDINGS, holdings)
    )
    assert_rows(
        result_df.drop("portfolio_id", "symbol"),
        [
            (1, 2, 1, at(0)),
            (2, 4, 1, at(1)),
            (3, 2, 0, None),
            (4, 0, 0, None),
            (5, 1, 0, None),
        ],
    )


def test_stress_test_nets_positions_and_treats_missing_returns_as_zero(spark):
    holdings = [
        (1, 1, "QAA", 300),
        (2, 1, "QAA", -100),
        (3, 1, "QBB", -40),
        (4, 2, "QZZ", None),
    ]
    returns = [
        ("QAA", day(0), -0.5),
        ("QBB", day(0), 0.25),
        ("QBB", day(1), -0.5),
        ("QAA", day(2)),
    ]
    shocks_df = frame(
        spark, "topic string, publish_date date", [("oil", day(n)) for n in range(3)]
    )
    bars_df = frame(spark, "symbol string, bar_date date, daily_return double", returns)
    assert_rows(
        portfolios.run_stress_test(
            frame(spark, HOLDINGS, holdings), shocks_df, bars_df
        ),
        [(1, "oil", 2, -45.0, -110.0, day(0)), (2, "oil", 2, 0.0, 0.0, day(0))],
    )
