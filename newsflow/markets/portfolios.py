"""News exposure, stress tests and adverse news metrics for portfolio positions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from newsflow.functions.scores import round_score
from newsflow.functions.times import DAY, shift_timestamp
from newsflow.functions.values import constant
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.rows import explode_tickers
from newsflow.operators.timeline import aggregate_as_of


def get_latest_ingestion_time(articles: DataFrame) -> Column:
    """Return the latest `ingestion_timestamp` as a literal, to allow predicate pushdown."""
    (micros,) = articles.agg(unix_micros(F.max("ingestion_timestamp"))).first()
    return timestamp_micros(lit(micros).cast("bigint"))


def filter_recent_news(
    articles: DataFrame, now: Column, lookback: timedelta
) -> DataFrame:
    """Keep articles ingested in the interval (`now` - `lookback`, `now`]."""
    ingested_at = col("ingestion_timestamp")
    return articles.filter(
        (ingested_at > shift_timestamp(now, -lookback)) & (ingested_at <= now)
    )


def open_positions(holdings: DataFrame, now: Column) -> DataFrame:
    """Return the positions that are open as of `now`."""
    closed_at = col("closed_at")
    return holdings.filter(
        (col("opened_at") <= now) & (closed_at.isNull() | (closed_at > now))
    )


def compute_news_exposure(
    silver: DataFrame,
    holdings: DataFrame,
    lookback: timedelta = 30 * DAY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each portfolio's exposure to recent news on its open positions.

    `as_of` defaults to the latest ingestion time. `weighted_sentiment` is positive when the news
    favours the portfolio's side, long or short. It is normalized by gross notional, so positions
    without news dilute it.
    """
    now = lit(as_of) if as_of else get_latest_ingestion_time(silver)
    mentions = explode_tickers(
        filter_recent_news(silver, now, lookback), "symbol"
    ).groupBy("symbol")
    symbol_sentiment = mentions.agg(avg("sentiment_polarity").alias("tone"))

    positions = open_positions(holdings, now)
    notional = coalesce("notional", lit(0))
    gross_notional = F.sum(F.abs(notional))
    weighted_sum = F.sum(notional * coalesce("tone", lit(0.0)))
    by_portfolio = positions.join(
        prepare_lookup_table(symbol_sentiment), "symbol", "left"
    ).groupBy("portfolio_id")
    return by_portfolio.agg(
        count("*").alias("open_positions"),
        gross_notional.alias("gross_notional"),
        F.sum(when(col("tone").isNull(), 0).otherwise(F.abs(notional))).alias(
            "covered_notional"
        ),
        try_divide(weighted_sum, gross_notional).alias("weighted_sentiment"),
    )


def run_stress_test(
    positions: DataFrame, shocks: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute P&L per portfolio and topic by replaying the returns of historical news shocks.

    `shocks` has a `topic` and `publish_date` for each day of unusual news. A shock becomes a
    scenario if any symbol has a return on that day; symbols without one contribute zero P&L.
    There is at most one scenario per topic and trading day, so they are inlined as a literal.
    """
    shocks = prepare_lookup_table(
        shocks.select("topic", col("publish_date").alias("bar_date"))
    )
    daily_returns = bars.select("symbol", "bar_date", "daily_return").dropna()
    shock_returns = prepare_lookup_table(
        daily_returns.join(shocks, "bar_date", "left_semi")
    )
    scenario_rows = shocks.join(shock_returns, "bar_date", "left_semi").collect()
    scenarios = [
        {"topic": row.topic, "day": str(row.bar_date)} for row in scenario_rows
    ]

    net_notionals = positions.groupBy("portfolio_id", "symbol").agg(
        F.sum("notional").alias("amount")
    )
    by_portfolio_day = net_notionals.join(shock_returns, "symbol", "left").groupBy(
        "portfolio_id", "bar_date"
    )
    pnl_entry = when(col("gain").isNotNull(), struct("bar_date", "gain"))
    portfolio_pnl = (
        by_portfolio_day.agg(F.sum(col("amount") * col("daily_return")).alias("gain"))
        .groupBy("portfolio_id")
        .agg(map_from_entries(collect_list(pnl_entry)).alias("gains"))
    )
    exploded_scenarios = inline(
        constant(scenarios, "array<struct<topic: string, day: date>>")
    )
    profit = zeroifnull(try_element_at("gains", "day"))
    return (
        portfolio_pnl.select("*", exploded_scenarios)
        .groupBy("portfolio_id", "topic")
        .agg(
            count("*").alias("scenario_count"),
            avg(profit).alias("avg_profit"),
            F.min(profit).alias("worst_profit"),
            F.min(struct(round_score(profit), "day"))["day"].alias("worst_date"),
        )
    )


def summarize_adverse_news(silver: DataFrame, holdings: DataFrame) -> DataFrame:
    """Count total and adverse news on each position's symbol during its holding period.

    Negative news is adverse for a long position and positive news for a short one. To avoid joining
    positions to individual articles, each count is computed as the count from `opened_at` onward
    minus the count from `closed_at` onward.
    """
    ingested_at = col("ingestion_timestamp")
    label = col("sentiment_label")
    measures = {
        "news": (F.sum, lit(1)),
        "bad": (F.sum, (label == "negative").cast("int")),
        "good": (F.sum, (label == "positive").cast("int")),
        "first_bad": (F.min, when(label == "negative", ingested_at)),
        "first_good": (F.min, when(label == "positive", ingested_at)),
    }
    mentions = explode_tickers(silver, "symbol").withColumns(
        {"at": ingested_at, **{name: value for name, (_, value) in measures.items()}}
    )
    boundaries = holdings.select(
        "symbol", explode(array("opened_at", "closed_at")).alias("at")
    )
    aggregates = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    forward_stats = prepare_lookup_table(
        aggregate_as_of(
            mentions, boundaries.dropna(), ["symbol"], aggregates, looking_ahead=True
        )
    )

    positions = holdings
    for time_col in ("opened_at", "closed_at"):
        boundary_stats = forward_stats.select("symbol", "at", struct(*measures)).toDF(
            "symbol", time_col, f"from_{time_col}"
        )
        positions = positions.join(boundary_stats, ["symbol", time_col], "left")

    def count_while_held(name: str) -> Column:
        since_open = col("from_opened_at")[name]
        since_close = col("from_closed_at")[name]
        return greatest(zeroifnull(since_open) - zeroifnull(since_close), lit(0))

    def select_by_side(if_long: Column, if_short: Column) -> Column:
        return when(col("notional") > 0, if_long).when(col("notional") < 0, if_short)

    adverse_count = zeroifnull(
        select_by_side(count_while_held("bad"), count_while_held("good"))
    )
    first_adverse_at = select_by_side(
        col("from_opened_at.first_bad"), col("from_opened_at.first_good")
    )
    return positions.select(
        "position_id",
        "portfolio_id",
        "symbol",
        count_while_held("news").alias("news_count"),
        adverse_count.alias("adverse_count"),
        when(adverse_count > 0, first_adverse_at).alias("first_adverse_at"),
    )
