"""Price reactions to news, and attribution of price moves to articles."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from newsflow.functions.scores import (
    ALERT_THRESHOLD,
    round_score,
    impact_sort_struct,
    count_and_sentiment_aggs,
)
from newsflow.functions.times import HOUR, calendar_window, shift_timestamp
from newsflow.markets.bars import (
    filter_benchmark_ticks,
    get_topic_benchmarks,
    filter_valid_ticks,
)
from newsflow.operators.joins import prepare_lookup_table, join_periods
from newsflow.operators.rows import explode_non_null, explode_tickers
from newsflow.operators.timeline import coarsen_timestamps, aggregate_as_of
from newsflow.reports.headlines import select_alerts
from newsflow.workspace import materialize


def with_price_reaction(
    silver: DataFrame,
    topics: DataFrame,
    ticks: DataFrame,
    horizon_hours: tuple[int, ...] = (1, 24),
    max_staleness: timedelta = 72 * HOUR,
) -> DataFrame:
    """Add the benchmark's `base_price` at ingestion and a `return_<n>h` column per horizon.

    Articles whose topic has no benchmark are dropped. Each price comes from an as-of lookup of the
    latest trade, ignoring trades older than `max_staleness`. Prices are looked up once per symbol
    and ingestion timestamp, not per article.
    """
    keys = ["symbol", "ingestion_timestamp"]
    articles = silver.join(get_topic_benchmarks(topics), "topic")
    lookup_times = materialize(
        articles.select(keys)
        .distinct()
        .withColumn("hours", explode(lit([0, *horizon_hours])))
        .withColumn("at", shift_timestamp("ingestion_timestamp", HOUR, col("hours")))
    )
    trades = filter_benchmark_ticks(filter_valid_ticks(ticks), topics).withColumns(
        {"at": col("traded_at"), "trade": struct("traded_at", "tick_id", "price")}
    )
    latest_trades = aggregate_as_of(
        coarsen_timestamps(trades, lookup_times),
        lookup_times,
        ["symbol"],
        {"trade": F.max},
    )
    fresh_trades = latest_trades.filter(
        col("at") <= shift_timestamp("trade.traded_at", max_staleness)
    )

    def price_after(hours: int) -> Column:
        return F.max(when(col("hours") == hours, col("trade.price")))

    return_cols = [
        (price_after(n) / price_after(0) - 1).alias(f"return_{n}h")
        for n in horizon_hours
    ]
    grouped_prices = lookup_times.join(fresh_trades, ["symbol", "at"]).groupBy(keys)
    reactions = grouped_prices.agg(price_after(0).alias("base_price"), *return_cols)
    return articles.join(prepare_lookup_table(reactions), keys, "left")


def run_event_study(
    silver: DataFrame,
    bars: DataFrame,
    offsets: range = range(-3, 6),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute mean abnormal returns around high-impact news, per sentiment label and bar offset.

    An event is a distinct mentioned ticker, day and label; offset 0 is the ticker's first bar on
    or after that day. The abnormal return is the daily return minus that day's mean across symbols.
    """
    alerts = select_alerts(
        silver, threshold, ("mentioned_tickers", "ingestion_date", "sentiment_label")
    )
    events = explode_tickers(alerts, "symbol").select(
        "symbol", col("ingestion_date").alias("bar_date"), "sentiment_label"
    )
    returns = materialize(bars.select("symbol", "bar_date", "daily_return"))
    market_returns = returns.groupBy("bar_date").agg(
        avg("daily_return").alias("market_return")
    )
    abnormal_return = col("daily_return") - col("market_return")
    symbol_window = calendar_window("symbol", "bar_date")
    offset_returns = array(
        *(lead(abnormal_return, offset).over(symbol_window) for offset in offsets)
    )
    return_paths = returns.join(
        prepare_lookup_table(market_returns), "bar_date"
    ).select("symbol", "bar_date", offset_returns.alias("path"))

    # Backfill each event's return path from the symbol's first bar on or after the event date.
    backfill_window = Window.partitionBy("symbol").orderBy(desc("bar_date"))
    event_returns = (
        return_paths.unionByName(events.distinct(), allowMissingColumns=True)
        .withColumn("path", last("path", ignorenulls=True).over(backfill_window))
        .select("sentiment_label", posexplode("path").alias("place", "abnormal"))
        .dropna()
    )
    offset = lit(list(offsets))[col("place")].alias("bar_offset")
    mean_returns = event_returns.groupBy("sentiment_label", offset).agg(
        count("*").alias("event_count"), avg("abnormal").alias("mean_abnormal_return")
    )
    cumulative_window = Window.partitionBy("sentiment_label").orderBy("bar_offset")
    return mean_returns.withColumn(
        "cumulative_return", F.sum("mean_abnormal_return").over(cumulative_window)
    )


def attribute_price_moves(
    silver: DataFrame, topics: DataFrame, bars: DataFrame, min_move: float = 0.05
) -> DataFrame:
    """Summarize the symbol's news since the previous close for each large daily price move.

    An article is matched to the tickers it mentions and to its topic's benchmark. The article
    with the highest impact is reported as the most likely cause.
    """
    keys = ["symbol", "bar_date"]
    moves = materialize(
        bars.filter(round_score(F.abs("daily_return")) >= min_move).select(
            *keys,
            "daily_return",
            col("previous_close_time").alias("period_start"),
            col("close_time").alias("period_end"),
        )
    )
    related_symbols = array_union("mentioned_tickers", array("symbol"))
    news = explode_non_null(
        silver.join(get_topic_benchmarks(topics), "topic", "left"),
        related_symbols,
        "symbol",
    )
    matched_news = join_periods(
        news, "ingestion_timestamp", moves, ["symbol"], closed="end"
    )
    top_article = F.min(impact_sort_struct("title")).alias("top")
    coverage = matched_news.groupBy(keys).agg(*count_and_sentiment_aggs(), top_article)
    return moves.join(coverage, keys, "left").select(
        *keys,
        "daily_return",
        coalesce("article_count", lit(0)).alias("article_count"),
        "avg_sentiment",
        col("top.row_id").alias("top_row_id"),
        col("top.title").alias("top_title"),
    )
