"""News aggregated by the first trading session in which it can be traded on."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count_if, greatest, lag, when

from newsflow.functions.times import DAY, shift_timestamp
from newsflow.operators.joins import join_periods
from newsflow.operators.rows import select_without_pushdown


def aggregate_session_sentiment(
    silver: DataFrame, sessions: DataFrame, max_age: timedelta = 7 * DAY
) -> DataFrame:
    """Aggregate pre-open and in-session volume and sentiment per session and topic.

    For each venue, an article is assigned to the next session to close. If that close is more
    than `max_age` after publication, the article is considered stale and excluded.
    """
    venue_window = Window.partitionBy("venue").orderBy("closes_at", "session_id")
    period_start = greatest(
        lag("closes_at").over(venue_window), shift_timestamp("closes_at", -max_age)
    )
    periods = sessions.withColumns(
        {"period_start": period_start, "period_end": col("closes_at")}
    )
    articles = select_without_pushdown(
        silver, "topic", "publish_timestamp", "sentiment_polarity"
    )
    session_articles = join_periods(
        articles, "publish_timestamp", periods, [], closed="start"
    )

    is_pre_open = col("publish_timestamp") < col("opens_at")
    polarity = col("sentiment_polarity")
    return session_articles.groupBy("session_id", "topic", "venue", "trade_date").agg(
        count_if(is_pre_open).alias("pre_open_count"),
        count_if(~is_pre_open).alias("in_session_count"),
        avg(when(is_pre_open, polarity)).alias("pre_open_sentiment"),
        avg(when(~is_pre_open, polarity)).alias("in_session_sentiment"),
    )
