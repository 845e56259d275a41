"""Streaming high-impact alerts per ticker, throttled to avoid repeated alerts for one event."""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsflow.functions.scores import ALERT_THRESHOLD
from newsflow.functions.times import DAY, MICROSECOND
from newsflow.operators.rows import explode_tickers
from newsflow.reports.headlines import select_alerts
from newsflow.sources.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema
from newsflow.streaming.runtime import StreamConfig, pre_deduplicate

PandasBatches = Iterator[pd.DataFrame]

TICKER_ALERTS = schema(
    ticker=STRING,
    row_id=LONG,
    alerted_at=TIMESTAMP,
    title=STRING,
    sentiment_label=STRING,
    impact_score=DOUBLE,
)


def start_ticker_alerts(
    silver: DataFrame,
    path: str,
    schedule: StreamConfig,
    threshold: float = ALERT_THRESHOLD,
    pause: timedelta = DAY,
) -> StreamingQuery:
    """Append an alert when high-impact news mentions a ticker, then suppress its alerts for `pause`.

    Silver rows must arrive in ingestion order. Suppressed articles do not extend the cooldown.
    The state is one timestamp per ticker.
    """
    if pause < MICROSECOND:
        raise ValueError("the pause must be positive")
    pause_micros = pause // MICROSECOND
    alert_columns = ("row_id", "title", "sentiment_label", "impact_score")
    candidates = (
        explode_tickers(
            select_alerts(
                silver,
                threshold,
                (*alert_columns, "mentioned_tickers", "ingestion_timestamp"),
            )
        )
        .withColumn("alerted_at", unix_micros("ingestion_timestamp"))
        .select(TICKER_ALERTS.names)
    )

    def keep_first_per_timestamp(
        acc: pd.DataFrame, chunk: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            pd.concat([acc, chunk]).sort_values("row_id").drop_duplicates("alerted_at")
        )

    def throttle_alerts(
        _: tuple, chunks: PandasBatches, state: GroupState
    ) -> PandasBatches:
        pdf = reduce(keep_first_per_timestamp, chunks).sort_values(
            ["alerted_at", "row_id"]
        )
        timestamps = pdf["alerted_at"].to_numpy()
        alert_indices = []
        index = (
            timestamps.searchsorted(state.get[0] + pause_micros) if state.exists else 0
        )
        while index < len(timestamps):
            alert_indices.append(index)
            index = timestamps.searchsorted(timestamps[index] + pause_micros)
        if alert_indices:
            state.update((int(timestamps[alert_indices[-1]]),))
            yield pdf.iloc[alert_indices]

    # Only a ticker's first candidate per load can alert, so deduplicate before the shuffle to reduce skew.
    by_ticker = pre_deduplicate(
        candidates, ["ticker", "alerted_at"], first_by="row_id"
    ).groupBy("ticker")
    throttled = by_ticker.applyInPandasWithState(
        throttle_alerts,
        candidates.schema,
        "last_alert long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    alerts = throttled.withColumn("alerted_at", timestamp_micros("alerted_at"))
    return schedule.append_to(alerts, path)
