-- The backtest for every lookback and threshold of the standard grid.
WITH closes AS (
    SELECT topic, symbol, bar_date, close_time, next_return,
           unnest([6, 24, 72, 168]) AS lookback_hours
    FROM ${daily_price_bars}
    JOIN tracked_topics USING (symbol)
    WHERE next_return IS NOT NULL
),
informed AS (
    SELECT closes.*, avg(sentiment_polarity) AS sentiment
    FROM closes
    LEFT JOIN ${silver_rows} AS news
        ON news.topic = closes.topic
        AND ingestion_timestamp > close_time - to_hours(lookback_hours)
        AND ingestion_timestamp <= close_time
    GROUP BY ALL
),
traded AS (
    SELECT *,
           CASE WHEN round(sentiment, 6) > threshold_milli / 1000 THEN 1
                WHEN round(sentiment, 6) < -threshold_milli / 1000 THEN -1
                ELSE 0 END AS exposure,
           exposure * next_return + 0 AS strategy_return,
           product(1 + strategy_return) OVER (PARTITION BY topic, lookback_hours, threshold_milli
                                              ORDER BY bar_date) AS equity
    FROM (SELECT *, unnest([50, 100, 200]) AS threshold_milli FROM informed)
)
SELECT *,
       greatest(1, max(equity) OVER (PARTITION BY topic, lookback_hours, threshold_milli
                                     ORDER BY bar_date)) AS peak_equity
FROM traded
