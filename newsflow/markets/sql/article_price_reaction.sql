WITH news AS (
    SELECT row_id, symbol, sentiment_polarity, impact_score, ingestion_timestamp,
           unnest([0, 1, 24]) AS later
    FROM ${silver_rows}
    JOIN tracked_topics USING (topic)
    WHERE symbol IS NOT NULL
),
trades AS (
    SELECT symbol, traded_at, arg_max(price, tick_id) AS price FROM ${valid_ticks} GROUP BY ALL
),
priced AS (
    SELECT moments.*, if(moment <= traded_at + INTERVAL 72 HOURS, price, NULL) AS price
    FROM (SELECT *, ingestion_timestamp + to_hours(later) AS moment FROM news) AS moments
    ASOF LEFT JOIN trades ON trades.symbol = moments.symbol AND moment >= traded_at
)
SELECT row_id, symbol, sentiment_polarity, impact_score,
       max(price) FILTER (later = 0) AS base_price,
       max(price) FILTER (later = 1) / base_price - 1 AS return_1h,
       max(price) FILTER (later = 24) / base_price - 1 AS return_24h
FROM priced
GROUP BY row_id, symbol, sentiment_polarity, impact_score
