WITH paired AS (
    SELECT position_id, portfolio_id, symbol, ingestion_timestamp,
           (sentiment_label = 'negative' AND notional > 0)
               OR (sentiment_label = 'positive' AND notional < 0) AS adverse
    FROM holdings
    LEFT JOIN ${ticker_rows}
        ON ticker = symbol
        AND ingestion_timestamp >= opened_at
        AND ingestion_timestamp < coalesce(closed_at, 'infinity')
)
SELECT position_id, portfolio_id, symbol,
       count(ingestion_timestamp) AS news_count,
       count(*) FILTER (adverse) AS adverse_count,
       min(ingestion_timestamp) FILTER (adverse) AS first_adverse_at
FROM paired
GROUP BY ALL
