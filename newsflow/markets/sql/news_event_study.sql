WITH news_events AS (
    SELECT DISTINCT ticker, ingestion_date, sentiment_label
    FROM ${ticker_rows}
    WHERE round(impact_score, 6) >= 2.5
),
numbered AS (
    SELECT symbol,
           bar_date,
           row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS place,
           daily_return - avg(daily_return) OVER (PARTITION BY bar_date) AS abnormal
    FROM ${daily_price_bars}
),
anchored AS (
    SELECT ticker, ingestion_date, sentiment_label, min(place) AS anchor
    FROM news_events
    JOIN numbered ON symbol = ticker AND bar_date >= ingestion_date
    GROUP BY ALL
)
SELECT sentiment_label,
       (place - anchor)::INTEGER AS bar_offset,
       count(*) AS event_count,
       avg(abnormal) AS mean_abnormal_return,
       sum(avg(abnormal)) OVER (PARTITION BY sentiment_label ORDER BY bar_offset)
           AS cumulative_return
FROM anchored
JOIN numbered ON symbol = ticker AND place BETWEEN anchor - 3 AND anchor + 5
WHERE abnormal IS NOT NULL
GROUP BY sentiment_label, bar_offset
