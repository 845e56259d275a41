WITH moves AS (
    SELECT *, lag(close_time) OVER (PARTITION BY symbol ORDER BY bar_date) AS since
    FROM ${daily_price_bars}
    QUALIFY round(abs(daily_return), 6) >= 0.05
),
news AS (
    SELECT row_id, title, sentiment_polarity, impact_score, ingestion_timestamp,
           unnest(list_distinct(list_append(mentioned_tickers, symbol))) AS subject
    FROM ${silver_rows}
    LEFT JOIN tracked_topics USING (topic)
)
SELECT symbol, bar_date, daily_return,
       count(row_id) AS article_count,
       avg(sentiment_polarity) AS avg_sentiment,
       first(row_id ORDER BY round(impact_score, 6) DESC, row_id) AS top_row_id,
       first(title ORDER BY round(impact_score, 6) DESC, row_id) AS top_title
FROM moves
LEFT JOIN news
    ON subject = symbol AND ingestion_timestamp > since AND ingestion_timestamp <= close_time
GROUP BY ALL
