WITH days AS (
    SELECT topic, ingestion_date, avg(sentiment_polarity) AS tone FROM ${silver_rows} GROUP BY ALL
)
SELECT topic,
       (bar_date - ingestion_date)::INTEGER AS lag_days,
       count(*) AS pair_count,
       if(min(tone) < max(tone) AND min(daily_return) < max(daily_return),
          corr(tone, daily_return), NULL) AS correlation
FROM days
JOIN tracked_topics USING (topic)
JOIN ${daily_price_bars} USING (symbol)
WHERE daily_return IS NOT NULL AND abs(bar_date - ingestion_date) <= 5
GROUP BY ALL
HAVING count(*) >= 3
