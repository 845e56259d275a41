SELECT topic, publish_date, article_count, avg_sentiment,
       avg(avg_sentiment) OVER last_week AS trailing_sentiment,
       (count(*) OVER last_week)::INTEGER AS trailing_days
FROM ${gold_daily_sentiment}
WHERE publish_date IS NOT NULL
WINDOW last_week AS (PARTITION BY topic ORDER BY publish_date RANGE INTERVAL 6 DAYS PRECEDING)
