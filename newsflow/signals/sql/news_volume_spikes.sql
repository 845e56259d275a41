WITH days AS (
    SELECT *,
           sum(article_count) OVER (
               PARTITION BY topic ORDER BY publish_date
               RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS earlier
    FROM ${gold_daily_sentiment}
    WHERE publish_date IS NOT NULL
)
SELECT topic, publish_date, article_count,
       earlier / 14 AS baseline,
       article_count / baseline AS spike_ratio,
       avg_sentiment
FROM days
WHERE article_count >= 5 AND earlier > 0 AND 14 * article_count > 3 * earlier
