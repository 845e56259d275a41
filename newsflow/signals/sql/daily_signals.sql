WITH days AS (
    SELECT topic, publish_date, avg_sentiment,
           CASE WHEN round(avg_sentiment, 6) > 0.1 THEN 'bullish'
                WHEN round(avg_sentiment, 6) < -0.1 THEN 'bearish'
                ELSE 'flat' END AS signal,
           publish_date - (row_number() OVER (PARTITION BY topic, signal
                                              ORDER BY publish_date))::INTEGER AS streak
    FROM ${gold_daily_sentiment}
    WHERE publish_date IS NOT NULL
)
SELECT days.* EXCLUDE (streak),
       earlier.signal AS previous_signal,
       days.avg_sentiment - earlier.avg_sentiment AS sentiment_change,
       (row_number() OVER (PARTITION BY days.topic, days.signal, days.streak
                           ORDER BY days.publish_date))::INTEGER AS streak_days
FROM days
LEFT JOIN days AS earlier
    ON earlier.topic = days.topic AND earlier.publish_date = days.publish_date - 1
