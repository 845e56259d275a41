SELECT topic, publish_day_of_week, publish_hour, is_market_hours,
       count(*) AS article_count,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       avg(sentiment_polarity) AS avg_sentiment,
       avg(impact_score) AS avg_impact
FROM ${silver_rows}
WHERE publish_timestamp IS NOT NULL
GROUP BY topic, publish_day_of_week, publish_hour, is_market_hours
