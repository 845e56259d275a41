SELECT grouping(source, topic, week_start, is_market_hours)::INTEGER AS rolled_up,
       source, topic, week_start, is_market_hours,
       count(*) AS article_count,
       count(DISTINCT url) AS url_count,
       avg(sentiment_polarity) AS avg_sentiment,
       avg(impact_score) AS avg_impact
FROM (SELECT *, date_trunc('week', publish_date)::DATE AS week_start FROM ${silver_rows})
GROUP BY CUBE (source, topic, week_start, is_market_hours)
HAVING count(*) > 0
