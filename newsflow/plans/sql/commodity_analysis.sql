-- The commodity analysis over `silver`, which the including statement defines.
SELECT commodity,
       publish_date,
       count(*) AS mention_count,
       avg(sentiment_polarity) AS avg_sentiment,
       avg(impact_score) AS avg_impact
FROM (SELECT *, unnest(mentioned_commodities) AS commodity FROM silver)
GROUP BY ALL
