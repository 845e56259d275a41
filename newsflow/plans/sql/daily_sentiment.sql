-- Daily sentiment over `silver`, which the including statement defines.
SELECT publish_date,
       topic,
       avg(sentiment_polarity) AS avg_sentiment,
       count(*) AS article_count,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
       avg(impact_score) AS avg_impact_score,
       max(impact_score) AS max_impact_score
FROM silver
GROUP BY ALL
