SELECT ticker,
       publish_date,
       count(*) AS mention_count,
       count(DISTINCT url) AS url_count,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       avg(sentiment_polarity) AS avg_sentiment,
       max(impact_score) AS max_impact
FROM ${ticker_rows}
GROUP BY ALL
