SELECT commodity,
       count(*) AS mention_count,
       count(*) / sum(count(*)) OVER () AS mention_share,
       avg(sentiment_polarity) AS avg_sentiment,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count
FROM (SELECT *, unnest(mentioned_commodities) AS commodity FROM ${silver_rows})
GROUP BY commodity
