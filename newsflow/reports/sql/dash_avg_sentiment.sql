SELECT source,
       grouping(source) = 1 AS is_total,
       count(*) AS article_count,
       avg(sentiment_polarity) AS avg_sentiment
FROM ${silver_rows}
GROUP BY ROLLUP (source)
