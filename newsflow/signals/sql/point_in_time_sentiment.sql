SELECT topic,
       publish_date,
       ingestion_date AS known_from,
       lead(ingestion_date) OVER so_far AS known_to,
       (sum(count(*)) OVER so_far)::BIGINT AS article_count,
       sum(sum(sentiment_polarity)) OVER so_far / article_count AS avg_sentiment
FROM ${silver_rows}
WHERE publish_date IS NOT NULL
GROUP BY topic, publish_date, ingestion_date
WINDOW so_far AS (PARTITION BY topic, publish_date ORDER BY ingestion_date)
