WITH aged AS (
    SELECT topic, ingestion_date, sentiment_polarity, impact_score,
           unnest(range((SELECT max(ingestion_date) FROM raw_articles) - ingestion_date + 1)) AS age
    FROM ${silver_rows}
)
SELECT topic,
       ingestion_date + age::INTEGER AS index_date,
       count(*) FILTER (age = 0) AS new_articles,
       sum(weight) AS news_weight,
       sum(weight * sentiment_polarity) / sum(weight) AS sentiment_index
FROM (SELECT *, impact_score * pow(0.5, age / 3) AS weight FROM aged)
GROUP BY ALL
