SELECT row_id, source, topic, url, title, published_at, publish_date,
       sentiment_label, sentiment_polarity, impact_score,
       if(ingestion_date <= (SELECT max(ingestion_date) - 7 FROM raw_articles), 1, 2) AS load_number
FROM ${silver_rows}
QUALIFY row_number() OVER (PARTITION BY source, topic, url, title, published_at
                           ORDER BY load_number, ingestion_timestamp, row_id) = 1
