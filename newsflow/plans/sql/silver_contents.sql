-- What silver must hold, apart from the stamp of the run.
SELECT row_id, source, topic, title, description, content, url, author, published_at,
       extracted_at, extraction_date, ingestion_timestamp, ingestion_date,
       clean_title, clean_content, sentiment_polarity, sentiment_subjectivity, sentiment_label,
       mentioned_commodities, mentioned_tickers, commodity_count, ticker_count, impact_score,
       publish_timestamp, publish_date, publish_hour, publish_day_of_week, is_market_hours
FROM ${silver_rows}
