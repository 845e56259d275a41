SELECT (row_number() OVER (ORDER BY publish_timestamp DESC, row_id))::INTEGER AS recency_rank,
       row_id, title, url, topic, publish_timestamp, sentiment_label, sentiment_polarity
FROM ${silver_rows}
WHERE publish_timestamp IS NOT NULL
QUALIFY recency_rank <= 100
