WITH articles AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ${landed_articles})
SELECT unnest(['batch', 'stream']) AS load_mode, bronze.*,
       sentiment_label, impact_score, publish_date
FROM ${bronze_schema_evolution} AS bronze
JOIN ${enriched_articles} USING (response_id, article_pos)
