-- The size, coverage and dates of bronze, silver and the gold tables after a full load.
SELECT 'bronze' AS table_name, count(*) AS row_count, count(DISTINCT row_id) AS articles_covered,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM raw_articles
UNION ALL
SELECT 'silver', count(*), count(DISTINCT row_id), min(publish_date), max(publish_date)
FROM ${silver_rows}
UNION ALL
FROM ${gold_refresh}
