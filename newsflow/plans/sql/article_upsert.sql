WITH totals AS (
    SELECT url,
           min(ingestion_timestamp) AS first_seen,
           max(ingestion_timestamp) AS last_seen,
           count(*) AS fetch_count,
           list_sort(list(DISTINCT topic)) AS topics
    FROM raw_articles
    WHERE url <> ''
    GROUP BY url
)
SELECT url, row_id, title, content, published_at, first_seen, last_seen, fetch_count, topics
FROM raw_articles
JOIN totals USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingestion_timestamp DESC, row_id DESC) = 1
