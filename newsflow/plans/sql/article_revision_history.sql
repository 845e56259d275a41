WITH compared AS (
    SELECT *,
           row_number() OVER fetches = 1
               OR title IS DISTINCT FROM lag(title) OVER fetches
               OR description IS DISTINCT FROM lag(description) OVER fetches
               OR content IS DISTINCT FROM lag(content) OVER fetches AS starts_version,
           row_number() OVER fetches AS place,
           count(*) OVER (PARTITION BY url) AS all_fetches
    FROM raw_articles
    WHERE url <> ''
    WINDOW fetches AS (PARTITION BY url ORDER BY ingestion_timestamp, row_id)
)
SELECT url,
       (row_number() OVER versions)::INTEGER AS version_number,
       row_id,
       title,
       ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, all_fetches + 1) - place AS fetch_count
FROM compared
WHERE starts_version
WINDOW versions AS (PARTITION BY url ORDER BY place)
