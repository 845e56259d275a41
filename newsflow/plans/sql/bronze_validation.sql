WITH checked AS (
    SELECT row_id,
           list_filter([
               if(regexp_matches(concat(title, description, content), '[\pL\pN]'), NULL, 'no_text'),
               if(lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%', NULL, 'bad_url'),
               if(published_at IS NULL, 'missing_date', NULL),
               if(published_at IS NOT NULL AND publish_timestamp IS NULL, 'bad_date', NULL),
               if(publish_timestamp > ingestion_timestamp, 'future_date', NULL)
           ], lambda problem: problem IS NOT NULL) AS problems
    FROM ${silver_rows}
)
SELECT row_id, len(problems) = 0 AS accepted, problems FROM checked
