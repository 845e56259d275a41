SELECT extraction_date,
       source,
       count(*) AS bronze_rows,
       count(*) FILTER (kept) AS silver_rows,
       count(*) FILTER (NOT kept) AS repeat_rows,
       count(*) FILTER (kept AND publish_date IS NULL) AS undated_rows,
       count(*) FILTER (kept AND matched_tokens = 0) AS unscored_rows
FROM (SELECT *, row_number() OVER (PARTITION BY source, topic, url, title, published_at
                                   ORDER BY ingestion_timestamp, row_id) = 1 AS kept
      FROM ${silver_rows})
GROUP BY ALL
