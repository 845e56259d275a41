WITH RECURSIVE sightings AS (
    SELECT url, clean_title, publish_date, row_id, ingestion_timestamp,
           row_number() OVER (ORDER BY ingestion_timestamp, row_id) AS arrival
    FROM ${silver_rows}
    WHERE url <> ''
),
spokes AS (
    SELECT DISTINCT url, min(url) OVER (PARTITION BY clean_title, publish_date) AS hub
    FROM sightings
    WHERE clean_title <> '' AND publish_date IS NOT NULL
),
links AS (SELECT url, hub AS other FROM spokes UNION SELECT hub, url FROM spokes),
origins (url, arrival) USING KEY (url) AS (
    SELECT url, min(arrival) FROM sightings GROUP BY url
    UNION ALL
    SELECT known.url, min(origins.arrival)
    FROM origins
    JOIN links ON links.url = origins.url
    JOIN recurring.origins AS known ON known.url = links.other AND origins.arrival < known.arrival
    GROUP BY known.url
)
SELECT origins.url,
       row_id AS story_id,
       ingestion_timestamp AS first_seen,
       count(*) OVER (PARTITION BY arrival) AS story_urls
FROM origins
JOIN sightings USING (arrival)
