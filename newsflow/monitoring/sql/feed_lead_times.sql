WITH arrivals AS (
    SELECT feed, url, min(seen_at) AS seen_at
    FROM (SELECT source AS feed, url, ingestion_timestamp AS seen_at FROM raw_articles
          UNION ALL
          SELECT provider, story.link, sent_at FROM wire_items)
    WHERE url <> ''
    GROUP BY feed, url
),
races AS (SELECT url, count(*) AS feeds, min(seen_at) AS earliest FROM arrivals GROUP BY url)
SELECT feed,
       count(*) FILTER (feeds = 1) AS exclusive_urls,
       count(*) FILTER (feeds > 1) AS shared_urls,
       count(*) FILTER (feeds > 1 AND seen_at = earliest) AS first_urls,
       avg((epoch_us(seen_at) - epoch_us(earliest)) / 1e6) FILTER (feeds > 1) AS avg_delay_seconds
FROM arrivals
JOIN races USING (url)
GROUP BY feed
