WITH responses AS (
    SELECT response_id, elements, day >= max(day) OVER () - 1 AS is_wide
    FROM (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS day FROM ${parsed_responses})
)
SELECT response_id, article_pos, topic, title, url, extraction_date,
       article ->> 'section' AS section,
       if(json_type(article, '$.paywalled') = 'BOOLEAN', (article ->> 'paywalled') = 'true', NULL)
           AS paywalled
FROM (SELECT *, if(is_wide, elements[article_pos + 1], NULL) AS article
      FROM ${landed_articles} JOIN responses USING (response_id))
