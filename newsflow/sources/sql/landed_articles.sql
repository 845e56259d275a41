-- The articles of all usable responses.
SELECT response_id,
       (place - 1)::INTEGER AS article_pos,
       source,
       topic,
       article ->> 'title' AS title,
       article ->> 'description' AS description,
       article ->> 'content' AS content,
       article ->> 'url' AS url,
       article ->> 'author' AS author,
       article ->> 'publishedAt' AS published_at,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') AS extracted_at,
       extracted_at[:10] AS extraction_date
FROM (SELECT *, unnest(elements) AS article, generate_subscripts(elements, 1) AS place
      FROM ${parsed_responses})
WHERE json_type(article) = 'OBJECT'
