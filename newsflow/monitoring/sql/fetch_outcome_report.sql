SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       source,
       topic,
       count(*) AS requests,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'corrupt') AS corrupt,
       count(*) FILTER (outcome = 'without_articles') AS without_articles,
       count(*) FILTER (outcome = 'usable') AS usable,
       count(*) FILTER (http_status = 429) AS rate_limited,
       sum(objects)::BIGINT AS articles_fetched,
       count(*) FILTER (objects >= 100) AS full_pages
FROM (SELECT *, len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) AS objects
      FROM ${parsed_responses})
GROUP BY ALL
