SELECT max(today) AS as_of,
       count(*) FILTER (publish_date = today) AS articles_today,
       count(DISTINCT url) FILTER (publish_date = today) AS urls_today,
       count(*) FILTER (publish_date = today - 1) AS articles_yesterday
FROM (SELECT *, max(ingestion_date) OVER () AS today FROM ${silver_rows})
