WITH loads AS (
    SELECT publish_date, topic, bool_or(is_old) AS has_old, bool_or(NOT is_old) AS has_new
    FROM (SELECT *, ingestion_date <= max(ingestion_date) OVER () - 7 AS is_old FROM ${silver_rows})
    GROUP BY ALL
)
SELECT days.*,
       CASE WHEN NOT has_old THEN 'inserted'
            WHEN has_new THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM ${gold_daily_sentiment} AS days
JOIN loads ON days.topic = loads.topic AND days.publish_date IS NOT DISTINCT FROM loads.publish_date
