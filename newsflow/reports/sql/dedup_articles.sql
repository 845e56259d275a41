SELECT title, publish_date, row_id, url, topic, sentiment_label, impact_score,
       count(*) OVER copies AS copy_count,
       count(DISTINCT url) OVER copies AS url_count
FROM ${silver_rows}
WINDOW copies AS (PARTITION BY title, publish_date)
QUALIFY row_number() OVER (copies ORDER BY round(impact_score, 6) DESC, row_id) = 1
