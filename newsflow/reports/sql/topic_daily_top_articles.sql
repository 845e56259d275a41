SELECT publish_date,
       topic,
       (row_number() OVER (PARTITION BY publish_date, topic
                           ORDER BY round(impact_score, 6) DESC, row_id))::INTEGER AS impact_rank,
       row_id, clean_title, url, sentiment_label, impact_score
FROM (FROM ${silver_rows}
      WHERE publish_date IS NOT NULL AND clean_title <> ''
      QUALIFY row_number() OVER (PARTITION BY publish_date, topic, clean_title
                                 ORDER BY round(impact_score, 6) DESC, row_id) = 1)
QUALIFY impact_rank <= 3
