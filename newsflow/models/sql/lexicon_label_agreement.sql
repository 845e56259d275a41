SELECT analyst_tone,
       sentiment_label,
       count(*) AS article_count,
       count(*) / sum(count(*)) OVER (PARTITION BY analyst_tone) AS share_of_tone,
       count(*) / sum(count(*)) OVER (PARTITION BY sentiment_label) AS share_of_label
FROM ${silver_rows}
JOIN ${analyst_tones} USING (row_id)
GROUP BY analyst_tone, sentiment_label
