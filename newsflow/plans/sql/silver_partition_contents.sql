-- What compaction must leave unchanged in each silver partition.
SELECT topic,
       sentiment_label,
       count(*) AS row_count,
       count(DISTINCT url) AS distinct_urls,
       sum(length(clean_content))::BIGINT AS content_chars,
       sum(impact_score) AS total_impact
FROM ${silver_rows}
GROUP BY ALL
