WITH valued AS (
    SELECT row_id,
           previous_word IN ('not', 'no', 'never', 'hardly') AS negated,
           previous_word IN ('very', 'extremely', 'highly') AS intensified,
           CASE WHEN negated THEN polarity_milli * -0.5
                WHEN intensified THEN greatest(-1000, least(1000, polarity_milli * 1.3))
                ELSE polarity_milli END AS worth
    FROM ${lexicon_matches}
)
SELECT row_id,
       coalesce(avg(worth) / 1000, 0) AS polarity,
       CASE WHEN sum(worth) > 100 * count(worth) THEN 'positive'
            WHEN sum(worth) < -100 * count(worth) THEN 'negative'
            ELSE 'neutral' END AS sentiment_label,
       (count(*) FILTER (negated))::INTEGER AS negated_tokens,
       (count(*) FILTER (intensified))::INTEGER AS intensified_tokens
FROM raw_articles
LEFT JOIN valued USING (row_id)
GROUP BY row_id
