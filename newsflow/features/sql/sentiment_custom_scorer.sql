WITH counts AS (
    SELECT row_id, count(*) AS signed, sum(sign(polarity_milli)) / count(*) AS balance
    FROM ${lexicon_matches}
    WHERE polarity_milli <> 0
    GROUP BY row_id
)
SELECT row_id,
       coalesce(balance, 0)::FLOAT AS sentiment_polarity,
       coalesce(signed / len(tokens), 0)::FLOAT AS sentiment_subjectivity,
       CASE WHEN balance > 0.1 THEN 'positive'
            WHEN balance < -0.1 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label
FROM ${silver_rows}
LEFT JOIN counts USING (row_id)
