WITH judged AS (
    SELECT analyst_tone,
           tokens,
           count(*) FILTER (analyst_tone = 'positive') OVER () AS all_positive,
           count(*) FILTER (analyst_tone = 'negative') OVER () AS all_negative
    FROM ${silver_rows}
    JOIN ${analyst_tones} USING (row_id)
),
words AS (
    SELECT word,
           count(*) FILTER (analyst_tone = 'positive') AS positive_articles,
           count(*) FILTER (analyst_tone = 'negative') AS negative_articles,
           (positive_articles + 1) / (max(all_positive) + 2) AS a,
           (negative_articles + 1) / (max(all_negative) + 2) AS b
    FROM (SELECT *, unnest(list_distinct(tokens)) AS word FROM judged)
    GROUP BY word
)
SELECT word, positive_articles, negative_articles,
       (a - b) / (a + b) AS learned_polarity,
       polarity_milli AS current_polarity_milli
FROM words
LEFT JOIN sentiment_lexicon USING (word)
WHERE positive_articles + negative_articles >= 5
