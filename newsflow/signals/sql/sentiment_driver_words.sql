WITH words AS (
    SELECT topic,
           date_trunc('week', publish_date)::DATE AS week_start,
           word,
           count(*) AS occurrences,
           count(DISTINCT row_id) AS article_count,
           sum(polarity_milli)::BIGINT AS total_milli
    FROM ${lexicon_matches}
    WHERE publish_date IS NOT NULL AND polarity_milli <> 0
    GROUP BY ALL
)
SELECT topic,
       week_start,
       (row_number() OVER (PARTITION BY topic, week_start
                           ORDER BY abs(total_milli) DESC, word))::INTEGER AS word_rank,
       word, occurrences, article_count, total_milli
FROM words
QUALIFY word_rank <= 10
