WITH texts AS (
    SELECT DISTINCT publish_date, clean_title AS text
    FROM ${silver_rows}
    WHERE publish_date IS NOT NULL
),
terms AS (
    SELECT publish_date,
           term,
           count(*) AS title_count,
           coalesce(sum(count(*)) OVER (
               PARTITION BY term ORDER BY publish_date
               RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0)::BIGINT AS prior_count,
           title_count / (prior_count + 1) AS trend_score
    FROM (SELECT publish_date, unnest(list_distinct(tokens)) AS term FROM ${tokenized_texts})
    GROUP BY publish_date, term
)
SELECT publish_date,
       (row_number() OVER (PARTITION BY publish_date
                           ORDER BY trend_score DESC, term))::INTEGER AS term_rank,
       term, title_count, prior_count, trend_score
FROM terms
WHERE title_count >= 2
QUALIFY term_rank <= 10
