WITH archive AS (
    WITH texts AS (
        SELECT *, concat(title, ' ', description, ' ', content) AS text
        FROM raw_articles
        WHERE url != ''
        QUALIFY row_number() OVER (
            PARTITION BY url ORDER BY ingestion_timestamp DESC, row_id DESC) = 1
    )
    FROM ${tokenized_texts}
),
terms AS (
    WITH texts AS (SELECT commodity, keyword AS text FROM commodity_keywords)
    SELECT DISTINCT commodity, unnest(tokens) AS term FROM ${tokenized_texts}
),
uses AS (
    SELECT row_id, url, title, length, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT row_id, url, title, len(tokens) AS length, unnest(tokens) AS term FROM archive)
    GROUP BY row_id, url, title, length, term
),
scores AS (
    SELECT commodity, row_id, url, title,
           sum(ln(1 + ((SELECT count(*) FROM archive) - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(tokens)) FROM archive))))
               AS relevance
    FROM uses
    JOIN terms USING (term)
    GROUP BY commodity, row_id, url, title
)
SELECT commodity,
       (row_number() OVER (PARTITION BY commodity ORDER BY round(relevance, 6) DESC, row_id))
           ::INTEGER AS hit_rank,
       row_id, url, title, relevance
FROM scores
QUALIFY hit_rank <= 100
