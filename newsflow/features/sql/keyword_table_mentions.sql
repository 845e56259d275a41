WITH bodies AS (
    WITH texts AS (SELECT row_id, concat(title, ' ', content) AS text FROM raw_articles)
    SELECT row_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM ${tokenized_texts}
),
phrases AS (
    WITH texts AS (SELECT *, keyword AS text FROM commodity_keywords)
    SELECT keyword, commodity, len(tokens) AS words,
           unnest(tokens) AS word, generate_subscripts(tokens, 1) AS part
    FROM ${tokenized_texts}
),
matches AS (
    SELECT row_id, commodity, keyword, place - part AS start
    FROM bodies
    JOIN phrases USING (word)
    GROUP BY ALL
    HAVING count(*) = max(words)
)
SELECT row_id,
       commodity,
       list_sort(list(DISTINCT keyword)) AS keywords,
       count(DISTINCT start)::INTEGER AS match_count
FROM matches
GROUP BY ALL
