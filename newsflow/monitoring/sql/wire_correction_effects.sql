WITH articles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, item_id, revision, provider, message_type,
           story.headline AS title, story.summary AS description, story.body AS content,
           NULL::VARCHAR AS published_at
    FROM wire_items
),
scored AS (FROM ${enriched_articles}),
firsts AS (
    SELECT item_id, provider, sentiment_label AS first_label
    FROM scored
    WHERE message_type <> 'kill'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY revision) = 1
),
lasts AS (
    SELECT item_id, if(message_type = 'kill', 'withdrawn', sentiment_label) AS outcome
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY revision DESC) = 1
)
SELECT provider, first_label, outcome,
       count(*) AS story_count,
       count(*) / sum(count(*)) OVER (PARTITION BY provider, first_label) AS share
FROM firsts
JOIN lasts USING (item_id)
GROUP BY provider, first_label, outcome
