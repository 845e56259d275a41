WITH articles AS (
    SELECT *, item_id AS row_id, story.headline AS title, story.summary AS description,
           story.body AS content, NULL::VARCHAR AS published_at
    FROM ${live_stories}
)
SELECT item_id, revision, provider, sent_at, story.headline, story.link,
       sentiment_polarity, sentiment_label
FROM ${enriched_articles}
