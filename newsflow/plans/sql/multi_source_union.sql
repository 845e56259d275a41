WITH stories AS (
    SELECT *,
           list_distinct(list_transform(subjects, lambda s: nullif(trim(lower(s), ' '), ''))) AS tags
    FROM ${live_stories}
)
SELECT 'api' AS origin, row_id AS origin_id, source, topic,
       title, description, content, url, author, published_at
FROM raw_articles
UNION ALL
SELECT 'wire', item_id, provider, unnest(if(len(tags) > 0, tags, ['untagged'])),
       story.headline, story.summary, story.body, story.link,
       list_aggregate(bylines, 'string_agg', ', '),
       strftime(make_timestamp(published_ms * 1000), '%Y-%m-%dT%H:%M:%SZ')
FROM stories
