SELECT 'gold_daily_sentiment' AS table_name,
       count(*) AS row_count,
       coalesce(sum(article_count), 0)::BIGINT AS articles_covered,
       min(publish_date) AS first_date,
       max(publish_date) AS last_date
FROM ${gold_daily_sentiment}
UNION ALL
SELECT 'gold_commodity_analysis', count(*), coalesce(sum(mention_count), 0)::BIGINT,
       min(publish_date), max(publish_date)
FROM ${gold_commodity_analysis}
UNION ALL
SELECT 'gold_high_impact_articles', count(*), count(*), min(publish_date), max(publish_date)
FROM ${gold_high_impact_articles}
