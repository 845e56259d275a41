WITH raw AS ${silver_rows},
articles AS (
    SELECT row_id, clean_title AS title, clean_description AS description,
           clean_content AS content, published_at
    FROM raw
)
SELECT row_id, tidy.sentiment_polarity, tidy.sentiment_label,
       tidy.mentioned_commodities, tidy.mentioned_tickers, tidy.impact_score,
       tidy.sentiment_label <> raw.sentiment_label
           OR tidy.mentioned_commodities <> raw.mentioned_commodities
           OR tidy.mentioned_tickers <> raw.mentioned_tickers AS differs_from_raw
FROM ${enriched_articles} AS tidy
JOIN raw USING (row_id)
