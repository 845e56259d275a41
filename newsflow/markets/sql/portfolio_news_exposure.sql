WITH latest AS (SELECT max(ingestion_timestamp) FROM raw_articles),
tones AS (
    SELECT ticker AS symbol, avg(sentiment_polarity) AS tone
    FROM ${ticker_rows}
    WHERE ingestion_timestamp > (FROM latest) - INTERVAL 720 HOURS
    GROUP BY ALL
)
SELECT portfolio_id,
       count(*) AS open_positions,
       coalesce(sum(abs(notional)), 0)::BIGINT AS gross_notional,
       coalesce(sum(abs(notional)) FILTER (tone IS NOT NULL), 0)::BIGINT AS covered_notional,
       coalesce(sum(notional * tone), 0) / nullif(gross_notional, 0) AS weighted_sentiment
FROM holdings
LEFT JOIN tones USING (symbol)
WHERE opened_at <= (FROM latest) AND (closed_at IS NULL OR closed_at > (FROM latest))
GROUP BY portfolio_id
