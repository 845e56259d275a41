WITH news AS (SELECT row_id, ticker, ingestion_timestamp AS ingested, tokens FROM ${ticker_rows}),
uses AS (
    SELECT row_id, ticker,
           ingested <= lag(ingested) OVER (PARTITION BY ticker, word ORDER BY ingested, row_id)
               + INTERVAL 168 HOURS AS is_known
    FROM (SELECT row_id, ticker, ingested, unnest(list_distinct(tokens)) AS word FROM news)
),
words AS (
    SELECT row_id, ticker, count(*)::INTEGER AS word_count,
           (count(*) FILTER (is_known IS NOT TRUE))::INTEGER AS new_words
    FROM uses
    GROUP BY ALL
)
SELECT row_id, ticker,
       (SELECT count(*) FROM news AS earlier
        WHERE earlier.ticker = own.ticker
          AND (earlier.ingested, earlier.row_id) < (own.ingested, own.row_id)
          AND earlier.ingested + INTERVAL 168 HOURS >= own.ingested) AS earlier_count,
       word_count, new_words, new_words / word_count AS novelty
FROM news AS own
JOIN words USING (row_id, ticker)
