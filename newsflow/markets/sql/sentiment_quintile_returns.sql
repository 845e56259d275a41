WITH scored AS (
    SELECT bar_date, symbol, next_return, avg(sentiment_polarity) AS score
    FROM ${daily_price_bars}
    JOIN ${ticker_rows} ON ticker = symbol AND ingestion_date BETWEEN bar_date - 30 AND bar_date - 1
    WHERE next_return IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY bar_date ORDER BY round(score, 6), symbol) - 1 AS place,
           count(*) OVER (PARTITION BY bar_date) AS symbols
    FROM scored
)
SELECT bar_date,
       (5 * place // symbols + 1)::INTEGER AS quintile,
       count(*) AS symbol_count,
       avg(score) AS avg_score,
       avg(next_return) AS avg_next_return
FROM ranked
WHERE symbols >= 5
GROUP BY ALL
