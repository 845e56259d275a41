WITH lags AS (
    SELECT source,
           date_trunc('week', ingestion_date)::DATE AS week_start,
           (epoch_us(ingestion_timestamp) - epoch_us(publish_timestamp)) / 1e6 AS lag
    FROM ${silver_rows}
    WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY ingestion_timestamp, row_id) = 1
)
SELECT source,
       week_start,
       count(*) AS article_count,
       quantile_cont(lag, 0.5) AS median_lag,
       quantile_cont(lag, 0.95) AS p95_lag,
       count(*) FILTER (lag > 86400) AS over_one_day
FROM lags
WHERE lag >= 0
GROUP BY ALL
