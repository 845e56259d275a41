WITH per_article AS (
    SELECT sector, date_trunc('week', publish_date)::DATE AS week_start, row_id,
           sentiment_polarity, list(listing_id) AS companies
    FROM ${listed_ticker_resolution}
    JOIN ${silver_rows} USING (row_id)
    WHERE resolution = 'resolved'
    GROUP BY ALL
),
weeks AS (
    SELECT sector,
           week_start,
           count(*) AS article_count,
           list_unique(flatten(list(companies)))::BIGINT AS company_count,
           avg(sentiment_polarity) AS avg_sentiment
    FROM per_article
    GROUP BY ALL
)
SELECT weeks.*, earlier.avg_sentiment AS previous_sentiment
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.sector IS NOT DISTINCT FROM weeks.sector AND earlier.week_start = weeks.week_start - 7
