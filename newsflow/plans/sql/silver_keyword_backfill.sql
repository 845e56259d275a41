WITH dated AS (
    SELECT *, try_cast(regexp_extract(extraction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM ${silver_rows}
),
marked AS (SELECT *, coalesce(day > max(day) OVER () - 30, false) AS reprocessed FROM dated),
extended AS (
    SELECT *,
           mentioned_commodities || list_filter(
               ['platinum', 'palladium', 'aluminum'],
               lambda metal: reprocessed AND contains(lower(concat(title, ' ', content)), metal)
           ) AS found
    FROM marked
)
SELECT row_id,
       extraction_date,
       found AS mentioned_commodities,
       len(found)::INTEGER AS commodity_count,
       0.7::DOUBLE + 2 * abs(sentiment_polarity::DOUBLE) + 0.3::DOUBLE * len(found)
           + 0.1::DOUBLE * ticker_count AS impact_score,
       reprocessed
FROM extended
