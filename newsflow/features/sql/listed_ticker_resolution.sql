SELECT row_id,
       ticker,
       CASE WHEN ticker NOT IN (SELECT symbol FROM listings) THEN 'unknown_symbol'
            WHEN publish_date IS NULL THEN 'undated'
            WHEN listing_id IS NULL THEN 'not_listed_then'
            ELSE 'resolved' END AS resolution,
       listing_id,
       company,
       sector
FROM ${ticker_rows}
LEFT JOIN listings
    ON symbol = ticker
    AND publish_date >= valid_from
    AND publish_date < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY row_id, ticker
                           ORDER BY valid_from DESC, listing_id DESC) = 1
