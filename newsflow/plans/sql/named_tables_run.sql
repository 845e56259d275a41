WITH every_row AS (FROM raw_articles)
SELECT 1 AS load_number, * FROM (
    WITH raw_articles AS (
        FROM every_row WHERE ingestion_date <= (SELECT max(ingestion_date) - 7 FROM every_row)
    )
    FROM ${warehouse_contents}
)
UNION ALL
SELECT 2, * FROM ${warehouse_contents}
