WITH mentions AS (
    SELECT row_id, ticker, count(*) OVER (PARTITION BY ticker) AS articles FROM ${ticker_rows}
)
SELECT a.ticker AS ticker_a,
       b.ticker AS ticker_b,
       count(*) AS pair_count,
       a.articles AS count_a,
       b.articles AS count_b,
       count(*) * (SELECT count(*) FROM raw_articles) / (a.articles * b.articles) AS lift
FROM mentions AS a
JOIN mentions AS b ON a.row_id = b.row_id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.articles, b.articles
