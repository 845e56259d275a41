WITH bars AS (
    SELECT symbol,
           (traded_at AT TIME ZONE 'UTC')::DATE AS bar_date,
           first(price ORDER BY traded_at, tick_id) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           last(price ORDER BY traded_at, tick_id) AS close_price,
           max(traded_at) AS close_time,
           coalesce(sum(quantity), 0)::BIGINT AS volume,
           count(*) AS tick_count
    FROM ${valid_ticks}
    GROUP BY ALL
)
SELECT *,
       close_price / lag(close_price) OVER by_day - 1 AS daily_return,
       lead(close_price) OVER by_day / close_price - 1 AS next_return
FROM bars
WINDOW by_day AS (PARTITION BY symbol ORDER BY bar_date)
