WITH latest AS (SELECT max(ingestion_timestamp) FROM raw_articles),
moves AS (FROM ${daily_price_bars} WHERE daily_return IS NOT NULL),
scenarios AS (
    SELECT topic, publish_date AS bar_date
    FROM ${news_volume_spikes}
    WHERE publish_date < ((FROM latest) AT TIME ZONE 'UTC')::DATE
      AND publish_date IN (SELECT bar_date FROM moves)
),
amounts AS (
    SELECT portfolio_id, symbol, coalesce(sum(notional), 0) AS amount
    FROM holdings
    WHERE opened_at <= (FROM latest) AND (closed_at IS NULL OR closed_at > (FROM latest))
    GROUP BY ALL
),
profits AS (
    SELECT portfolio_id, topic, bar_date, sum(amount * coalesce(daily_return, 0)) AS profit
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM amounts)
    LEFT JOIN moves USING (symbol, bar_date)
    GROUP BY ALL
)
SELECT portfolio_id, topic, count(*) AS scenario_count, avg(profit) AS avg_profit,
       min(profit) AS worst_profit,
       first(bar_date ORDER BY round(profit, 6), bar_date) AS worst_date
FROM profits
GROUP BY ALL
