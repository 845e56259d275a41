SELECT topic, lookback_hours, threshold_milli,
       count(*) AS bar_count,
       count(*) FILTER (exposure <> 0) AS active_bars,
       avg((strategy_return > 0)::INTEGER) FILTER (exposure <> 0) AS hit_rate,
       arg_max(equity, bar_date) - 1 AS total_return,
       max(1 - equity / peak_equity) AS max_drawdown,
       if(min(strategy_return) < max(strategy_return),
          avg(strategy_return) / stddev_samp(strategy_return), NULL) AS sharpe
FROM ${equity_curves}
GROUP BY ALL
