SELECT topic, bar_date, symbol, sentiment, exposure, strategy_return, equity, peak_equity
FROM ${equity_curves}
WHERE lookback_hours = 24 AND threshold_milli = 100
