"""Market analytics on news, prices and positions: price reactions, backtests and portfolio risk.

News always takes effect at ingestion time, the earliest point at which anyone could act on it.
"""
