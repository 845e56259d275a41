"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and a `StreamConfig` and returns the running
query. Articles are scored once: `layers.start_silver` appends them to a `layers.live_silver_table`,
which most other jobs consume through `runtime.silver_stream`. Results are independent of
micro-batch boundaries, restarts and lexicon size.
"""
