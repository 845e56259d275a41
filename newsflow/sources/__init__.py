"""Declared schemas, readers for the feed formats, and the Parquet tables that jobs write."""
