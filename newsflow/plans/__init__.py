"""Batch jobs that maintain the bronze, silver and gold tables. All are safe to stop and rerun."""
