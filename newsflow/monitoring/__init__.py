"""Health monitoring for feeds and loads."""
