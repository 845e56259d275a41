"""Reusable DataFrame transformations: enrichment and skew-resistant joins and windows."""
