-- Every bronze row with its enrichment.
WITH articles AS (FROM raw_articles)
FROM ${enriched_articles}
