"""Article-level features: individual enrichment steps and more precise mention extraction."""
