"""DataFrame operators: deduplication, scoping, identity resolution, enrichment and aggregates."""
