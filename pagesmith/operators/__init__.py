"""DataFrame operators: field extraction, normalization, reports, enrichment and analytics."""
