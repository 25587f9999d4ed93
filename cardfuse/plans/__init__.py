"""End-to-end jobs built from the operators: enrichment, quality, analytics, models."""
