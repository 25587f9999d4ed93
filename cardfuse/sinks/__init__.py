"""Writers for enriched results."""
