"""Structured Streaming jobs: de-duplication, windowed counts, stream joins and enrichment."""
