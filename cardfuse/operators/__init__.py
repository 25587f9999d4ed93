"""Reusable DataFrame operators: keys, lookup joins, timelines, sketches and graphs."""
