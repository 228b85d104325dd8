"""Reusable DataFrame operators: projections, deduplication and quality checks."""
