"""Reusable DataFrame operators: data quality, enrichment, windowed roll-ups,
relational helpers, ordered sequences, routes, audits and models."""
