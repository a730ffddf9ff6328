"""Composite jobs: silver tables, gold aggregates, quality, model and runs."""
