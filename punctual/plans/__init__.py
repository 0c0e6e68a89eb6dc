"""Analyses and ingest chains composed from the operators."""
