"""Ingest the raw feeds into the five catalogue tables."""
