"""Ingest delivered CSV files into an append-only raw layer and detect changes between extracts."""
