"""Ingestion logic for the store: validation, insert-if-absent, upserts and session tracking."""
