"""Structured Streaming jobs that watch landing folders and keep store tables up to date.

Each function starts and returns a query. Checkpoints are kept in the store, so restarting a query
on the same store resumes it. Batches are idempotent, so replaying one after a crash has no effect.
"""
