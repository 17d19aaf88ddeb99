"""End-to-end store jobs: setup, refresh from fetch logs, and maintenance."""
