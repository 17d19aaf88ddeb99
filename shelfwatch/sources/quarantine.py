"""Quarantine rejected input in the store for inspection instead of failing the run."""

from pyspark.sql import DataFrame

from shelfwatch.operators.joins import exclude_processed
from shelfwatch.sources.store import Transaction

_KEYS = {
    "rejected_calls": ["call_id"],
    "rejected_session_calls": ["call_id"],
    "rejected_cards": ["fetch_id", "card_no"],
    "rejected_pages": ["fetch_id"],
    "rejected_responses": ["fetch_id"],
}


def quarantine(txn: Transaction, table: str, rejected: DataFrame) -> DataFrame:
    """Idempotently append rejected rows with their ``reason`` and return the newly added rows."""
    keys = _KEYS[table]
    unprocessed_df = exclude_processed(rejected, txn.read(table), *keys)
    return txn.append(table, unprocessed_df.dropDuplicates(keys))
