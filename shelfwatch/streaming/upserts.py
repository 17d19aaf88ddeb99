"""Keyed store tables that support micro-batch upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwatch.operators.picking import latest_per_key
from shelfwatch.sources.store import Transaction, Store, Version


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that resolves each key to its latest row by ``order``.

    Upserts only append, so their cost scales with the batch rather than the table. Stale or
    replayed rows are dropped on read. Once the table exceeds ``fold_after`` folders, the newest
    folders are compacted and their superseded rows are removed.
    """

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    fold_after: int = 24

    def read(self, source: Store | Version) -> DataFrame:
        return self.winners(source.read(self.name))

    def read_for(self, version: Version, batch_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in the batch, skipping other data where possible."""
        keys_df = batch_df.select(*self.keys).distinct()
        stored_df = version.read_for(self.name, batch_df)
        return self.winners(stored_df.join(keys_df, list(self.keys), "left_semi"))

    def winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        txn.append(self.name, df)
        if len(txn.folders[self.name]) > self.fold_after:
            txn.merge_newest(self.name, self.winners)

    def publish(self, store: Store, df: DataFrame) -> None:
        """Upsert ``df`` in its own transaction."""
        with store.change() as txn:
            self.upsert(txn, df)
