"""Track stream progress in a table so that it is committed atomically with the stream's output."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwatch.sources.store import Transaction


@dataclass(frozen=True)
class EventTimeClock:
    """A single-row table holding the last processed batch ID and the maximum event time seen."""

    table: str

    def has_handled(self, txn: Transaction, batch_id: int) -> bool:
        return not txn.read(self.table).filter(col("batch_id") == batch_id).isEmpty()

    def time(self, txn: Transaction) -> Column:
        """Return the maximum event time seen so far, or null if there is none."""
        return txn.read(self.table).agg(F.max("latest")).scalar()

    def advance(
        self, txn: Transaction, times_df: DataFrame, batch_id: int | None = None
    ) -> None:
        all_times_df = times_df.toDF("latest").union(
            txn.read(self.table).select("latest")
        )
        max_time_df = all_times_df.agg(F.max("latest").alias("latest"))
        txn.replace(self.table, max_time_df.withColumn("batch_id", lit(batch_id)))
