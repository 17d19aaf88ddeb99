"""Create the store from a database export, enforcing the constraints that bulk loads bypassed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfwatch.functions.fingerprints import with_data_hash
from shelfwatch.ingest.listings import with_synced_url
from shelfwatch.ingest.sessions import with_totals
from shelfwatch.jobs.counts import row_counts
from shelfwatch.quality.rules import validate_tables, get_violations
from shelfwatch.sources.schemas import PRIMARY_KEYS
from shelfwatch.sources.store import Store


def set_up_store(store: Store, export: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the entire store with the five exported tables and return row counts per table.

    Rows that fail validation are quarantined in ``rejected_rows``, along with their dependent rows.
    """
    validated_tables = validate_tables(export)
    output_tables = {
        table: df.filter("reason is null").drop("reason")
        for table, df in validated_tables.items()
    }
    output_tables["crawl_sessions"] = with_totals(
        output_tables["crawl_sessions"],
        listings=output_tables["listing_api"],
        snapshots=output_tables["product_api"],
    )
    output_tables["listing_api"] = with_synced_url(output_tables["listing_api"])
    output_tables["home_api"] = with_data_hash(output_tables["home_api"])
    output_tables["rejected_rows"] = get_violations(validated_tables)
    with store.change() as txn:
        txn.clear()
        txn.replace_all(output_tables)

    rejected_df = txn.read("rejected_rows")
    return row_counts(
        read_rows={table: export[table] for table in PRIMARY_KEYS},
        loaded_rows={table: txn.read(table) for table in PRIMARY_KEYS},
        quarantined_rows={
            table: rejected_df.filter(col("table_name") == table)
            for table in PRIMARY_KEYS
        },
    )


def recount_sessions(store: Store) -> None:
    """Recompute each session's ``total_products``, a one-off step for a store of linked exports."""
    with store.change() as txn:
        sessions = txn.read("crawl_sessions").withColumnRenamed(
            "duration_s", "first_duration"
        )
        sessions_with_totals = with_totals(
            sessions,
            listings=txn.read("listing_api"),
            snapshots=txn.read("product_api"),
        )
        txn.replace(
            "crawl_sessions",
            sessions_with_totals.withColumn(
                "duration_s", coalesce("first_duration", "duration_s")
            ),
        )
