"""Renumber the store's serial ids to close the gaps left by imports and deletes."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfwatch.operators.joins import is_broadcastable
from shelfwatch.operators.ordered import with_row_number
from shelfwatch.runtime import run_in_parallel, materialize
from shelfwatch.sources.schemas import PRIMARY_KEYS
from shelfwatch.sources.store import Transaction, Store

SERIAL_TABLES = ["home_api", "listing_api", "product_api", "review_api"]
MAPPING_TABLE = "renumbered_ids"

# Foreign keys that reference a snapshot. Ids start at 1, so a value of 0 never matches.
_SNAPSHOT_FOREIGN_KEYS = {
    "review_api": "product_snapshot_id",
    "curated_snapshots": "snapshot_id",
}
_NO_SNAPSHOT = 0


def renumber_store(store: Store) -> DataFrame:
    """Renumber each table's rows from 1 in id order and return the id mapping.

    The mapping has ``table_name``, ``old_id`` and ``new_id``, and is appended to ``renumbered_ids``
    with this run's ``version_no``. Snapshot foreign keys in reviews and curated snapshots are
    remapped, and those without a match become 0. Other columns are unchanged, which preserves
    chronological order, and later inserts continue from the highest id. All changes are committed
    atomically. If no primary or foreign key changes, nothing is written.
    """
    with store.change() as txn:
        mapping_tasks = [
            partial(_build_id_mapping, txn, table) for table in SERIAL_TABLES
        ]
        id_maps = dict(zip(SERIAL_TABLES, run_in_parallel(store.spark, *mapping_tasks)))
        labelled_maps = [
            id_maps[table].select(lit(table).alias("table_name"), "*")
            for table in id_maps
        ]
        mapping_df = reduce(DataFrame.union, labelled_maps)
        if updated_tables := _changed_tables(txn, id_maps, mapping_df):
            txn.replace_all(updated_tables)
            mapping_df = txn.append(
                MAPPING_TABLE, mapping_df.withColumn("version_no", lit(txn.number))
            )
    return mapping_df.drop("version_no")


def _build_id_mapping(txn: Transaction, table: str) -> DataFrame:
    old_ids = txn.read(table).select(col(PRIMARY_KEYS[table]).alias("old_id"))
    return materialize(with_row_number(old_ids, [], ["old_id"], "new_id"))


def _changed_tables(
    txn: Transaction, id_maps: dict[str, DataFrame], mapping_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the remapped contents of each table whose primary or foreign keys change."""
    tables_with_gaps = (
        mapping_df.filter("old_id != new_id").select("table_name").distinct().collect()
    )
    # Shuffle a table only if the id mapping is too large to broadcast. Never broadcast the table.
    id_maps = {
        table: id_map.hint("broadcast" if is_broadcastable(id_map) else "merge")
        for table, id_map in id_maps.items()
    }
    updated_tables = {
        table: _remap_ids(txn.read(table), PRIMARY_KEYS[table], id_maps[table])
        for (table,) in tables_with_gaps
    }
    for table, fk_col in _SNAPSHOT_FOREIGN_KEYS.items():
        fk_df = txn.read(table).select(fk_col, col(fk_col).alias("was"))
        if (
            not _remap_ids(fk_df, fk_col, id_maps["product_api"])
            .filter(f"{fk_col} != was")
            .isEmpty()
        ):
            df = updated_tables.get(table, txn.read(table))
            updated_tables[table] = _remap_ids(df, fk_col, id_maps["product_api"])
    return updated_tables


def _remap_ids(df: DataFrame, id_col: str, id_map: DataFrame) -> DataFrame:
    """Replace each id in ``id_col`` with its new id, or with 0 if it has no mapping."""
    return (
        df.join(id_map, col(id_col) == col("old_id"), "left")
        .withColumn(id_col, coalesce("new_id", lit(_NO_SNAPSHOT)))
        .drop("old_id", "new_id")
    )
