"""A versioned table store built on plain Parquet folders and numbered manifests.

Parquet has no multi-table transactions, so every write goes to a new folder and a transaction
commits by creating ``_versions/<n>.json``, a manifest of each table's folders. Readers always see
a consistent version, an interrupted job leaves only orphaned folders, and nothing is overwritten.
A transaction fails if a concurrent commit modified a table that it read or wrote.

Tables with a lookup key are clustered by that key (see ``layout``), so a batch reads little more
than the rows matching its keys.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfwatch.operators.inserts import new_rows
from shelfwatch.runtime import (
    MAX_PUSHDOWN_KEYS,
    configure,
    estimate_size_bytes,
    run_in_parallel,
    largest_input_bytes,
    create_scratch_folder,
)
from shelfwatch.sources import layout
from shelfwatch.sources.files import HadoopPath
from shelfwatch.sources.schemas import LOOKUP_COLUMNS, PRIMARY_KEYS, STORE_SCHEMAS
from shelfwatch.sources.tables import table_path

_ID_BOUNDS = "_id_bounds"
# Approximate limit on scans per lookup. The keys are collected to the driver to plan the scans.
_MAX_SCANS = 20


class ConcurrentModificationError(Exception):
    """Another job modified a table this one read or wrote. Nothing was committed; retry the job."""


class Version:
    """A point-in-time view of the store. ``id_bounds`` maps folders to upper bounds on their IDs."""

    def __init__(
        self,
        store: "Store",
        number: int,
        folders: Mapping[str, list[str]],
        id_bounds: Mapping[str, int],
    ):
        self.store = store
        self.number = number
        self.folders = dict(folders)
        self.id_bounds = dict(id_bounds)

    def read(self, table: str, since: "Version | None" = None) -> DataFrame:
        """Read a table. With ``since``, read only rows written or rewritten after that version."""
        seen = set(since.folders.get(table, [])) if since else set()
        return self._read_folders(
            table, [f for f in self._folders(table) if f not in seen]
        )

    def read_for(self, table: str, batch_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose lookup key appears in ``batch_df``.

        Up to 10,000 keys (500 for an unbucketed table) are pushed down to skip Parquet pages.
        Larger key sets use partition pruning only. Linked files are not clustered by key and
        require a full scan.
        """
        folders = self._folders(table)
        key = LOOKUP_COLUMNS[table]
        if self.is_linked(table):
            return self.read(table)
        bucketed_folders = list(filter(layout.bucket_count, folders))
        max_keys = MAX_PUSHDOWN_KEYS * (_MAX_SCANS if bucketed_folders else 1)
        if (
            key_buckets := layout.collect_pushdown_keys(batch_df.select(key), max_keys)
        ) is None:
            buckets = (
                layout.collect_bucket_ids(batch_df.select(key))
                if bucketed_folders
                else None
            )
            return self._read_folders(table, folders, buckets)
        unbucketed_df = self._scan(
            table, [f for f in folders if f not in bucketed_folders]
        )
        scans = [unbucketed_df.filter(layout.is_one_of(key, key_buckets))]
        for folder in bucketed_folders:
            for scan_keys in layout.split_keys_into_scans(
                key_buckets, layout.bucket_count(folder)
            ):
                df = self._scan_buckets(
                    table, folder, [key_buckets[k] for k in scan_keys]
                )
                scans.append(df.filter(layout.is_one_of(key, scan_keys)).drop("bucket"))
        return reduce(DataFrame.union, scans)

    def read_unkeyed(self, table: str) -> DataFrame:
        """Read the rows with a null lookup key, which all hash to the same bucket."""
        df = self._read_folders(table, self._folders(table), [layout.NULL_BUCKET])
        return df.filter(col(LOOKUP_COLUMNS[table]).isNull())

    def view(self, table: str) -> DataFrame:
        """Read a full table so that a later single-key filter costs no more than ``read_for``.

        The redundant bucket predicate lets Catalyst infer the bucket from the key for pruning.
        """
        folders = self._folders(table)
        scans = [self._scan(table, [f for f in folders if not layout.bucket_count(f)])]
        for folder in filter(layout.bucket_count, folders):
            key_bucket = layout.bucket_id(
                col(LOOKUP_COLUMNS[table]), layout.bucket_count(folder)
            )
            scans.append(
                self._scan_buckets(table, folder).filter(col("bucket") == key_bucket)
            )
        return reduce(DataFrame.union, [scan.drop("bucket") for scan in scans])

    def is_linked(self, table: str) -> bool:
        """Check whether the table consists only of exported files outside the store."""
        return not any(
            folder.startswith(f"{table}/") for folder in self.folders.get(table, [])
        )

    def _folders(self, table: str) -> list[str]:
        return self.folders.get(table, [])

    def _read_folders(
        self, table: str, folders: list[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        scans = [self._scan(table, [f for f in folders if not layout.bucket_count(f)])]
        for folder in filter(layout.bucket_count, folders):
            scans.append(self._scan_buckets(table, folder, buckets).drop("bucket"))
        return reduce(DataFrame.union, scans)

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        root = self.store.root
        paths = [
            f"{root}/{name}" if name.startswith(f"{table}/") else name
            for name in folders
        ]
        df = self.store.spark.read.schema(STORE_SCHEMAS[table]).parquet(*paths)
        return df if paths else df.limit(0)

    def _scan_buckets(
        self, table: str, folder: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Scan a partitioned folder with its ``bucket`` column, listing only requested buckets."""
        spark = self.store.spark
        path = f"{self.store.root}/{folder}"
        reader = spark.read.schema(f"{STORE_SCHEMAS[table]}, bucket int").option(
            "basePath", path
        )
        if buckets is None:
            return reader.parquet(path)
        ids = ",".join(
            map(str, {bucket % layout.bucket_count(folder) for bucket in buckets})
        )
        if names := HadoopPath(spark, path).names(f"bucket={{{ids}}}"):
            return reader.parquet(*(f"{path}/{name}" for name in names)).filter(
                f"bucket in ({ids})"
            )
        return self._scan(table, [])


class Transaction(Version):
    """The next, uncommitted version of the store. It reads its own writes."""

    def __init__(self, base: Version):
        super().__init__(base.store, base.number + 1, base.folders, base.id_bounds)
        self._base = base
        self._tables_read: set[str] = set()

    def _folders(self, table: str) -> list[str]:
        self._tables_read.add(table)
        return super()._folders(table)

    def highest_id(self, table: str) -> int:
        """Return a non-negative upper bound on the table's IDs, scanning each folder only once."""
        folders = self._folders(table)
        if unscanned := [folder for folder in folders if folder not in self.id_bounds]:
            (max_id,) = (
                self._read_folders(table, unscanned)
                .agg(F.max(PRIMARY_KEYS[table]))
                .first()
            )
            self.id_bounds.update(dict.fromkeys(unscanned, max_id or 0))
        return max([0, *(self.id_bounds[folder] for folder in folders)])

    def new_rows(
        self,
        table: str,
        batch_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> DataFrame:
        """Return the rows to insert with the next IDs assigned, looking up only the batch's keys."""
        existing_df = self.read_for(table, batch_df)
        return new_rows(
            batch_df,
            existing_df,
            keys,
            order_by,
            PRIMARY_KEYS[table],
            self.highest_id(table),
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as written. Columns match by name; missing ones are null."""
        folder = self._write(table, df)
        self.folders[table] = [*self.folders.get(table, []), folder]
        return self._read_folders(table, [folder])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows as written."""
        self.folders[table] = [self._write(table, df, largest_input_bytes(df))]
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them in parallel."""
        writes = [partial(self.replace, table, df) for table, df in tables.items()]
        run_in_parallel(self.store.spark, *writes)

    def merge_newest(
        self, table: str, deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the newest folders into one, skipping those larger than all later ones combined.

        This leaves most of the table untouched and keeps write amplification low.
        ``deduplicate`` may drop rows that are superseded by others in the compacted folders.
        """
        folders = self.folders[table]
        sizes = [
            estimate_size_bytes(self._read_folders(table, [folder]))
            for folder in folders
        ]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        merged_df = deduplicate(self._read_folders(table, folders[start:])).hint(
            "rebalance"
        )
        self.folders[table] = [
            *folders[:start],
            self._write(table, merged_df, sum(sizes[start:])),
        ]

    def link(self, table: str, path: str) -> None:
        """Replace the table with a link to Parquet files, which are never copied or modified."""
        self.folders[table] = [HadoopPath(self.store.spark, path).uri]

    def clear(self) -> None:
        """Truncate all tables. Files from earlier versions are retained."""
        self.folders = {}

    def commit(self) -> None:
        write_set = _find_changed_tables(self, self._base)
        while write_set:
            latest = self.store.current()
            if conflicts := _find_changed_tables(latest, self._base) & (
                write_set | self._tables_read
            ):
                raise ConcurrentModificationError(", ".join(sorted(conflicts)))
            folders = latest.folders | {
                table: self.folders.get(table, []) for table in write_set
            }
            referenced = {
                folder for table_folders in folders.values() for folder in table_folders
            }
            bounds = latest.id_bounds | self.id_bounds
            bounds = {
                folder: bound
                for folder, bound in bounds.items()
                if folder in referenced
            }
            with suppress(FileExistsError):
                self.store.version_file(latest.number + 1).create_text(
                    json.dumps(folders | {_ID_BOUNDS: bounds}, indent=1)
                )
                return

    def _write(self, table: str, df: DataFrame, expected_bytes: int = 0) -> str:
        input_columns = set(df.columns)
        cast_exprs = [
            f"cast({field.name if field.name in input_columns else 'null'} as "
            f"{field.dataType.simpleString()}) as {field.name}"
            for field in StructType.fromDDL(STORE_SCHEMAS[table])
        ]
        folder = f"{table}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        df = df.selectExpr(*cast_exprs)
        path = f"{self.store.root}/{folder}"
        if table in LOOKUP_COLUMNS:
            return folder + layout.write_by_key(
                df, LOOKUP_COLUMNS[table], path, expected_bytes
            )
        df.write.parquet(path)
        return folder


def _find_changed_tables(left: Version, right: Version) -> set[str]:
    tables = left.folders.keys() | right.folders.keys()
    return {
        name
        for name in tables
        if left.folders.get(name, []) != right.folders.get(name, [])
    }


class Store:
    """A set of tables under ``root`` with atomic multi-table commits. A new root starts empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def version_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{number:010d}.json")

    def current(self) -> Version:
        manifest_name = HadoopPath(self.spark, f"{self.root}/_versions").last_name(
            "*.json"
        )
        if manifest_name is None:
            return Version(self, 0, {}, {})
        number = int(manifest_name.removesuffix(".json"))
        folders = json.loads(self.version_file(number).read_text())
        id_bounds = folders.pop(_ID_BOUNDS, {})
        return Version(self, number, folders, id_bounds)

    def read(self, table: str, since: Version | None = None) -> DataFrame:
        return self.current().read(table, since)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits atomically if the block succeeds."""
        txn = Transaction(self.current())
        yield txn
        txn.commit()


def create_dry_run_store(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = ()
) -> Store:
    """Create a store in scratch space, initialized with links to the given exported tables.

    Jobs run normally against it, so their effects can be previewed without modifying the export.
    """
    store = Store(spark, create_scratch_folder(spark, "store"))
    with store.change() as txn:
        for table in tables:
            txn.link(table, table_path(data_dir, table))
    return store
