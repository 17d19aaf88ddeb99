"""Tests for store transactions, file publishing, brand file parsing and scratch directories."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shelfwatch.jobs.maintenance import compact, unused_folders
from shelfwatch.plans.brands import build_target_brands
from shelfwatch.runtime import (
    run_in_parallel,
    materialize,
    create_scratch_folder,
    staged,
    tidy,
)
from shelfwatch.sources.brand_file import read_brand_file
from shelfwatch.sources.files import HadoopPath
from shelfwatch.sources.layout import BUCKET_BYTES_SETTING
from shelfwatch.sources.publish import get_current_version_path, new_edition, publish
from shelfwatch.sources.store import ConcurrentModificationError, Store
from tests.helpers import make_df, collect_tuples


def test_multi_table_transaction_is_atomic(spark, store):
    with store.change() as txn:
        txn.append("product_api", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.replace("product_api", spark.range(5))
        txn.append("review_api", spark.range(5))
        assert (
            txn.read("product_api").count() == 5
            and store.read("product_api").count() == 2
        )
        raise KeyboardInterrupt
    reopened = Store(spark, store.root)
    assert (
        reopened.read("product_api").count(),
        reopened.read("review_api").count(),
    ) == (2, 0)


def test_readers_have_snapshot_isolation(spark, store):
    with store.change() as txn:
        txn.append("product_api", spark.range(2))
    old_version = store.current()
    with store.change() as txn:
        txn.append("product_api", spark.range(2, 3))
    assert collect_tuples(store.read("product_api", since=old_version), "id") == [(2,)]
    assert unused_folders(store) == []
    compact(store)
    assert len(unused_folders(store)) == 2
    assert len(store.current().folders["product_api"]) == 1
    assert (
        old_version.read("product_api").count(),
        store.read("product_api").count(),
    ) == (2, 3)


def test_commit_fails_on_read_write_conflict(spark, store):
    with pytest.raises(
        ConcurrentModificationError, match="product_api"
    ), store.change() as txn:
        txn.append("review_api", txn.read("product_api"))
        with store.change() as concurrent_txn:
            concurrent_txn.append("product_api", spark.range(7, 8))
    assert list(store.current().folders) == ["product_api"]


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store):
    def append_rows(table):
        for _ in range(4):
            with store.change() as txn:
                txn.append(table, spark.range(1))

    run_in_parallel(
        spark, lambda: append_rows("product_api"), lambda: append_rows("review_api")
    )
    assert (store.read("product_api").count(), store.read("review_api").count()) == (
        4,
        4,
    )


def test_republishing_replaces_current_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "json")
    publish(spark.range(1), str(tmp_path), "json")
    assert spark.read.json(get_current_version_path(spark, str(tmp_path))).count() == 1


def test_interrupted_publish_keeps_previous_version(spark, tmp_path):
    previous_path = publish(spark.range(3), str(tmp_path), "json")
    with pytest.raises(KeyboardInterrupt), new_edition(spark, str(tmp_path)):
        (tmp_path / "CURRENT" / ".draft-half-written").touch()
        raise KeyboardInterrupt
    assert get_current_version_path(spark, str(tmp_path)) == previous_path


def test_batch_insert_prunes_buckets_and_skips_max_id_scan(
    spark, store, setting, capsys
):
    setting(BUCKET_BYTES_SETTING, 2000)
    setting("spark.sql.maxMetadataStringLength", 1000)
    initial_df = spark.range(3000).selectExpr(
        "id", "string(id) as product_id", "id as call_id"
    )
    with store.change() as txn:
        txn.append("product_api", initial_df)
    compact(store, ["product_api"])
    assert collect_tuples(
        store.read("product_api"), *initial_df.columns
    ) == collect_tuples(initial_df)
    for product_id, new_id in (("first", 3000), ("second", 3001)):
        batch_df = make_df(
            spark, "product_id string, call_id bigint", [("7", 1), (product_id, 2)]
        )
        with store.change() as txn:
            new_df = txn.new_rows("product_api", batch_df, ["product_id"], ["call_id"])
            new_df.explain()
            inserted_df = txn.append("product_api", new_df)
        assert collect_tuples(inserted_df, "product_id", "id") == [(product_id, new_id)]
        plan_text = capsys.readouterr().out
        assert re.search(
            r"PartitionFilters: \[bucket#\d+ IN \((\d+,?){1,3}\)", plan_text
        )
        assert "max(id" not in plan_text
    current = store.current()
    assert current.id_bounds == dict(zip(current.folders["product_api"], [2999, 3000]))


def test_brand_file_parsing(spark, tmp_path):
    path = tmp_path / "wanted.txt"
    assert read_brand_file(spark, str(path)).isEmpty()
    path.write_bytes("\ufeff# list\r\nZed\r\n\n  Pia's Lab \nÔra\rZed\nzed".encode())
    assert collect_tuples(
        build_target_brands(read_brand_file(spark, str(path)), batch_size=3),
        "brand_no",
        "brand",
        "batch_no",
        "slug",
    ) == [
        (1, "Zed", 1, "zed"),
        (2, "Pia's Lab", 1, "pias-lab"),
        (3, "Ôra", 1, "ôra"),
        (4, "zed", 2, "zed"),
    ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(create_scratch_folder(spark, "test")).path).parent == Path(
        urlparse(checkpoint_dir).path
    )


def test_cleanup_removes_only_managed_temporary_folders(spark, tmp_path):
    with staged(spark.range(3)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.exists()
    HadoopPath(spark, str(tmp_path)).discard_temporary_folder()
    assert tmp_path.exists()


def test_tidy_removes_intermediate_files_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3))
    temp_files = []

    @tidy
    def double_ids(df):
        intermediate_df = materialize(df.selectExpr("id * 2 as id"))
        temp_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        collect_tuples(double_ids(input_df)) == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert temp_files and not any(
        Path(urlparse(uri).path).exists() for uri in temp_files
    )
