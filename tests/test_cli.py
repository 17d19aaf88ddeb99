"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json
from pathlib import Path

import pytest

from shelfwatch.cli import main
from shelfwatch.sources.store import Store


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_weekly_workflow_end_to_end(spark, run, awkward_dir, tmp_path):
    (tmp_path / "wanted.txt").write_text("# followed\nLumi\n")
    store_args = ["--store", tmp_path / "store"]
    data_args = ["--data", awkward_dir]
    brand_args = ["--brands", tmp_path / "wanted.txt"]

    assert "quarantined_rows" in run("setup", *store_args, *data_args)
    run("refresh-listings", *store_args, *data_args, "--brands", "all")
    assert "#total" in run("refresh", *store_args, *data_args, *brand_args)
    run("refresh-reviews", *store_args, *data_args, "--mode", "gaps")
    assert "seen_rows" in run("apply-calls", *store_args, *data_args)
    assert "kept_count" in run("cleanup", *store_args)
    assert "requested" in run("delete-sessions", *store_args)
    assert "filled" in run("repair-listings", *store_args, *data_args)
    assert "changed_ids" in run("renumber", *store_args)
    assert "latest_snapshot_id" in run("lookup", "1", "unknown", *store_args)
    run("compact", *store_args)
    assert all(
        len(folders) == 1
        for folders in Store(spark, str(tmp_path / "store")).current().folders.values()
    )

    listing_plan_path, *_ = run(
        "plan", *store_args, *data_args, *brand_args, "--output", tmp_path / "plans"
    ).split()
    requests = [
        json.loads(line)
        for part in Path(listing_plan_path).glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert "https://shop-b.example/collections/lumi" in [
        request["url"] for request in requests
    ]

    run(
        "sql",
        "select count(*) as groups from duplicate_snapshots",
        *store_args,
        "--save",
        tmp_path / "out",
        "--format",
        "csv",
    )
    assert next((tmp_path / "out").glob("part-*")).read_text().split() == [
        "groups",
        "0",
    ]


def test_lists_and_runs_named_queries(run, awkward_dir):
    assert "price_history" in run("list")
    assert "coverage_state" in run("query", "product_coverage", "--data", awkward_dir)
