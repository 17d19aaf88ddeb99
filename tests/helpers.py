"""Helpers to build test tables, compare results ignoring row order, and inspect query metrics."""

import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources.schemas import INPUT_SCHEMAS


def at(hours=0.0):
    """Return the timestamp `hours` after midnight on a fixed Monday in the shops' time zone."""
    return datetime(2025, 1, 5, 17) + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples, filling missing values with null.

    `schema` is an input table name or a DDL string.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables):
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@cache
def load_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected dicts, ignoring row order and extra keys.

    Floats are compared with a small tolerance.
    """
    actual_rows = collect_tuples(actual)
    columns = actual.columns
    expected_rows = _sort_rows(tuple(row[name] for name in columns) for row in expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert (
            actual_row == approx_row
        ), f"{columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            return (1, round(value, 6))
        return (
            (0, 0)
            if value is None
            else (1, value) if isinstance(value, int | Decimal) else (2, str(value))
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def count_plan_node_rows(df, node_name="Scan parquet"):
    """Execute a DataFrame and return the output row count of each matching physical plan node."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        class_name = node.getClass().getSimpleName()
        if node.nodeName().startswith(node_name):
            counts.append(node.metrics().apply("numOutputRows").value())
        if class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    job_ids, group_id = [], uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)
