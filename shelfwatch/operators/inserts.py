"""Batch insert-if-absent. Rows are deduplicated by key before document payloads are joined."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shelfwatch.operators.joins import prune_stored_keys
from shelfwatch.operators.ordered import with_row_number
from shelfwatch.operators.picking import first_per_key


def new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_id_col: str,
    max_id: int,
) -> DataFrame:
    """Return the rows that a unique index on ``keys`` would accept if inserted one by one.

    The first row for each key is kept unless the key already exists. As in SQL, keys containing a
    null never conflict, so all such rows are kept. ``order_cols`` gives the arrival order and
    identifies a row, so redelivered rows are deduplicated. New ``row_id_col`` values are assigned
    consecutively after ``max_id`` in arrival order.
    """
    has_null_key = reduce(or_, [col(key).isNull() for key in keys])
    keyed = incoming.withColumn("_apart", when(has_null_key, struct(*order_cols)))
    deduplicated = first_per_key(keyed, [*keys, "_apart"], order_cols).drop("_apart")
    inserts = deduplicated.join(
        prune_stored_keys(incoming, existing, keys), list(keys), "left_anti"
    )
    numbered = with_row_number(
        inserts.drop(row_id_col), [], order_cols, row_id_col, at_most=incoming.count()
    )
    return numbered.withColumn(row_id_col, col(row_id_col) + max_id)


def with_payload(
    df: DataFrame, log_df: DataFrame, log_id_col: str, row_id_col: str
) -> DataFrame:
    """Join the large payload columns of a log, which may contain duplicates, to the selected rows.

    Documents compress so well that Spark may underestimate the log's size and broadcast it. The
    merge hint prevents that, and the deduplication reuses the join's shuffle.
    """
    return log_df.join(df.hint("merge"), log_id_col).dropDuplicates(
        [log_id_col, row_id_col]
    )
