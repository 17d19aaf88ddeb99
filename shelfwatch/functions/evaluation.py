"""Prevent Catalyst from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, expr, inline, struct, transform


def let(value: Column | str, body: Callable[[Column], Column] | str) -> Column:
    """Evaluate ``value`` once and bind it to the argument of ``body``, a Python or SQL lambda."""
    if isinstance(body, str):
        return call_function("transform", array(value), expr(body))[0]
    return transform(array(value), body)[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and joins reuse instead of recomputing.

    Predicate pushdown inlines projected expressions into the filter, so each condition on a parsed
    value would parse the text again. Catalyst does not inline generator output.
    Filters on the other columns are still pushed down to the scan.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(values)))
