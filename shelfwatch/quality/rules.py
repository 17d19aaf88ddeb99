"""Detect status, length and foreign key violations that bulk loads leave in stored rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exists, lit, struct, to_json

from shelfwatch.ingest.validation import (
    first_violated_rule,
    is_too_long,
    with_snapshot_match,
)
from shelfwatch.operators.joins import with_match_flag
from shelfwatch.sources.schemas import PRIMARY_KEYS, SESSION_STATUSES

_LENGTH_LIMITED_COLUMNS = ["source_name", "product_id", "brand_id"]
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def validate_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``reason`` column to each table: the row's first violated rule, or null if valid."""

    def validate(df: DataFrame, **rules: Column) -> DataFrame:
        limited_cols = array(
            *[name for name in _LENGTH_LIMITED_COLUMNS if name in df.columns]
        )
        return df.withColumn(
            "reason",
            first_violated_rule(
                {"too_long": exists(limited_cols, is_too_long), **rules}
            ),
        )

    sessions = validate(
        tables["crawl_sessions"], bad_status=~col("status").isin(SESSION_STATUSES)
    )
    valid_session_ids = sessions.filter("reason is null").select("session_id")

    def validate_child(df: DataFrame, **rules: Column) -> DataFrame:
        return validate(
            with_match_flag(df, valid_session_ids, "has_session"),
            unknown_session=~col("has_session"),
            **rules,
        )

    validated = {
        table: validate_child(tables[table])
        for table in ("home_api", "listing_api", "product_api")
    }
    reviews = with_snapshot_match(
        tables["review_api"], validated["product_api"].filter("reason is null")
    )
    validated["review_api"] = validate_child(reviews, bad_snapshot=~col("has_snapshot"))
    validated["crawl_sessions"] = sessions
    return {
        table: validated[table].select(*tables[table].columns, "reason")
        for table in PRIMARY_KEYS
    }


def get_violations(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows flagged by ``validate_tables``, each with its full ``record`` as JSON."""
    violation_dfs = [
        df.filter("reason is not null").select(
            lit(table).alias("table_name"),
            col(PRIMARY_KEYS[table]).cast("string").alias("row_id"),
            "reason",
            to_json(struct(*df.drop("reason").columns), _RECORD_JSON_OPTIONS).alias(
                "record"
            ),
        )
        for table, df in validated_tables.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)
