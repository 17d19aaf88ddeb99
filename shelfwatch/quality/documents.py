"""Profile schemaless JSON documents and validate the columns derived from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, map_keys, map_values, transform

from shelfwatch.functions.documents import (
    variant_to_amount,
    extract_raw_number,
    variant_to_int,
    json_type_of,
    with_document,
)
from shelfwatch.functions.evaluation import with_columns_evaluated_once


def find_column_drift(snapshots: DataFrame) -> DataFrame:
    """Find snapshots whose ``price`` or ``bought`` column differs from their JSON document."""
    parsed = with_columns_evaluated_once(
        with_document(snapshots, "price variant, bought variant"),
        doc_price=variant_to_amount(
            col("doc.price"), extract_raw_number("data", "$.price")
        ),
        doc_bought=variant_to_int(col("doc.bought")),
    )
    return parsed.filter(
        "price is distinct from doc_price or bought is distinct from doc_bought"
    ).selectExpr(
        "id as snapshot_id", "product_id", "price", "doc_price", "bought", "doc_bought"
    )


def profile_json_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and first/last seen times per table, top-level JSON key and value type.

    If a document has duplicate keys, the last value is used.
    """
    documents = reduce(
        DataFrame.unionByName,
        [
            df.select(lit(table_name).alias("table_name"), "data", "created_at")
            for table_name, df in tables.items()
        ],
    )
    # There are few distinct document schemas, so aggregate by schema before exploding the keys.
    schema_stats = (
        with_document(documents, "map<string, variant>")
        .groupBy(
            "table_name",
            map_keys("doc").alias("keys"),
            transform(map_values("doc"), json_type_of).alias("types"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    return (
        schema_stats.selectExpr(
            "*", "posexplode(keys) as (place, json_key)", "reverse(keys) as backwards"
        )
        .filter("array_position(backwards, json_key) = size(keys) - place")
        .groupBy("table_name", "json_key", expr("types[place]").alias("json_type"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
