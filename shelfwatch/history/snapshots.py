"""Latest-state queries and change detection over product snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    lower,
    when,
)

from shelfwatch.functions.documents import parse_json_strict, with_document
from shelfwatch.functions.text import trimmed
from shelfwatch.operators.joins import is_broadcastable
from shelfwatch.operators.ordered import with_previous
from shelfwatch.operators.picking import latest_per_key
from shelfwatch.operators.sieve import Sieve, fits_sieve
from shelfwatch.runtime import materialize
from shelfwatch.sources.schemas import TIME_ORDER

BRAND_SCHEMA = "brand struct<name: string>"
NAME_AND_BRAND_SCHEMA = f"name string, {BRAND_SCHEMA}"

_DESCRIPTION_SCHEMA = (
    f"{NAME_AND_BRAND_SCHEMA}, category_name string, market_price string"
)
_TRACKED_FIELDS = {
    "name": "doc.name",
    "brand": "doc.brand.name",
    "category_name": "doc.category_name",
    "market_price": "doc.market_price",
}


def with_fields(snapshots: DataFrame, schema: str) -> DataFrame:
    """Replace ``data`` with the parsed ``doc``. Scans that don't use ``doc`` skip the parsing."""
    return snapshots.withColumn("doc", parse_json_strict("data", schema)).drop("data")


def brand_key() -> Column:
    """Return the document's brand as a grouping key: trimmed, lowercased and never null."""
    return coalesce(lower(trimmed("doc.brand.name")), lit(""))


def with_previous_snapshot(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` from the product's prior snapshot, null if none."""
    return with_previous(snapshots, ["product_id"], TIME_ORDER, columns)


def price_changes(snapshots: DataFrame, product_id: str | None = None) -> DataFrame:
    """Compute price and units-sold deltas. Given ``product_id``, filter to it and sort by time."""
    if product_id is not None:
        product_snapshots = snapshots.filter(col("product_id") == product_id)
        return price_changes(product_snapshots).orderBy("created_at", "snapshot_id")
    return with_previous_snapshot(snapshots, "price", "bought").selectExpr(
        "id as snapshot_id",
        "product_id",
        "price",
        "bought",
        "created_at",
        "price - previous.price as price_change",
        "bigint(bought) - previous.bought as bought_change",
    )


def latest_documents(snapshots: DataFrame, schema: str) -> DataFrame:
    """Return each product's latest snapshot with ``doc``, parsing about one document per product.

    The latest IDs are computed from a narrow projection and used to filter the scan, so ``data`` is
    not shuffled. They are broadcast if small enough and applied as a ``Sieve`` prefilter otherwise.
    If they exceed that limit too, each task shuffles its latest document for each product.
    """
    snapshot_keys = snapshots.select("product_id", *TIME_ORDER)
    latest_ids = materialize(
        latest_per_key(snapshot_keys, ["product_id"], TIME_ORDER).select("id")
    )
    snapshots = snapshots.drop("session_id")
    if is_broadcastable(latest_ids):
        latest = snapshots.join(broadcast(latest_ids), "id", "left_semi")
        return with_document(latest, schema).drop("data")
    if not fits_sieve(latest_ids):
        return _parse_latest_snapshots(snapshots, schema)
    # Use an inner join: Catalyst would push a semi join and its shuffle below the JSON parsing.
    candidates = with_document(Sieve.of(latest_ids).passing(snapshots), schema).drop(
        "data"
    )
    return candidates.join(latest_ids.hint("merge"), "id")


def latest_states(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest snapshot with its name and brand."""
    return _select_state_columns(latest_documents(snapshots, NAME_AND_BRAND_SCHEMA))


def latest_states_view(snapshots: DataFrame) -> DataFrame:
    """Build ``latest_states`` as a single lazy plan that allows pushdown of product filters."""
    return _select_state_columns(
        _parse_latest_snapshots(snapshots.drop("session_id"), NAME_AND_BRAND_SCHEMA)
    )


def _parse_latest_snapshots(snapshots: DataFrame, schema: str) -> DataFrame:
    """Select and parse the latest snapshot for each product.

    Shuffles about one document per product when files are sorted by product, as in a store.
    """
    return with_document(
        latest_per_key(snapshots, ["product_id"], TIME_ORDER), schema
    ).drop("data")


def _select_state_columns(latest: DataFrame) -> DataFrame:
    return latest.selectExpr(
        "product_id",
        "id as snapshot_id",
        "source_name",
        "price",
        "bought",
        "created_at",
        "doc.name as name",
        "doc.brand.name as brand_name",
    )


def field_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and tracked field that changed since the previous snapshot."""
    stack_args = ", ".join(
        f"'{name}', previous.{path}, {path}" for name, path in _TRACKED_FIELDS.items()
    )
    return (
        with_previous_snapshot(with_fields(snapshots, _DESCRIPTION_SCHEMA), "doc")
        .filter("previous is not null")
        .selectExpr(
            "id as snapshot_id",
            "product_id",
            "created_at as changed_at",
            f"stack({len(_TRACKED_FIELDS)}, {stack_args}) as (field_name, old_value, new_value)",
        )
        .filter("old_value is distinct from new_value")
        .select(
            "snapshot_id",
            "field_name",
            "product_id",
            "old_value",
            "new_value",
            "changed_at",
        )
    )


def summarize_assortment(snapshots: DataFrame) -> DataFrame:
    """Summarize the current assortment by shop and brand, with shop subtotals and a grand total."""
    schema = f"{BRAND_SCHEMA}, can_buy boolean, discount_market_percent bigint"
    products = latest_documents(snapshots, schema).select(
        "source_name",
        brand_key().alias("brand"),
        col("doc.can_buy").alias("buyable"),
        (col("doc.discount_market_percent") < 0).alias("discounted"),
        when(col("price") > 0, col("price")).alias("price"),
    )
    grain = (
        when(grouping_id() == 0, "brand")
        .when(grouping_id() == 1, "source")
        .otherwise("all")
    )
    measures = [
        count("*").alias("products"),
        count_if("buyable").alias("buyable"),
        count_if("discounted").alias("discounted"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / count("price")).alias("mean_price"),
    ]
    summary = products.rollup("source_name", "brand").agg(
        *measures, grain.alias("grain")
    )
    return summary.select("grain", *summary.columns[:-1]).fillna(
        "*", ["source_name", "brand"]
    )
