"""Look up a small set of products by id without a full table scan."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct

from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shelfwatch.sources.schemas import TIME_ORDER
from shelfwatch.sources.store import Store

_STATE_COLUMNS = [*TIME_ORDER, "price", "bought"]


def look_up_products(store: Store, product_ids: Iterable[str]) -> DataFrame:
    """Return the given products' price histories, with a product summary on each row.

    A product's snapshots are numbered from 1 in time order, as ``snapshot_no``, and include the
    change in price and units sold. A product without snapshots gets a single row, numbered 0. All
    rows include the product's ``latest_snapshot_id``, its lowest ``listing_id`` and its highest
    review page, ``latest_page``, which is 0 if it has none. Ids are deduplicated and matched as
    exact strings.

    All tables are read at the same version and none is modified. The id filter is pushed down so
    that only matching Parquet pages are scanned, regardless of store size, within the limits of
    ``Version.read_for``.
    """
    ids = pa.array(sorted(set(product_ids)), pa.string())
    requested_ids = store.spark.createDataFrame(pa.table({"product_id": ids}))
    version = store.current()

    def read_matching_rows(table: str, *columns: str) -> DataFrame:
        df = version.read_for(table, requested_ids).select("product_id", *columns)
        return df.join(requested_ids, "product_id", "left_semi")

    snapshots = read_matching_rows("product_api", *_STATE_COLUMNS)
    summaries = _summarize_products(
        requested_ids,
        snapshots,
        read_matching_rows("listing_api", "listing_id"),
        read_matching_rows("review_api", "pages"),
    )
    histories = with_running_aggregates(
        snapshots,
        ["product_id"],
        TIME_ORDER,
        snapshot_no=RunningAggregate("sum", lit(1)),
        previous=RunningAggregate("max", struct(*_STATE_COLUMNS), exclusive=True),
    )
    return (
        lookup_join(histories, summaries, ["product_id"])
        .unionByName(
            summaries.filter("latest_snapshot_id is null"), allowMissingColumns=True
        )
        .selectExpr(
            "product_id",
            "coalesce(snapshot_no, 0) as snapshot_no",
            "id as snapshot_id",
            "created_at",
            "price",
            "bought",
            "price - previous.price as price_change",
            "bigint(bought) - previous.bought as bought_change",
            "latest_snapshot_id",
            "listing_id",
            "latest_page",
        )
    )


def _summarize_products(products: DataFrame, *tables: DataFrame) -> DataFrame:
    for df in tables:
        products = products.unionByName(df, allowMissingColumns=True)
    return products.groupBy("product_id").agg(
        F.max(struct(*TIME_ORDER))["id"].alias("latest_snapshot_id"),
        F.min("listing_id").alias("listing_id"),
        greatest(F.max("pages"), lit(0)).alias("latest_page"),
    )
