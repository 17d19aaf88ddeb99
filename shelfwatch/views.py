"""Expose the store to Spark SQL as temporary views."""

from shelfwatch.history.snapshots import latest_states_view, price_changes
from shelfwatch.quality import duplicates, links
from shelfwatch.sources.schemas import PRIMARY_KEYS
from shelfwatch.sources.store import Store

# ``price_history`` for a single product. It filters at the scan, whereas a predicate on the view
# cannot be pushed down. Each window partition holds either one day of rows or one row per day.
_PRICE_HISTORY_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION product_price_history(wanted STRING) RETURNS TABLE RETURN
WITH own AS (
    SELECT product_id, date(created_at) AS day, struct(created_at, id, price, bought) AS state
    FROM product_api
    WHERE product_id = wanted
), carried AS (
    SELECT day, lag(max(state)) OVER (PARTITION BY product_id ORDER BY day) AS before
    FROM own
    GROUP BY product_id, day
), linked AS (
    SELECT product_id, state,
           coalesce(lag(state) OVER (PARTITION BY day ORDER BY state), before) AS previous
    FROM own JOIN carried USING (day)
)
SELECT state.id AS snapshot_id, product_id, state.price, state.bought, state.created_at,
       state.price - previous.price AS price_change,
       bigint(state.bought) - previous.bought AS bought_change
FROM linked
"""


def register_views(store: Store) -> list[str]:
    """Register the current tables and diagnostic queries as temporary views and return their names.

    The views are lazy and pinned to the current store version; call again to refresh them. Also
    registers the table function ``product_price_history(product_id)``. Like a predicate such as
    ``product_id = '42'`` on a table, it reads only the Parquet pages containing that product.
    """
    version = store.current()
    views = {table: version.view(table) for table in {*PRIMARY_KEYS, *version.folders}}
    snapshots_df = views["product_api"]
    reviews_df = views["review_api"]
    views.update(
        price_history=price_changes(snapshots_df),
        latest_snapshots=latest_states_view(snapshots_df),
        duplicate_home_documents=duplicates.home_duplicates_view(views["home_api"]),
        duplicate_snapshots=duplicates.snapshot_duplicates(snapshots_df),
        duplicate_review_pages=duplicates.review_duplicates(reviews_df),
        orphan_reviews=links.find_orphaned_reviews(reviews_df, snapshots_df),
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    store.spark.sql(_PRICE_HISTORY_SQL)
    return sorted(views)
