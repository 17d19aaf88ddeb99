"""Schemas of all input and store tables."""

from pyspark.sql.types import StructType

# The database export, the brand file and the logs produced by fetchers and workers.
INPUT_SCHEMAS = {
    "brand_lines": "line_no bigint, line_text string",
    "crawl_sessions": (
        "session_id string, source_name string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, status string, created_at timestamp_ntz"
    ),
    "home_api": (
        "home_id bigint, session_id string, source_name string, data string, "
        "created_at timestamp_ntz"
    ),
    "listing_api": (
        "listing_id bigint, session_id string, source_name string, product_id string, "
        "brand_id string, created_at timestamp_ntz, product_url string, data string"
    ),
    "product_api": (
        "id bigint, product_id string, session_id string, source_name string, data string, "
        "price decimal(18,2), bought int, created_at timestamp_ntz"
    ),
    "review_api": (
        "id bigint, data string, product_id string, product_snapshot_id bigint, "
        "session_id string, pages int, created_at timestamp_ntz"
    ),
    "brand_pages": (
        "fetch_id bigint, source_name string, url string, http_status int, html string, "
        "fetched_at timestamp_ntz"
    ),
    "listing_pages": (
        "fetch_id bigint, run_id bigint, source_name string, brand string, page_no int, "
        "http_status int, html string, fetched_at timestamp_ntz"
    ),
    "product_pages": (
        "fetch_id bigint, source_name string, url string, http_status int, html string, "
        "fetched_at timestamp_ntz"
    ),
    "review_responses": (
        "fetch_id bigint, product_id string, page_no int, http_status int, body string, "
        "fetched_at timestamp_ntz"
    ),
    "store_calls": (
        "call_id bigint, kind string, session_id string, source_name string, product_id string, "
        "product_snapshot_id bigint, pages int, data string, sent_at timestamp_ntz"
    ),
    "session_calls": (
        "call_id bigint, kind string, session_id string, source_name string, status string, "
        "sent_at timestamp_ntz"
    ),
}

# Primary keys of the five core tables, with parent tables first.
PRIMARY_KEYS = {
    "crawl_sessions": "session_id",
    "home_api": "home_id",
    "listing_api": "listing_id",
    "product_api": "id",
    "review_api": "id",
}

# The natural key column that each table is clustered and looked up by.
LOOKUP_COLUMNS = {
    "home_api": "data_hash",
    "listing_api": "product_id",
    "product_api": "product_id",
    "review_api": "product_id",
    "session_times": "session_id",
    "snapshot_changes": "product_id",
    "last_prices": "product_id",
    "page_prices": "url",
    "session_counters": "session_id",
    "fetch_health": "source_name",
}

SNAPSHOT_KEY = ["product_id", "price", "bought"]
REVIEW_PAGE_KEY = ["product_id", "pages"]
TIME_ORDER = ["created_at", "id"]

# Unique constraints in addition to the primary keys.
NATURAL_KEYS = {
    "home_api": ["data_hash"],
    "listing_api": ["product_id"],
    "product_api": SNAPSHOT_KEY,
    "review_api": REVIEW_PAGE_KEY,
}

MAX_NAME_LENGTH = 100
SESSION_STATUSES = ["running", "completed", "failed"]

_VALIDATED_STATE_SCHEMA = (
    "call_id bigint, session_id string, source_name string, product_id string, data string, "
    "price decimal(18,2), bought int, sent_at timestamp_ntz"
)
_EVENT_CLOCK_SCHEMA = "batch_id bigint, latest timestamp_ntz"
_SESSION_TIMES_SCHEMA = (
    "session_id string, started_at timestamp_ntz, closed_at timestamp_ntz"
)

# Store rows also record their source call or fetch for lineage (null for exported rows).
STORE_SCHEMAS = {
    "crawl_sessions": INPUT_SCHEMAS["crawl_sessions"]
    + ", duration_s double, total_products bigint",
    "home_api": INPUT_SCHEMAS["home_api"] + ", data_hash string, call_id bigint",
    "listing_api": INPUT_SCHEMAS["listing_api"] + ", call_id bigint, fetch_id bigint",
    "product_api": INPUT_SCHEMAS["product_api"] + ", call_id bigint, fetch_id bigint",
    "review_api": INPUT_SCHEMAS["review_api"] + ", call_id bigint, fetch_id bigint",
    "call_outcomes": (
        "call_id bigint, kind string, session_id string, outcome string, offered_rows bigint, "
        "inserted_rows bigint"
    ),
    "applied_session_calls": "call_id bigint",
    "judged_state_calls": "call_id bigint",
    "snapshot_changes": (
        "call_id bigint, product_id string, session_id string, source_name string, data string, "
        "price decimal(18,2), bought int, previous_price decimal(18,2), previous_bought int, "
        "created_at timestamp_ntz, merge_no bigint"
    ),
    "catalogue": (
        "product_id string, source_name string, price decimal(18,2), bought int, "
        "as_of timestamp_ntz"
    ),
    "last_prices": "product_id string, id bigint, price decimal(18,2), created_at timestamp_ntz",
    "price_alerts": (
        "snapshot_id bigint, product_id string, old_price decimal(18,2), "
        "new_price decimal(18,2), price_change decimal(19,2), changed_at timestamp_ntz"
    ),
    "page_prices": (
        "source_name string, url string, fetch_id bigint, fetched_at timestamp_ntz, name string, "
        "price bigint, bought int"
    ),
    "session_counters": (
        "session_id string, listings bigint, snapshots bigint, total_products bigint, "
        "last_row_at timestamp_ntz"
    ),
    "counted_fetches": (
        "fetch_id bigint, source_name string, hour_start timestamp_ntz, http_status int, "
        "is_good boolean"
    ),
    "fetch_health": (
        "source_name string, hour_start timestamp_ntz, fetches bigint, failed bigint, "
        "blocked bigint, timeouts bigint, alarm boolean"
    ),
    "session_times": _SESSION_TIMES_SCHEMA,
    "open_sessions": _SESSION_TIMES_SCHEMA,
    "overdue_sessions": _SESSION_TIMES_SCHEMA,
    "overdue_sessions_clock": _EVENT_CLOCK_SCHEMA,
    "passed_calls": _VALIDATED_STATE_SCHEMA,
    "late_calls": _VALIDATED_STATE_SCHEMA,
    "passed_calls_clock": _EVENT_CLOCK_SCHEMA,
    "ratings": (
        "product_id string, rating_id bigint, rate int, content string, author string, "
        "rated_at timestamp_ntz, as_of timestamp_ntz"
    ),
    "curated_snapshots": (
        "snapshot_id bigint, product_id string, source_name string, created_at timestamp_ntz, "
        "layout string, name string, brand_name string, category_name string, "
        "sale_price decimal(18,2), market_price decimal(18,2), bought int, labels_mended boolean"
    ),
    "renumbered_ids": "table_name string, old_id bigint, new_id bigint, version_no bigint",
    "rejected_rows": "table_name string, row_id string, reason string, record string",
    "rejected_calls": INPUT_SCHEMAS["store_calls"] + ", reason string",
    "rejected_session_calls": INPUT_SCHEMAS["session_calls"] + ", reason string",
    "rejected_cards": (
        "fetch_id bigint, card_no int, source_name string, raw_id string, name string, "
        "url string, reason string"
    ),
    "rejected_pages": (
        "fetch_id bigint, source_name string, url string, fetched_at timestamp_ntz, reason string"
    ),
    "rejected_responses": INPUT_SCHEMAS["review_responses"] + ", reason string",
}


def column_names(table: str) -> list[str]:
    """Return an input table's column names. For core tables these match the database columns."""
    return StructType.fromDDL(INPUT_SCHEMAS[table]).fieldNames()
