"""Validate write calls against the store's rules, and derive columns from their documents."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    forall,
    format_string,
    length,
    lit,
    struct,
    transform,
    when,
)

from shelfwatch.functions import documents
from shelfwatch.functions.evaluation import with_columns_evaluated_once
from shelfwatch.functions.fingerprints import fingerprint
from shelfwatch.functions.text import null_if_empty
from shelfwatch.operators.joins import prune_stored_keys, with_match_flag
from shelfwatch.sources.schemas import MAX_NAME_LENGTH

# Columns that must be non-null for each kind of call, in addition to session_id and data.
REQUIRED_COLUMNS = {
    "home": ["source_name"],
    "listing": ["source_name"],
    "listing_batch": ["source_name"],
    "product": ["source_name", "product_id"],
    "review": ["product_id", "product_snapshot_id", "pages"],
}
KINDS = list(REQUIRED_COLUMNS)
LISTING_KINDS = ["listing", "listing_batch"]

_DOCUMENT_SCHEMA = "id variant, url variant, price variant, bought variant"
_BATCH_SCHEMA = "array<struct<product_id: variant, brand_id: string>>"


def is_too_long(text: Column | str) -> Column:
    return length(text) > MAX_NAME_LENGTH


def first_violated_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or null."""
    return coalesce(
        *[when(is_violated, reason) for reason, is_violated in rules.items()]
    )


def validate_calls(
    calls: DataFrame, sessions: DataFrame, kinds: Collection[str] | None = None
) -> DataFrame:
    """Add each call's rejection ``reason``, or null. Snapshot links are validated separately.

    If ``kinds`` is given, filter to calls of those kinds. Adds ``data_hash`` for home calls,
    ``listings`` for listing calls, and ``price`` and ``bought`` for product calls. Supports
    streaming DataFrames.
    """
    if kinds is not None:
        calls = calls.filter(col("kind").isin(*kinds))
    selected_kinds = set(KINDS if kinds is None else kinds)
    rules = _general_rules()
    derived_columns = {}
    if selected_kinds & set(LISTING_KINDS):
        derived_columns["listings"] = _incoming_listings()
        is_valid = forall("listings", _is_valid_listing).eqNullSafe(True)
        rules["missing_id"] = _is_kind("listing") & ~is_valid
        rules["bad_batch"] = _is_kind("listing_batch") & ~is_valid
    if "product" in selected_kinds:
        price = documents.variant_to_amount(
            col("doc.price"), documents.extract_raw_number("data", "$.price")
        )
        derived_columns["price"] = when(_is_kind("product"), price)
        derived_columns["bought"] = when(
            _is_kind("product"), documents.variant_to_int(col("doc.bought"))
        )
        has_invalid_number = _is_unparseable("price") | _is_unparseable("bought")
        rules["bad_number"] = _is_kind("product") & has_invalid_number

    validated = with_match_flag(calls, sessions.select("session_id"), "has_session")
    single_document = when(~_is_kind("listing_batch"), col("data"))
    validated = documents.with_document(validated, _DOCUMENT_SCHEMA, single_document)
    if derived_columns:
        validated = with_columns_evaluated_once(validated, **derived_columns)
    if "home" in selected_kinds:
        data_hash = when(_is_kind("home"), fingerprint(col("data")))
        validated = validated.withColumn("data_hash", data_hash)
    return validated.withColumn("reason", first_violated_rule(rules)).drop(
        "doc", "has_session"
    )


def validate_snapshot_links(validated: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Also reject review calls whose snapshot is missing or belongs to another product."""
    reviews = with_snapshot_match(validated.filter(_is_kind("review")), snapshots)
    reason = coalesce("reason", when(~col("has_snapshot"), "bad_snapshot"))
    reviews = reviews.withColumn("reason", reason).drop("has_snapshot")
    return validated.filter(~_is_kind("review")).unionByName(reviews)


def with_snapshot_match(reviews: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``has_snapshot``: whether a snapshot matches the row's snapshot id and product id."""
    snapshot_keys = snapshots.selectExpr("id as product_snapshot_id", "product_id")
    return with_match_flag(
        reviews,
        prune_stored_keys(reviews, snapshot_keys, snapshot_keys.columns),
        "has_snapshot",
    )


def accepted_states(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the product calls that pass validation, with their ``price`` and ``bought``."""
    accepted = validate_calls(calls, sessions, ["product"]).filter("reason is null")
    return accepted.drop("kind", "product_snapshot_id", "pages", "reason")


def write_validated_calls(validated: DataFrame, output_dir: str) -> DataFrame:
    """Write full call records partitioned by ``verdict``, and return the rejected ones."""
    classified = validated.withColumn(
        "verdict", expr("if(reason is null, 'accepted', 'rejected')")
    )
    classified = classified.drop("data_hash", "listings", "price", "bought")
    classified.write.partitionBy("verdict").parquet(output_dir)
    written = validated.sparkSession.read.schema(classified.schema).parquet(output_dir)
    return written.filter("verdict = 'rejected'")


def _general_rules() -> dict[str, Column]:
    def any_required_column_matches(condition_template: str) -> Column:
        predicates = [
            f"(kind = '{kind}' and {condition_template.format(column)})"
            for kind, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ]
        return expr(" or ".join(predicates))

    is_missing_common_field = expr("session_id is null or data is null")
    return {
        "unknown_kind": ~_is_kind(*KINDS),
        "missing_field": is_missing_common_field
        | any_required_column_matches("{} is null"),
        "too_long": any_required_column_matches(
            f"length(string({{}})) > {MAX_NAME_LENGTH}"
        ),
        "bad_json": when(col("doc").isNull(), ~documents.is_json("data")),
        "unknown_session": ~col("has_session"),
    }


def _is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def _is_unparseable(field: str) -> Column:
    return col(field).isNull() & documents.is_present(col("doc")[field])


def _incoming_listings() -> Column:
    """Normalize single and batch calls to an array of listings. Null if a batch is not an array."""
    null_string = lit(None).cast("string")

    def parse_batch_item(item: Column, index: Column) -> Column:
        raw_number = documents.extract_raw_number(
            "data", format_string("$[%d].product_id", index)
        )
        numeric_id = documents.variant_to_integer_text(item["product_id"], raw_number)
        return struct(
            coalesce(documents.variant_to_string(item["product_id"]), numeric_id).alias(
                "product_id"
            ),
            item["brand_id"].alias("brand_id"),
            null_string.alias("product_url"),
        )

    product_id = documents.variant_to_integer_text(
        col("doc.id"), documents.extract_raw_number("data", "$.id")
    )
    single_listing = struct(
        product_id.alias("product_id"),
        null_string.alias("brand_id"),
        null_if_empty(documents.variant_to_string(col("doc.url"))).alias("product_url"),
    )
    batch = transform(
        documents.parse_json_strict("data", _BATCH_SCHEMA), parse_batch_item
    )
    return when(_is_kind("listing"), array(single_listing)).when(
        _is_kind("listing_batch"), batch
    )


def _is_valid_listing(listing: Column) -> Column:
    return ~is_too_long(listing["product_id"]) & ~is_too_long(
        listing["brand_id"]
    ).eqNullSafe(True)
