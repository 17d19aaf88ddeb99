"""Alternative storage models for product state: a change log and a latest-state catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfwatch.ingest.validation import accepted_states
from shelfwatch.operators.inserts import with_payload
from shelfwatch.operators.joins import exclude_processed
from shelfwatch.operators.ordered import with_previous
from shelfwatch.operators.picking import latest_per_key
from shelfwatch.runtime import staged
from shelfwatch.sources.schemas import SNAPSHOT_KEY, TIME_ORDER
from shelfwatch.sources.store import Store


def changed_states(incoming: DataFrame, latest_states: DataFrame) -> DataFrame:
    """Return the calls whose price or units sold differ from the product's previous state."""
    timeline = (
        incoming.select(*SNAPSHOT_KEY, lit(True).alias("is_call"), "call_id")
        .distinct()
        .unionByName(
            latest_states.selectExpr(*SNAPSHOT_KEY, "false as is_call", "0L as call_id")
        )
    )
    return (
        with_previous(
            timeline, ["product_id"], ["is_call", "call_id"], ["price", "bought"]
        )
        .filter("is_call and previous is distinct from struct(price, bought)")
        .selectExpr(
            "call_id",
            "previous.price as previous_price",
            "previous.bought as previous_bought",
        )
    )


def append_changes(store: Store, calls: DataFrame) -> DataFrame:
    """Append state changes to ``snapshot_changes``, including reversions to an earlier price.

    The snapshot table deduplicates against its entire history, so it only provides the baseline.
    Each call is evaluated once, whenever it arrives, against the state left by earlier merges.
    """
    with store.change() as txn:
        pending = exclude_processed(calls, txn.read("judged_state_calls"), "call_id")
        with staged(accepted_states(pending, txn.read("crawl_sessions"))) as incoming:
            snapshots = txn.read_for("product_api", incoming).select(
                *SNAPSHOT_KEY, *TIME_ORDER
            )
            history = txn.read_for("snapshot_changes", incoming)
            history = history.select(*SNAPSHOT_KEY, "merge_no", "call_id")
            existing_states = snapshots.unionByName(history, allowMissingColumns=True)
            latest = latest_per_key(
                existing_states, ["product_id"], ["merge_no", "call_id", *TIME_ORDER]
            ).join(incoming.select("product_id").distinct(), "product_id", "left_semi")
            changes = with_payload(
                changed_states(incoming, latest), incoming, "call_id", "call_id"
            )
            txn.append("judged_state_calls", incoming.select("call_id"))
            audit_columns = {"created_at": col("sent_at"), "merge_no": lit(txn.number)}
            return txn.append("snapshot_changes", changes.withColumns(audit_columns))


def merge_into_catalogue(store: Store, calls: DataFrame) -> DataFrame:
    """Upsert product calls into ``catalogue`` and return one row per product with its ``outcome``.

    The catalogue is seeded from the latest snapshots. A call replaces a row only if it was sent
    after the row's ``as_of``, so stale calls are ignored and the merge is idempotent.
    """
    if not store.current().folders.get("catalogue"):
        with store.change() as txn:
            states = txn.read("product_api").select(
                *SNAPSHOT_KEY, "source_name", *TIME_ORDER
            )
            latest = latest_per_key(states, ["product_id"], TIME_ORDER)
            txn.replace("catalogue", latest.withColumnRenamed("created_at", "as_of"))

    with store.change() as txn:
        existing = txn.read("catalogue")
        incoming = accepted_states(calls, txn.read("crawl_sessions")).selectExpr(
            *SNAPSHOT_KEY,
            "source_name",
            "sent_at as as_of",
            "call_id",
            "false as wins_ties",
        )
        states = existing.withColumn("wins_ties", lit(True)).unionByName(
            incoming, allowMissingColumns=True
        )
        merged = txn.replace(
            "catalogue",
            latest_per_key(states, ["product_id"], ["as_of", "wins_ties", "call_id"]),
        )
    return merged.join(
        existing.selectExpr("product_id", "as_of as was_as_of"), "product_id", "left"
    ).selectExpr(
        *merged.columns,
        "case when was_as_of is null then 'inserted' when as_of > was_as_of then 'updated' "
        "else 'kept' end as outcome",
    )
