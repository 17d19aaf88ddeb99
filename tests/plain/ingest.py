"""Reference implementations of sequential write and session call processing and deduplication."""

from collections import defaultdict

from tests.plain.values import (
    INVALID,
    parse_amount,
    counter,
    get_field,
    canonical_json_key,
    sort_by_time,
    latest,
    deduplicate_log,
    parse_json,
)

_FIELDS_BY_KIND = {
    "home": ["source_name"],
    "listing": ["source_name"],
    "listing_batch": ["source_name"],
    "product": ["source_name", "product_id"],
    "review": ["product_id", "product_snapshot_id", "pages"],
}


def _integer_text(document, name):
    return (
        str(get_field(document, name))
        if type(get_field(document, name)) is int
        else None
    )


def _element_id(element):
    return get_field(element, "product_id", str, _integer_text(element, "product_id"))


def _get_rejection_reason(call, document, session_ids, snapshot_keys):
    kind = call["kind"]
    if kind not in _FIELDS_BY_KIND:
        return "unknown_kind"
    if any(
        call[name] is None for name in ["session_id", "data", *_FIELDS_BY_KIND[kind]]
    ):
        return "missing_field"
    if any(
        isinstance(call[name], str) and len(call[name]) > 100
        for name in _FIELDS_BY_KIND[kind]
    ):
        return "too_long"
    if document is INVALID:
        return "bad_json"
    if call["session_id"] not in session_ids:
        return "unknown_session"
    if kind == "listing" and _integer_text(document, "id") is None:
        return "missing_id"
    if kind == "listing_batch":
        if not isinstance(document, list) or None in map(_element_id, document):
            return "bad_batch"
        if any(
            len(text) > 100
            for item in document
            for text in (_element_id(item), get_field(item, "brand_id", str, ""))
        ):
            return "bad_batch"
    if kind == "product":
        if any(
            call[name] is None and get_field(document, name) is not None
            for name in ("price", "bought")
        ):
            return "bad_number"
    if (
        kind == "review"
        and (call["product_snapshot_id"], call["product_id"]) not in snapshot_keys
    ):
        return "bad_snapshot"
    return None


def validate_calls(tables, kinds=None):
    session_ids = {row["session_id"] for row in tables["crawl_sessions"]}
    snapshot_keys = {(row["id"], row["product_id"]) for row in tables["product_api"]}
    for call in deduplicate_log(tables["store_calls"]):
        if kinds is None or call["kind"] in kinds:
            document = parse_json(call["data"])
            call = dict(
                call,
                price=parse_amount(get_field(document, "price")),
                bought=counter(get_field(document, "bought")),
            )
            yield dict(
                call,
                document=document,
                created_at=call["sent_at"],
                reason=_get_rejection_reason(
                    call, document, session_ids, snapshot_keys
                ),
            )


def accepted_states(tables):
    return [call for call in validate_calls(tables, ["product"]) if not call["reason"]]


def _get_candidate_rows(call):
    """Yield a call's candidate (deduplication key, row) pairs. The key is None if incomplete."""
    document = call["document"]
    if call["kind"] == "home":
        yield ("home", canonical_json_key(call["data"])), call
    elif call["kind"] == "product":
        key = ("product", call["product_id"], call["price"], call["bought"])
        yield (None if None in key else key), call
    elif call["kind"] == "review":
        yield ("review", call["product_id"], call["pages"]), call
    elif call["kind"] == "listing":
        row = dict(
            call,
            name=get_field(document, "name", str),
            product_url=get_field(document, "url", str) or None,
        )
        yield (
            ("listing", str(document["id"])),
            dict(row, product_id=str(document["id"]), brand_id=None),
        )
    else:
        for item in document:
            row = dict(
                call,
                product_id=_element_id(item),
                brand_id=get_field(item, "brand_id", str),
            )
            yield ("listing", row["product_id"]), dict(row, product_url=None)


def _apply_calls(tables, kinds=None):
    seen_keys = {
        ("home", canonical_json_key(row["data"])) for row in tables["home_api"]
    }
    seen_keys |= {("listing", row["product_id"]) for row in tables["listing_api"]}
    seen_keys |= {
        ("product", row["product_id"], row["price"], row["bought"])
        for row in tables["product_api"]
    }
    seen_keys |= {
        ("review", row["product_id"], row["pages"]) for row in tables["review_api"]
    }
    for call in validate_calls(tables, kinds):
        inserted = []
        for key, row in [] if call["reason"] else _get_candidate_rows(call):
            if key is None or key not in seen_keys:
                seen_keys.add(key)
                inserted.append(row)
        yield call, inserted


def _make_insert_query(*kinds):
    return lambda tables: [
        row for _, inserted in _apply_calls(tables, kinds) for row in inserted
    ]


home_insert_if_new = stream_home_ingest = _make_insert_query("home")
listing_insert_if_new = _make_insert_query("listing")
stream_listing_ingest = _make_insert_query("listing", "listing_batch")
snapshot_insert_if_changed = stream_snapshot_ingest = _make_insert_query("product")
review_page_insert = _make_insert_query("review")


def call_validation(tables):
    return [call for call in validate_calls(tables) if call["reason"]]


def listing_batch_insert(tables):
    return [
        dict(call, offered=len(call["document"]), inserted=len(inserted))
        for call, inserted in _apply_calls(tables, ["listing_batch"])
        if not call["reason"]
    ]


def store_write_job(tables):
    for call, inserted in _apply_calls(tables):
        outcome = (
            "rejected" if call["reason"] else "inserted" if inserted else "skipped"
        )
        yield dict(call, outcome=outcome, inserted_rows=len(inserted))


def stream_review_ingest(tables):
    return [
        dict(call, outcome="stored" if inserted else "quarantined")
        for call, inserted in _apply_calls(tables, ["review"])
        if inserted or call["reason"]
    ]


def snapshot_insert_consecutive(tables):
    states = {
        key: (row["price"], row["bought"])
        for key, row in latest(tables["product_api"]).items()
    }
    for call in accepted_states(tables):
        previous = states.get(call["product_id"])
        states[call["product_id"]] = (call["price"], call["bought"])
        if previous != states[call["product_id"]]:
            yield dict(
                call,
                previous_price=previous and previous[0],
                previous_bought=previous and previous[1],
            )


def current_catalogue_merge(tables):
    existing = latest(tables["product_api"])
    catalogue = {
        key: dict(row, as_of=row["created_at"], outcome="kept")
        for key, row in existing.items()
    }
    for key, call in latest(accepted_states(tables)).items():
        if key not in existing or call["sent_at"] > existing[key]["created_at"]:
            catalogue[key] = dict(
                call,
                as_of=call["sent_at"],
                outcome="updated" if key in existing else "inserted",
            )
    return catalogue.values()


def session_lifecycle(tables):
    def get_duration(session):
        return (
            session["finished_at"]
            and (session["finished_at"] - session["started_at"]).total_seconds()
        )

    sessions = {
        row["session_id"]: dict(row, duration_s=get_duration(row))
        for row in tables["crawl_sessions"]
    }
    for call in deduplicate_log(tables["session_calls"]):
        session, source = sessions.get(call["session_id"]), call["source_name"]
        if (
            call["kind"] == "create"
            and not session
            and source is not None
            and len(source) <= 100
        ):
            sessions[call["session_id"]] = dict(
                call,
                status="running",
                started_at=call["sent_at"],
                finished_at=None,
                duration_s=None,
            )
        elif (
            call["kind"] == "complete"
            and session
            and call["status"] in (None, "running", "completed", "failed")
        ):
            session.update(
                finished_at=call["sent_at"], status=call["status"] or "completed"
            )
            if session["duration_s"] is None:
                session["duration_s"] = get_duration(session)
    return sessions.values()


def snapshot_column_drift(tables):
    for row in tables["product_api"]:
        document = parse_json(row["data"])
        derived = parse_amount(get_field(document, "price")), counter(
            get_field(document, "bought")
        )
        if derived != (row["price"], row["bought"]):
            yield dict(
                row, snapshot_id=row["id"], doc_price=derived[0], doc_bought=derived[1]
            )


_NATURAL_KEYS = {
    "home_api": lambda row: canonical_json_key(row["data"]),
    "product_api": lambda row: (row["product_id"], row["price"], row["bought"]),
    "review_api": lambda row: (row["product_id"], row["pages"]),
}


def _group_by_natural_key(table, rows):
    groups = defaultdict(list)
    for row in sort_by_time(rows):
        groups[_NATURAL_KEYS[table](row)].append(next(iter(row.values())))
    return list(groups.values())


def duplicate_home_documents(tables):
    groups = _group_by_natural_key("home_api", tables["home_api"])
    return [
        dict(first_home_id=ids[0], duplicate_count=len(ids), home_ids=ids)
        for ids in groups
        if ids[1:]
    ]


def surplus_copies(tables):
    return [
        dict(table_name=table, row_id=row_id, kept_id=ids[0], duplicate_count=len(ids))
        for table in _NATURAL_KEYS
        for ids in _group_by_natural_key(table, tables[table])
        for row_id in ids[1:]
    ]


def store_cleanup_job(tables):
    deleted_ids = {
        row_id
        for ids in _group_by_natural_key("product_api", tables["product_api"])
        for row_id in ids[1:]
    }
    for table in _NATURAL_KEYS:
        remaining = [
            row
            for row in tables[table]
            if row.get("product_snapshot_id") not in deleted_ids
        ]
        distinct_count = len(_group_by_natural_key(table, remaining))
        yield dict(
            table_name=table,
            deleted_count=len(remaining) - distinct_count,
            cascaded_count=len(tables[table]) - len(remaining),
            kept_count=distinct_count,
        )
