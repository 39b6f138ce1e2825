"""Workers that report proprietorship and partnership changes to the tax service."""

from collections.abc import Iterable
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import DELETE, FIRM_TYPES, INSERT, OWNER_ROLES
from cartulary.functions.columns import first_matching_label, lookup, named, is_in
from cartulary.functions.documents import with_metadata
from cartulary.functions.messages import (
    BUSINESS_EVENT_PREFIX,
    EVENT_QUEUE,
    SUBJECT_COLUMNS,
)
from cartulary.functions.names import role_name_key
from cartulary.functions.strict_json import NON_EMPTY_STRING
from cartulary.operators.history import SNAPSHOT_KEY
from cartulary.operators.primitives.frames import extend, union, upsert
from cartulary.operators.primitives.ordered import previous_non_null, scan
from cartulary.session import materialize
from cartulary.sources.store import Append, Change, Store, Upsert
from cartulary.streaming.runner import Feed, consume_deliveries, union_with_stored

# Filing types that map to exactly one request. A change of registration can produce several.
REQUEST_TYPE_BY_FILING_TYPE = {
    "registration": "INFORM_CRA",
    "dissolution": "CHANGE_STATUS",
}
REQUEST_TYPE_BY_ADDRESS_TYPE = {
    "delivery": "CHANGE_DELIVERY_ADDRESS",
    "mailing": "CHANGE_MAILING_ADDRESS",
}

ACKNOWLEDGEMENT_TAG = "SBNAcknowledgement"
MAX_ATTEMPTS = 10
REQUEST_KEY = ["filing_id", "request_type"]


def request_tax_changes(store: Store, feed: Feed = Feed()) -> DataFrame:
    """Convert firm events into ``tax_requests`` and return them together with the ``waiting_tax_requests``.

    Events are read from the feed and from the store's event queue. Reporting a change requires a full
    15-character tax number. Once the firm has one, its pending requests are released on the firm's next
    event or the worker's next start.
    """
    if store.folders("waiting_tax_requests"):

        def release_pending_requests() -> dict[str, Change]:
            firms = store.lookup(
                "businesses",
                store.read("waiting_tax_requests").selectExpr("business_id AS id"),
            )
            return _route_requests_by_readiness(
                store,
                store.read("waiting_tax_requests").select(*REQUEST_KEY, "business_id"),
                firms,
            )

        store.transact(release_pending_requests)
    consume_deliveries(
        store,
        feed,
        "tax_changes",
        ["event"],
        lambda deliveries: build_request_changes(store, deliveries),
        EVENT_QUEUE,
    )
    return read_all_requests(store)


def track_tax_requests(store: Store, feed: Feed = Feed()) -> DataFrame:
    """Track each request's attempts until it is acknowledged or its retries are exhausted. Return ``tax_tracker``."""

    def handle_batch(deliveries: DataFrame) -> dict[str, Change]:
        attempts = get_earliest_attempts(store, deliveries)
        tracker_upsert = Upsert(
            summarize_attempts(attempts), ["business_id", *REQUEST_KEY]
        )
        return {
            "tax_attempts": Upsert(attempts, ["business_id"]),
            "tax_tracker": tracker_upsert,
        }

    consume_deliveries(store, feed, "tax_retries", ["event"], handle_batch)
    return store.read("tax_tracker")


def read_all_requests(store: Store) -> DataFrame:
    """Return the union of ready and pending requests."""
    return union(store.read("tax_requests"), store.read("waiting_tax_requests"))


def build_request_changes(
    store: Store, deliveries: DataFrame, updated_firms: DataFrame | None = None
) -> dict[str, Change]:
    """Build the changes that add new requests and release pending ones for the deliveries' firms and ``updated_firms``."""
    filings = _get_firm_filings(
        store,
        _events(deliveries, (*REQUEST_TYPE_BY_FILING_TYPE, "changeOfRegistration")),
    )
    requests = store.unseen(
        "tax_requests", materialize(_derive_tax_requests(store, filings)), REQUEST_KEY
    )
    firms = store.lookup("businesses", filings.selectExpr("business_id AS id"))
    firms = firms if updated_firms is None else upsert(firms, updated_firms, ["id"])
    if store.has("waiting_tax_requests"):
        pending_requests = store.lookup(
            "waiting_tax_requests", firms.selectExpr("id AS business_id")
        )
        requests = union(
            requests, pending_requests.select(*requests.columns)
        ).distinct()
    return _route_requests_by_readiness(store, requests, firms)


def get_earliest_attempts(store: Store, deliveries: DataFrame) -> DataFrame:
    """Return the numbered attempts for all requests of the firms that the deliveries reference.

    A request and its follow-up request each get at most ten attempts, so later deliveries are dropped.
    """
    events = _events(deliveries, REQUEST_TYPE_BY_FILING_TYPE)
    events = events.join(
        _get_firm_filings(store, events).select("filing_id", "business_id"), "filing_id"
    )
    request_types = {
        BUSINESS_EVENT_PREFIX + filing_type: request
        for filing_type, request in REQUEST_TYPE_BY_FILING_TYPE.items()
    }
    events = extend(events, request_type=lookup(request_types, "event_type"))
    columns = *REQUEST_KEY, "business_id", "received_at", "seq"
    contains_ack_tag = f"contains(reply, '{ACKNOWLEDGEMENT_TAG}')"
    attempts = union(
        events.where(contains_ack_tag).select(
            *columns, _parse_ack_transaction_id("reply").alias("receipt")
        ),
        events.where(f"{contains_ack_tag} IS NOT TRUE").select(*columns),
    )
    merged = (
        union_with_stored(store, "tax_attempts", attempts, ["business_id"])
        .drop("attempt")
        .distinct()
    )
    attempt_number = "row_number() OVER (PARTITION BY filing_id, request_type ORDER BY received_at, seq)"
    return materialize(
        extend(merged, attempt=attempt_number).where(f"attempt < {2 * MAX_ATTEMPTS}")
    )


def _route_requests_by_readiness(
    store: Store, requests: DataFrame, firms: DataFrame
) -> dict[str, Change]:
    """Route each request to the ready or the waiting table, based on its type and its firm's tax number."""
    requests = materialize(_with_tax_account(requests, firms))
    return {
        "tax_requests": Append(requests.where("ready"), ranged_by="filing_id"),
        "waiting_tax_requests": Upsert(
            requests.where("NOT ready"), ["business_id"], requests
        ),
    }


def _derive_tax_requests(store: Store, filings: DataFrame) -> DataFrame:
    """Derive the tax requests required by each firm filing."""
    filings = with_metadata(
        filings, {"changeOfRegistration": {"toLegalName": NON_EMPTY_STRING}}
    )
    name_change_rule = {
        "CHANGE_NAME": "filing_type = 'changeOfRegistration' AND meta.changeOfRegistration.toLegalName IS NOT NULL"
    }
    direct_request_type = F.coalesce(
        lookup(REQUEST_TYPE_BY_FILING_TYPE, "filing_type"),
        first_matching_label(name_change_rule),
    )
    filings = materialize(
        filings.select(
            "filing_id",
            "filing_type",
            *SNAPSHOT_KEY,
            direct_request_type.alias("request_type"),
        )
    )

    change_filings = filings.where("filing_type = 'changeOfRegistration'").drop(
        "request_type"
    )
    superseded_addresses = store.lookup(
        "addresses_version",
        change_filings.selectExpr(
            "business_id", "transaction_id AS end_transaction_id"
        ),
    )
    address_changes = superseded_addresses.where(
        f"office_type = 'businessOffice' AND operation_type != {DELETE}"
    ).select(
        "business_id",
        *named(
            transaction_id="end_transaction_id",
            request_type=lookup(REQUEST_TYPE_BY_ADDRESS_TYPE, "address_type"),
        ),
    )
    history_requests = change_filings.join(
        union(
            address_changes, _get_owner_change_transactions(store, change_filings)
        ).distinct(),
        SNAPSHOT_KEY,
    )
    return (
        union(filings, history_requests)
        .dropna(subset="request_type")
        .select(*REQUEST_KEY, "business_id")
    )


def _with_tax_account(requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add a ``ready`` flag and the three components of the firm's tax number to each request."""
    accounts = businesses.where("length(tax_id) = 15").selectExpr(
        "id AS business_id", "tax_id"
    )
    return requests.join(accounts, "business_id", "left").selectExpr(
        *requests.columns,
        "request_type = 'INFORM_CRA' OR tax_id IS NOT NULL AS ready",
        "substr(tax_id, 1, 9) AS business_no",
        "substr(tax_id, 10, 2) AS program_id",
        "substr(tax_id, 12, 4) AS reference_no",
    )


def _events(deliveries: DataFrame, filing_types: Iterable[str]) -> DataFrame:
    events = extend(deliveries.where("verdict = 'ok'"), **SUBJECT_COLUMNS["event"])
    return events.where(
        is_in(
            "event_type",
            (BUSINESS_EVENT_PREFIX + filing_type for filing_type in filing_types),
        )
    )


def _get_firm_filings(store: Store, events: DataFrame) -> DataFrame:
    """Look up the filings referenced by the events, keeping only those that belong to stored firms."""
    filings = store.lookup("filings", events.selectExpr("filing_id AS id"))
    filings = materialize(
        filings.selectExpr("id AS filing_id", *SNAPSHOT_KEY, "filing_type", "meta_data")
    )
    firms = store.lookup("businesses", filings.selectExpr("business_id AS id")).where(
        is_in("legal_type", FIRM_TYPES)
    )
    return materialize(
        filings.join(firms.selectExpr("id AS business_id"), "business_id")
    )


def _get_owner_change_transactions(
    store: Store, change_filings: DataFrame
) -> DataFrame:
    """Return the transactions in which a proprietor or partner of the filings' firms was added, ceased or renamed."""
    affected_role_ids = materialize(
        store.lookup(
            "party_roles_version", change_filings.select(*SNAPSHOT_KEY)
        ).select("id")
    )
    roles = materialize(
        store.lookup("party_roles_version", affected_role_ids).withColumn(
            "name", role_name_key()
        )
    )
    role_history = scan(
        roles, ["id"], ["transaction_id"], name_before=previous_non_null("name")
    )
    return (
        role_history.where(
            is_in("role", OWNER_ROLES) & F.expr(f"operation_type != {DELETE}")
        )
        .where(
            f"operation_type = {INSERT} OR cessation_date IS NOT NULL OR NOT name <=> name_before"
        )
        .selectExpr(*SNAPSHOT_KEY, "'CHANGE_PARTY' AS request_type")
    )


def _parse_ack_transaction_id(reply_column: str) -> Column:
    """Extract the transaction id from an acknowledgement: empty if it is missing, null for any other reply.

    Uses a UDF because Spark's built-in XPath functions fail the job on malformed XML, which is expected here.
    """

    def parse_reply(text: str) -> str | None:
        try:
            root = ElementTree.fromstring(text)
        except (ElementTree.ParseError, ValueError):
            return None
        return (
            root.findtext("header/transactionID", "")
            if root.tag == ACKNOWLEDGEMENT_TAG
            else None
        )

    @F.pandas_udf("string")
    def parse_replies(replies: pd.Series) -> pd.Series:
        return replies.map(parse_reply)

    return parse_replies(reply_column)


def summarize_attempts(attempts: DataFrame) -> DataFrame:
    """Summarize each request by its first acknowledged attempt, falling back to its latest attempt."""
    attempt_struct = "struct(attempt, received_at, receipt)"
    final_attempts = (
        attempts.where(f"attempt <= {MAX_ATTEMPTS}")
        .groupBy(*REQUEST_KEY, "business_id")
        .agg(
            *named(
                last=f"coalesce(min({attempt_struct}) FILTER (WHERE receipt IS NOT NULL), max({attempt_struct}))"
            )
        )
    )
    status_conditions = {
        "acknowledged": "last.receipt IS NOT NULL",
        "exhausted": f"last.attempt = {MAX_ATTEMPTS}",
    }
    return final_attempts.select(
        *REQUEST_KEY,
        "business_id",
        *named(
            status=first_matching_label(status_conditions, "retrying"),
            retry_number="last.attempt - 1",
            last_attempt_at="last.received_at",
            hub_transaction="nullif(last.receipt, '')",
            next_request="IF(last.receipt IS NOT NULL AND request_type = 'INFORM_CRA', 'GET_BN', NULL)",
        ),
    )
