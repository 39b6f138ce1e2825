"""Worker that completes a firm's tax registration by fetching its business number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import first_matching_label, named
from cartulary.functions.names import corporation_number
from cartulary.operators.primitives.frames import (
    extend,
    last_row_per_group,
    union,
    upsert,
)
from cartulary.session import materialize
from cartulary.sources.registry import Registry
from cartulary.sources.store import Change, Store, Upsert
from cartulary.streaming import tax
from cartulary.streaming.runner import Feed, consume_deliveries

GET_NUMBER_REQUEST_TYPE = "GET_BN"


def read_legacy_accounts(registry: Registry) -> DataFrame:
    """Read the legacy system's complete tax accounts as business_id, business_no, program_id and reference_no."""
    businesses = registry.businesses.select(
        *named(business_id="id", corp_num=corporation_number("identifier"))
    )
    account_columns = (
        "bn_9 AS business_no",
        "business_program_id AS program_id",
        "program_account_ref_no AS reference_no",
    )
    accounts = businesses.join(registry.legacy_corporations, "corp_num").selectExpr(
        "business_id", *account_columns
    )
    return accounts.where(
        "business_no != '' AND program_id != '' AND reference_no IS NOT NULL"
    )


def fetch_tax_numbers(
    store: Store, feed: Feed = Feed(), *, accounts: DataFrame | None = None
) -> DataFrame:
    """Create and track tax requests, and assign a tax number to each firm whose registration is acknowledged.

    Starting with the acknowledgement, each delivery counts as one of up to ten attempts to look up the firm in
    ``accounts`` (default: the legacy accounts). A fetched number is stored and releases the firm's pending
    requests; it is reverted if a late delivery invalidates it. Returns one row per acknowledged firm.
    """

    def handle_batch(deliveries: DataFrame) -> dict[str, Change]:
        attempts = tax.get_earliest_attempts(store, deliveries)
        registrations = attempts.where("request_type = 'INFORM_CRA'")
        firms = materialize(
            store.lookup("businesses", registrations.selectExpr("business_id AS id"))
        )
        fetch_results = _resolve_tax_number_fetches(
            registrations,
            read_legacy_accounts(store.registry()) if accounts is None else accounts,
        )
        tax_numbers = materialize(
            _get_original_tax_ids(store, firms).join(
                fetch_results, "business_id", "left"
            )
        )
        resolved_tax_ids = tax_numbers.selectExpr(
            "business_id AS id", "coalesce(fetched, first_tax_id) AS decided"
        )
        updated_firms = firms.join(resolved_tax_ids, "id").where(
            "NOT decided <=> tax_id"
        )
        updated_firms = materialize(
            extend(updated_firms, tax_id="decided").select(*firms.columns)
        )
        fetch_statuses = tax_numbers.dropna(subset="status").drop(
            "first_tax_id", "fetched"
        )
        tracker_rows = union(
            tax.summarize_attempts(attempts),
            extend(fetch_statuses, request_type=F.lit(GET_NUMBER_REQUEST_TYPE)),
        )
        return {
            **tax.build_request_changes(store, deliveries, updated_firms),
            "tax_attempts": Upsert(attempts, ["business_id"]),
            "tax_tracker": Upsert(tracker_rows, ["business_id"]),
            "tax_numbers": Upsert(tax_numbers, ["business_id"]),
            "businesses": Upsert(updated_firms),
        }

    consume_deliveries(store, feed, "tax_numbers", ["event"], handle_batch)
    change_counts = (
        tax.read_all_requests(store)
        .where("request_type != 'INFORM_CRA'")
        .groupBy("business_id")
        .count()
    )
    current_tax_ids = store.read("businesses").selectExpr("id AS business_id", "tax_id")
    tax_numbers = (
        store.read("tax_numbers")
        .dropna(subset="status")
        .join(current_tax_ids, "business_id")
    )
    return tax_numbers.join(change_counts, "business_id", "left").selectExpr(
        "business_id",
        "filing_id",
        "hub_transaction",
        "status",
        "retry_number",
        "last_attempt_at",
        "tax_id",
        "IF(length(tax_id) = 15 AND NOT length(first_tax_id) <=> 15, coalesce(count, 0), 0) AS released",
    )


def _get_original_tax_ids(store: Store, firms: DataFrame) -> DataFrame:
    """Return each firm's current tax number, or its previous one if this worker has overwritten it."""
    current_tax_ids = firms.selectExpr("id AS business_id", "tax_id AS first_tax_id")
    if not store.has("tax_numbers"):
        return current_tax_ids
    assigned_numbers = store.lookup(
        "tax_numbers", current_tax_ids.select("business_id")
    ).dropna(subset="fetched")
    return upsert(
        current_tax_ids,
        assigned_numbers.select(*current_tax_ids.columns),
        ["business_id"],
    )


def _resolve_tax_number_fetches(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the fetch status and ``fetched`` tax number for each firm with an acknowledged registration."""
    acknowledged = last_row_per_group(
        tax.summarize_attempts(attempts).where("status = 'acknowledged'"),
        ["business_id"],
        ["-filing_id"],
    )
    padded_reference = (
        "lpad(string(reference_no), greatest(length(string(reference_no)), 4), '0')"
    )
    matched_accounts = accounts.join(acknowledged, "business_id", "left_semi").groupBy(
        "business_id"
    )
    matched_accounts = matched_accounts.agg(
        *named(fetched=f"min(business_no || program_id || {padded_reference})")
    )
    joined_attempts = attempts.join(acknowledged, ["business_id", "filing_id"]).join(
        matched_accounts, "business_id", "left"
    )
    fetch_attempts = joined_attempts.where(
        f"attempt - retry_number BETWEEN 1 AND IF(fetched IS NULL, {tax.MAX_ATTEMPTS}, 1)"
    )
    status_conditions = {
        "fetched": "fetched IS NOT NULL",
        "exhausted": f"count(*) = {tax.MAX_ATTEMPTS}",
    }
    return fetch_attempts.groupBy(
        "business_id", "filing_id", "hub_transaction", "fetched"
    ).agg(
        *named(
            status=first_matching_label(status_conditions, "retrying"),
            retry_number="int(count(*) - 1)",
            last_attempt_at="max(received_at)",
        )
    )
