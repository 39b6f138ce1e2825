"""One-off backfills of stored rows. Each one is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import make_struct
from cartulary.functions.messages import (
    BUSINESS_EVENT_PREFIX,
    EMAIL_QUEUE,
    EVENT_QUEUE,
    encode,
)
from cartulary.operators import backfills
from cartulary.operators.primitives.frames import get_updated_rows
from cartulary.session import materialize
from cartulary.sources.store import Append, Replace, Store, Upsert


def backfill_tax_ids(store: Store) -> DataFrame:
    """Fill missing tax ids from the legacy system, and enqueue an email and an event for each."""
    tax_ids = materialize(backfills.find_missing_tax_ids(store.registry()))
    emails = encode(
        tax_ids,
        email=make_struct(
            identifier="identifier", type="'businessNumber'", option="'bn'"
        ),
    )
    events = encode(
        tax_ids,
        type=F.lit(f"{BUSINESS_EVENT_PREFIX}bn"),
        source="'/business/' || identifier",
        id="'tax-id-' || business_id",
        identifier="identifier",
    )
    store.commit(
        {
            "businesses": _build_upsert(
                store, "businesses", tax_ids.selectExpr("business_id AS id", "tax_id")
            ),
            EMAIL_QUEUE: Append(emails, "text"),
            EVENT_QUEUE: Append(events, "text"),
        }
    )
    return tax_ids


def backfill_states(store: Store) -> DataFrame:
    """Fill missing business states, and write the unresolved businesses to ``stateless_businesses``."""
    states = materialize(backfills.find_missing_states(store.registry()))
    resolved = states.where("new_state IS NOT NULL").selectExpr(
        "business_id AS id", "new_state AS state"
    )
    unresolved = states.where("new_state IS NULL").drop("new_state")
    store.commit(
        {
            "businesses": _build_upsert(store, "businesses", resolved),
            "stateless_businesses": Replace(unresolved),
        }
    )
    return states


def backfill_report_years(store: Store) -> DataFrame:
    """Add the report year to annual report metadata. ``yearless_reports`` counts unresolved reports by source."""
    reports = materialize(backfills.find_missing_report_years(store.registry()))
    resolved = reports.where("report_year IS NOT NULL")
    store.commit(
        {
            "filings": _build_upsert(
                store, "filings", resolved.selectExpr("filing_id AS id", "meta_data")
            ),
            "yearless_reports": Replace(
                reports.where("report_year IS NULL").groupBy("source").count()
            ),
        }
    )
    return resolved


def backfill_alteration_metadata(store: Store) -> DataFrame:
    """Rebuild the from and to values in the metadata of completed alterations, preserving its other keys."""
    stale = materialize(backfills.find_stale_alteration_metadata(store.read("filings")))
    store.commit(
        {
            "filings": _build_upsert(
                store, "filings", stale.selectExpr("filing_id AS id", "meta_data")
            )
        }
    )
    return stale.drop("meta_data")


def backfill_provenance(store: Store) -> DataFrame:
    """Fill missing filing sources, and record every filing's legacy events in ``legacy_links``."""
    provenance = materialize(
        backfills.get_filing_provenance(store.read("filings")).where(
            "source IS NULL OR size(event_ids) > 0"
        )
    )
    links = provenance.selectExpr("filing_id", "explode(event_ids) AS event_id")
    source_updates = provenance.where("source IS NULL").selectExpr(
        "filing_id AS id", "new_source AS source"
    )
    store.commit(
        {
            "legacy_links": Append(store.unseen("legacy_links", links, links.columns)),
            "filings": _build_upsert(store, "filings", source_updates),
        }
    )
    return backfills.get_missing_source_report(provenance, store.read("legacy_events"))


def backfill_users(store: Store) -> DataFrame:
    """Fill the names and email of users that have no name from other rows with the same username."""
    users = materialize(backfills.backfill_user_names(store.read("registry_users")))
    updates = users.where("filled").selectExpr(
        "user_id AS id", "firstname", "lastname", "email"
    )
    store.commit({"registry_users": _build_upsert(store, "registry_users", updates)})
    return users


def _build_upsert(store: Store, table: str, updates: DataFrame) -> Upsert:
    return Upsert(get_updated_rows(store.read(table), updates))
