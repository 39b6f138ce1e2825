"""Jobs that migrate data from the legacy system and synchronise with it."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.jobs.applying import bulk_load_businesses
from cartulary.jobs.counters import last_ids
from cartulary.operators.legacy import migration, sync, write_back
from cartulary.operators.legacy.documents import with_ledger_columns
from cartulary.operators.primitives.frames import (
    extend,
    max_across_frames,
    align_to_schema,
    get_updated_rows,
)
from cartulary.operators.primitives.ordered import with_global_row_number
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry
from cartulary.sources.store import (
    Append,
    Change,
    ProgressMarker,
    Replace,
    Store,
    Upsert,
)

INBOUND_WATERMARK = "last_legacy_event"


def audit_firms(store: Store, start: date, end: date) -> DataFrame:
    """Write unmigrated firms' data quality issues to ``audit_findings``, and each firm's status to ``audit_status``."""
    firms = migration.get_unprocessed_firms(
        store.read("legacy_corporations"), start, end
    )
    findings = materialize(
        migration.find_data_quality_issues(firms, store.read("legacy_records"))
    )
    statuses = firms.join(
        findings.groupBy("corp_num").count(), "corp_num", "left"
    ).selectExpr("corp_num", "IF(count IS NULL, 'COMPLETED', 'FAILED') AS status")
    store.commit(
        {
            "audit_findings": Replace(findings),
            "audit_status": Upsert(statuses, ["corp_num"]),
        }
    )
    return findings


def write_migration_documents(store: Store) -> DataFrame:
    """Write the registration document of each firm awaiting migration to ``migration_documents`` as JSON Lines."""
    documents = materialize(
        migration.migration_documents(migration.extract_firms(store.registry()))
    )
    store.commit(
        {
            "migration_documents": Replace(
                documents.selectExpr("document AS value"), "text"
            )
        }
    )
    return documents


def migrate_firms(store: Store, now: datetime) -> DataFrame:
    """Load valid legacy firms under their existing identifiers, and write the rest to ``migration_quarantine``.

    Each corporation's outcome is saved as its ``processed_status``, so the next run retries only
    failures. A firm whose identifier is already in the registry is not loaded again.
    """
    registry = store.registry()
    firms, last, last_filing_id = run_concurrently(
        store.spark,
        lambda: materialize(
            migration.extract_firms(registry).drop("parties", "office")
        ),
        lambda: last_ids(store),
        lambda: max_across_frames(registry.filings.select("id")),
    )
    outcomes = migration.get_migration_outcomes(firms)
    existing_identifiers = registry.businesses.selectExpr(
        "identifier AS corp_num"
    ).distinct()
    firms_to_load = firms.where("reason IS NULL").join(
        existing_identifiers, "corp_num", "left_anti"
    )
    new_businesses = extend(
        with_ledger_columns(
            with_global_row_number(firms_to_load, "number", ["event_id"])
        ),
        business_id=f"number + {last.business}",
        filing_id=f"number + {last_filing_id}",
        identifier="corp_num",
        legal_type="corp_type_cd",
        state="'ACTIVE'",
        founding_date="timestamp(start_date)",
    )
    new_businesses = materialize(new_businesses)
    registrations = align_to_schema(
        registry.filings,
        extend(new_businesses, id="filing_id", filing_type="'registration'"),
    )
    status_updates = outcomes.selectExpr("corp_num", "status AS processed_status")
    updated_corporations = get_updated_rows(
        registry.legacy_corporations, status_updates, "corp_num"
    )
    store.commit(
        {
            **bulk_load_businesses(store, new_businesses, registrations, last, now),
            "legacy_corporations": Upsert(updated_corporations, ["corp_num"]),
            "migration_quarantine": Replace(
                firms.where("reason IS NOT NULL").select(
                    "corp_num", "reason", "document"
                )
            ),
        }
    )
    return outcomes


def pull_legacy_filings(store: Store) -> DataFrame:
    """Append filings made in the legacy system to the ledger, and advance the watermark in the same commit.

    Failed and skipped events go to ``inbound_rejects``. The watermark does not pass them, so they are retried.
    """
    registry = store.registry()
    links = store.read("legacy_links") if store.has("legacy_links") else None
    events = materialize(
        sync.get_inbound_events(registry, store.mark(INBOUND_WATERMARK), links)
    )
    watermark = sync.get_next_watermark(events)
    outcomes = events.select(
        "event_id", "corp_num", "business_id", "filing_type", "outcome"
    )
    changes = {
        "filings": Append(
            sync.build_inbound_filings(events.where("outcome = 'loaded'"), registry)
        ),
        "inbound_rejects": Replace(outcomes.where("outcome != 'loaded'")),
    }
    store.commit(
        changes
        if watermark is None
        else {**changes, INBOUND_WATERMARK: ProgressMarker(watermark)}
    )
    return outcomes.withColumn("new_mark", F.lit(watermark).cast("bigint"))


def push_filings(store: Store) -> DataFrame:
    """Record completed filings as legacy events and link them. Those that cannot be sent go to ``outbound_rejects``."""
    registry = store.registry()
    outbound = materialize(sync.get_outbound_filings(registry))
    store.commit(_build_event_changes(registry, outbound))
    return outbound.select(
        "filing_id",
        "legal_filing",
        "business_id",
        "corp_num",
        "code",
        "user_id",
        "outcome",
        "event_id",
    )


def get_legacy_ledger_texts(store: Store) -> DataFrame:
    """Return the legacy ledger notations of pushed filings."""
    notations = store.read("legacy_links").join(
        store.read("legacy_events").dropna(subset="notation"), "event_id"
    )
    output_columns = (
        "filing_id",
        "legal_filing",
        "corp_num",
        "user_id",
        "notation",
        "effective_dt AS noted_at",
    )
    return notations.dropna(subset="legal_filing").selectExpr(*output_columns)


def push_filings_with_records(store: Store, today: date) -> DataFrame:
    """Like ``push_filings``, but also close and open the legacy records and details that the filings change.

    ``correction_review`` lists what each correction changes. A correction that affects an already closed record
    is not applied, and those items go to ``manual_corrections``. Returns a log of what was written.
    """
    registry = store.registry()
    outbound = materialize(sync.get_outbound_filings(registry))
    sent = outbound.where("outcome = 'sent'")
    write_back_result = write_back.compute_write_back(sent, registry, today)
    review = write_back_result.review.select(
        "filing_id", "subject.*", "ended", "outcome"
    )
    manual_corrections = write_back_result.review.where("ended").select(
        "filing_id", "event_id", "corp_num", "subject.*"
    )
    store.commit(
        {
            **_build_event_changes(registry, outbound),
            "legacy_records": Upsert(write_back_result.records, ["record_id"]),
            "legacy_details": Upsert(write_back_result.details, ["detail_id"]),
            "legacy_corporations": Upsert(write_back_result.corporations, ["corp_num"]),
            "correction_review": Append(review),
            "manual_corrections": Append(manual_corrections),
        }
    )
    return write_back.build_write_back_log(sent, write_back_result)


def roll_back_events(
    store: Store,
    start: date,
    end: date,
    corporations: Sequence[str] = (),
    codes: Sequence[str] = (),
) -> DataFrame:
    """Roll back registry-written legacy events between two dates (at midnight), as a new legacy table snapshot."""
    registry = store.registry()
    rollback = sync.Rollback(
        registry,
        sync.get_registry_written_events(
            registry.legacy_events, start, end, corporations, codes
        ),
    )
    summary = materialize(rollback.summary())
    store.commit(
        {name: Replace(rows) for name, rows in rollback.tables(summary).items()}
    )
    return summary.select(
        "corp_num",
        "dropped",
        "events_deleted",
        "records_deleted",
        "records_reopened",
        "last_ar_date",
    )


def _build_event_changes(registry: Registry, outbound: DataFrame) -> dict[str, Change]:
    sent = outbound.where("outcome = 'sent'")
    first_events = sent.groupBy(F.col("filing_id").alias("id")).agg(
        *named(legacy_event_id="min(event_id)")
    )
    return {
        "legacy_events": Append(
            sync.build_outbound_events(sent, registry.legacy_events)
        ),
        "legacy_links": Append(sent.select("filing_id", "event_id", "legal_filing")),
        "filings": Upsert(get_updated_rows(registry.filings, first_events)),
        "outbound_rejects": Replace(
            outbound.where("outcome != 'sent'").select(
                "filing_id", "legal_filing", "code", "outcome"
            )
        ),
    }
