"""Jobs that move submissions to the filer queue. No other job applies or releases the filings they quarantine."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import first_matching_label, holds, is_in
from cartulary.functions.messages import FILER_QUEUE, build_filer_messages
from cartulary.jobs import counters
from cartulary.jobs.applying import apply_batch
from cartulary.jobs.backlog import exclude_quarantined, finish_open_batch
from cartulary.operators.ledger import is_due, get_unapplied_filings
from cartulary.operators.primitives.frames import filter_by_keys, extend, union, upsert
from cartulary.operators.submissions import REJECTION_REASONS, route_submissions
from cartulary.operators.validation.verdicts import validate_filings
from cartulary.session import materialize
from cartulary.sources.extracts import read_extract
from cartulary.sources.store import Append, Change, Replace, Store, Upsert

RELEASE_INTERVAL = timedelta(hours=1)
QUARANTINED_OUTCOMES = ("rejected", "invalid", "unlinked")


def take_in_filings(store: Store, arrivals: str | None = None) -> DataFrame:
    """Route new submissions to ``intake_ledger``, or to ``intake_quarantine`` if they are rejected.

    ``arrivals`` is a directory whose ``filings`` are first appended to the ledger. A legacy filing that predates
    its business's migration is completed under the migration marker's transaction. Submissions already in
    ``intake_ledger`` are skipped, and rejected ones are re-evaluated on every run.
    """
    if arrivals:
        new_filings = store.unseen(
            "filings", read_extract(store.spark, arrivals, "filings"), ["id"]
        )
        store.commit({"filings": Append(new_filings), **counters.reset_id_watermarks()})
    registry = store.registry()
    new_submissions = store.unseen(
        "intake_ledger", get_unapplied_filings(registry.filings), ["id"]
    )
    routed = materialize(route_submissions(new_submissions, registry))
    is_rejected = is_in("outcome", REJECTION_REASONS)
    quarantined = routed.where(is_rejected).select(
        "id", "business_id", "submitted_type", "outcome", "filing_json"
    )
    store.commit(
        {
            "intake_ledger": Append(routed.where(~is_rejected), ranged_by="id"),
            "intake_quarantine": Replace(quarantined),
            "filings": Upsert(
                _complete_migrated_filings(routed).select(*registry.filings.columns)
            ),
        }
    )
    return routed.selectExpr(
        "id AS filing_id",
        "business_id",
        "submitted_type",
        "outcome",
        "marker_transaction_id",
    )


def validate_submissions(store: Store, now: datetime) -> DataFrame:
    """Split submissions into ``accepted_filings`` and ``invalid_filings``, which also stores their documents.

    Submissions that intake has exempted from validation are skipped.
    """
    registry = store.registry()
    submissions = get_unapplied_filings(registry.filings)
    if store.has("intake_ledger"):
        exempt = store.read("intake_ledger").where(
            "outcome IN ('pre_epoch', 'historical')"
        )
        submissions = filter_by_keys(submissions, exempt.select("id"), "left_anti")
    validation_results = materialize(validate_filings(submissions, registry, now))
    quarantined = validation_results.where("outcome = 'quarantined'")
    documents = filter_by_keys(
        submissions, quarantined.selectExpr("filing_id AS id")
    ).selectExpr("id AS filing_id", "filing_json")
    invalid = quarantined.join(documents, "filing_id")
    store.commit(
        {
            "accepted_filings": Replace(
                validation_results.where("outcome = 'accepted'")
            ),
            "invalid_filings": Replace(invalid),
        }
    )
    return validation_results


def settle_submissions(store: Store, now: datetime) -> DataFrame:
    """Process every submission end to end in one commit: route it, validate it, and apply it if it is due.

    All checks run against the pre-commit state of the tables. Rejected and invalid filings, and legacy filings
    that reference no legacy event, go to ``settlement_quarantine`` permanently. Returns each submission's
    ``outcome`` with the updated state of its business.
    """
    finish_open_batch(store, now)
    registry = store.registry()
    classified = materialize(_classify_submissions(store, now))
    ledger_columns = registry.filings.columns
    batch = classified.where("outcome = 'due'").select(*ledger_columns)
    batch_result = apply_batch(store, batch, now, keep_legacy_identifiers=True)
    updated_filings = materialize(batch_result.changes["filings"].rows)
    # A correction in the batch may have added a link and comment to a pre-migration filing completed here.
    pre_epoch = classified.where("outcome = 'pre_epoch'")
    migrated = upsert(pre_epoch.select(*ledger_columns), updated_filings, ["id"])
    migrated = _complete_migrated_filings(
        migrated.join(
            pre_epoch.select("id", "marker_transaction_id", "is_unlinked"), "id"
        )
    )
    quarantined = classified.where(
        is_in("outcome", QUARANTINED_OUTCOMES)
    ).withColumnRenamed("id", "filing_id")
    store.commit(
        {
            **batch_result.changes,
            "filings": Upsert(
                upsert(
                    updated_filings, migrated.select(*updated_filings.columns), ["id"]
                )
            ),
            "settlement_quarantine": Upsert(
                quarantined.select(
                    "filing_id", "business_id", "outcome", "reason", "filing_json"
                ),
                ["filing_id"],
            ),
        }
    )

    committed = store.lookup("filings", classified.select("id"))
    committed = committed.selectExpr(
        "id", "business_id", "transaction_id IS NOT NULL AS has_transaction"
    )
    businesses = store.read("businesses").selectExpr(
        "id AS business_id", "legal_name", "state", "last_ar_year"
    )
    return (
        classified.drop("business_id")
        .join(committed, "id")
        .join(businesses, "business_id", "left")
        .selectExpr(
            "id AS filing_id",
            "IF(outcome = 'due', IF(has_transaction, 'applied', 'set_aside'), outcome) AS outcome",
            "reason",
            "IF(outcome = 'pre_epoch', marker_transaction_id, NULL) AS marker_transaction_id",
            "has_transaction",
            *businesses.columns[1:],
        )
    )


def release_due_filings(
    store: Store, now: datetime, first_run: datetime | None = None
) -> DataFrame:
    """Publish each paid filing to the filer queue exactly once, when it becomes effective.

    With ``first_run``, a single pass catches up on all hourly runs from then until ``now``: each filing gets
    the timestamp of the run that would have released it. Returns all paid filings, released or not.
    """
    start = F.lit(first_run or now)
    interval_micros = RELEASE_INTERVAL // timedelta(microseconds=1)
    delay_micros = F.unix_micros(F.greatest("effective_date", start)) - F.unix_micros(
        start
    )
    release_time = F.timestamp_micros(
        F.unix_micros(start) + delay_micros + F.pmod(-delay_micros, interval_micros)
    )

    paid = (
        store.read("filings")
        .where("status = 'PAID'")
        .select("id", "business_id", "effective_date")
    )
    effective = exclude_quarantined(
        store, paid.where(F.col("effective_date") <= F.lit(now))
    )
    releases = effective.select(
        F.col("id").alias("filing_id"), release_time.alias("released_at")
    )
    store.commit(
        build_release_changes(store, releases.where(F.col("released_at") <= F.lit(now)))
    )
    return paid.withColumnRenamed("id", "filing_id").join(
        store.read("released_filings"), "filing_id", "left"
    )


def build_release_changes(store: Store, releases: DataFrame) -> dict[str, Change]:
    """Build the changes that enqueue each ``filing_id`` for the filer at ``released_at``, unless already released."""
    new_releases = materialize(
        store.unseen(
            "released_filings",
            releases.select("filing_id", "released_at"),
            ["filing_id"],
        )
    )
    queue_append = Append(build_filer_messages(new_releases), "text")
    return {
        "released_filings": Append(new_releases, ranged_by="filing_id"),
        FILER_QUEUE: queue_append,
    }


def _complete_migrated_filings(routed: DataFrame) -> DataFrame:
    """Complete legacy filings whose effects the migration already includes, under the migration's transaction."""
    migrated = routed.where("marker_transaction_id IS NOT NULL AND NOT is_unlinked")
    return extend(
        migrated, status="'COMPLETED'", transaction_id="marker_transaction_id"
    )


def _classify_submissions(store: Store, now: datetime) -> DataFrame:
    """Return the submissions with an ``outcome`` and ``reason``. Those ready to apply have the outcome ``due``."""
    registry = store.registry()
    submissions = get_unapplied_filings(registry.filings)
    previously_quarantined = []
    if store.has("settlement_quarantine"):
        quarantined = store.read("settlement_quarantine").selectExpr(
            "filing_id AS id", "outcome", "reason"
        )
        submissions, previously_quarantined = submissions.join(
            quarantined, "id", "left_anti"
        ), [submissions.join(quarantined, "id")]
    routed = materialize(route_submissions(submissions.hint("rebalance"), registry))
    validation_results = validate_filings(
        routed.where("outcome = 'to_validate'"), registry, now
    )
    outcome_conditions = {
        "rejected": is_in("outcome", REJECTION_REASONS),
        "draft": "outcome = 'draft'",
        "invalid": "failed_part IS NOT NULL",
        "unlinked": "is_unlinked",
        "pre_epoch": "marker_transaction_id IS NOT NULL",
        "waiting": ~holds(is_due(now)),
    }
    classified = extend(
        routed.join(
            validation_results.selectExpr("filing_id AS id", "failed_part"),
            "id",
            "left",
        ),
        outcome=first_matching_label(outcome_conditions, "due"),
        reason=F.when(outcome_conditions["rejected"], F.col("outcome")).otherwise(
            F.col("failed_part")
        ),
    )
    return union(classified, *previously_quarantined)
