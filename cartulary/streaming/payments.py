"""Payment queue workers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import first_matching_label, named
from cartulary.functions.messages import (
    EMAIL_QUEUE,
    SUBJECT_COLUMNS,
    build_email_messages,
)
from cartulary.jobs.intake import build_release_changes
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.session import materialize
from cartulary.sources.store import Append, Change, Store, Upsert
from cartulary.streaming.runner import (
    Feed,
    consume_deliveries,
    quarantine_deliveries,
    union_with_stored,
)

# An announcement matches a payment if received from one second before it (for clock skew) to one hour after.
HANDOVER_WINDOW_SQL = (
    "BETWEEN paid_at - INTERVAL 1 SECOND AND paid_at + INTERVAL 1 HOUR"
)


def match_payments(deliveries_df: DataFrame, store: Store) -> DataFrame:
    """Join each decoded payment delivery to the lowest-ID filing with its ``payment_id`` and add an ``outcome``.

    A filing already in ``paid_filings`` is treated as PAID, even if the filer has since advanced its status.
    """
    decoded_df = deliveries_df.where("subject = 'payment' AND verdict = 'ok'")
    payments_df = extend(decoded_df, **SUBJECT_COLUMNS["payment"]).drop("message")
    candidates_df = store.lookup("filings", payments_df.select("payment_id"))
    filings_df = last_row_per_group(candidates_df, ["payment_id"], ["-id"]).selectExpr(
        "payment_id", "id AS filing_id", "filing_type", "status", "effective_date"
    )
    if store.folders("paid_filings"):
        filings_df = materialize(filings_df)
        paid_df = store.lookup("paid_filings", filings_df.select("filing_id")).select(
            "filing_id", "paid_at"
        )
        filings_df = extend(
            filings_df.join(paid_df, "filing_id", "left"),
            status="IF(paid_at IS NULL, status, 'PAID')",
        )
    outcome_conditions = {
        "unmatched": "filing_id IS NULL",
        "already_completed": "status = 'COMPLETED'",
        "failed": "status_code = 'TRANSACTION_FAILED'",
        "released": "status_code = 'COMPLETED' AND (effective_date IS NULL OR effective_date <= received_at)",
        "deferred": "status_code = 'COMPLETED'",
    }
    joined_df = payments_df.join(filings_df, "payment_id", "left")
    return joined_df.withColumn(
        "outcome", first_matching_label(outcome_conditions, "unknown_status")
    )


def process_payments(
    store: Store, feed: Feed = Feed(), *, then: Callable[[], None] = lambda: None
) -> DataFrame:
    """Mark filings as paid, notify their submitters, and release those that are already effective.

    ``paid_filings`` keeps this idempotent: duplicate payment messages notify and release only once.
    Returns ``payment_outcomes``, with one row per delivery.
    """

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        payments_df = materialize(match_payments(deliveries_df, store))
        paid_df = materialize(_merge_paid_filings(store, payments_df))
        filings_df = store.lookup("filings", paid_df.selectExpr("filing_id AS id"))
        updated_df = filings_df.join(
            paid_df.selectExpr("filing_id AS id", "paid_at", "is_first"), "id"
        )
        updated_df = extend(
            updated_df,
            status="IF(is_first, 'PAID', status)",
            payment_completion_date="paid_at",
        )
        outcomes_df = payments_df.select(
            "seq", "received_at", "payment_id", "filing_id", "outcome"
        )
        released_df = (
            payments_df.where("outcome = 'released'")
            .groupBy("filing_id")
            .agg(*named(released_at="min(received_at)"))
        )
        return {
            **build_release_changes(store, released_df),
            "payment_outcomes": Append(outcomes_df, ranged_by="seq"),
            "paid_filings": Upsert(paid_df.drop("is_first"), ["filing_id"]),
            "filings": Upsert(updated_df.select(*filings_df.columns)),
            EMAIL_QUEUE: Append(
                build_email_messages(paid_df.where("is_first"), "PAID"), "text"
            ),
            "payment_quarantine": quarantine_deliveries(
                deliveries_df,
                payments_df.where("outcome IN ('unmatched', 'unknown_status')"),
            ),
        }

    consume_deliveries(store, feed, "payments", ["payment"], process_batch, then=then)
    return store.read("payment_outcomes")


def watch_handovers(store: Store, feed: Feed = Feed()) -> DataFrame:
    """Check that each paid filing is announced to the filer within an hour. Returns ``handovers``.

    Opens an alert in ``handover_alerts`` for any filing that is neither announced nor waiting for its
    effective date. A late-arriving message can close the alert.
    """

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        paid_df = match_payments(deliveries_df, store).where(
            "status_code = 'COMPLETED' AND filing_id IS NOT NULL"
        )
        announcements_df = extend(
            deliveries_df.where("subject = 'filer' AND verdict = 'ok'"),
            **SUBJECT_COLUMNS["filer"],
        )
        events_df = materialize(
            union(paid_df, announcements_df).select(
                "filing_id", "subject", "received_at", "effective_date"
            )
        )
        handovers_df = materialize(
            _match_handovers(
                union_with_stored(store, "handover_sightings", events_df, ["filing_id"])
            )
        )
        alerts_df = handovers_df.selectExpr(
            "filing_id", "paid_at", "outcome = 'stuck' AS is_open"
        )
        never_opened_df = store.unseen(
            "handover_alerts", alerts_df.where("NOT is_open"), ["filing_id"]
        )
        return {
            "handover_sightings": Append(events_df, ranged_by="filing_id"),
            "handovers": Upsert(handovers_df, ["filing_id"]),
            "handover_alerts": Upsert(
                alerts_df.join(never_opened_df, "filing_id", "left_anti"), ["filing_id"]
            ),
        }

    consume_deliveries(store, feed, "handovers", ["payment", "filer"], process_batch)
    return store.read("handovers")


def _merge_paid_filings(store: Store, payments_df: DataFrame) -> DataFrame:
    """Merge the filings paid in this batch with their stored rows. ``is_first`` flags a filing's first payment."""
    accepted_df = payments_df.where("outcome IN ('released', 'deferred')").selectExpr(
        "filing_id",
        "filing_type",
        "effective_date",
        "received_at AS paid_at",
        "outcome = 'released' AS released",
    )
    return (
        union_with_stored(
            store, "paid_filings", extend(accepted_df, is_new="true"), ["filing_id"]
        )
        .groupBy("filing_id", "filing_type", "effective_date")
        .agg(
            *named(
                paid_at="min(paid_at)",
                released="bool_or(released)",
                is_first="bool_and(is_new IS TRUE)",
            )
        )
    )


def _match_handovers(events_df: DataFrame) -> DataFrame:
    """Return each paid filing's first payment, first announcement within the handover window, and outcome."""
    payments_df = (
        events_df.where("subject = 'payment'")
        .groupBy("filing_id")
        .agg(*named(paid_at="min(received_at)", effective_date="max(effective_date)"))
    )
    announcements_df = events_df.where("subject = 'filer'").select(
        "filing_id", "received_at"
    )
    outcome = first_matching_label(
        {
            "handed_over": "announced_at IS NOT NULL",
            "deferred": "effective_date > paid_at",
        },
        "stuck",
    )
    return (
        payments_df.join(announcements_df, "filing_id", "left")
        .groupBy("filing_id", "paid_at", "effective_date")
        .agg(
            F.expr(
                f"min(received_at) FILTER (WHERE received_at {HANDOVER_WINDOW_SQL})"
            ).alias("announced_at")
        )
        .select("filing_id", "paid_at", "announced_at", outcome.alias("outcome"))
    )
