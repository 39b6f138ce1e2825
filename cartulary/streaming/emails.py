"""Email queue workers. They maintain outbox and tracking tables but do not send any email."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import first_matching_label, named, is_in
from cartulary.functions.messages import (
    AFFILIATION_EVENT,
    EMAIL_QUEUE,
    NAME_REQUEST_EVENT,
)
from cartulary.operators import notices
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.session import run_concurrently, materialize
from cartulary.sources.store import Append, Change, Store, Upsert
from cartulary.streaming.runner import (
    Feed,
    consume_deliveries,
    quarantine_deliveries,
    union_with_stored,
)

# Filing types whose submitters are notified.
NOTIFIED_FILING_TYPES = (
    "alteration",
    "annualReport",
    "changeOfAddress",
    "changeOfDirectors",
    "changeOfRegistration",
    "correction",
    "dissolution",
    "incorporationApplication",
    "registration",
)

# Recognized options for name request notices. Any other value is treated as a receipt.
NAME_REQUEST_OPTIONS = ("before-expiry", "expired", "renewal", "upgrade", "refund")

MAX_ERROR_LENGTH = 1000
NOTICE_KEY = ["filing_id", "notice_type", "stage"]


def track_emails(store: Store, feed: Feed = Feed()) -> DataFrame:
    """Track each notification's status: failed attempts are retried, and duplicates after a success are skipped.

    A late-arriving delivery may be the earliest success, so ``email_attempts`` retains every delivery and
    the status is recomputed for each key in a batch. Returns ``email_tracker``.
    """

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        keyed_df = deliveries_df.select(
            "received_at",
            "seq",
            *named(
                message_key=_message_dedup_key(),
                error=F.left("reply", F.lit(MAX_ERROR_LENGTH)),
            ),
        )
        keyed_df = keyed_df.dropna(subset="message_key")
        summary_df = _summarize_deliveries(
            union_with_stored(store, "email_attempts", keyed_df, ["message_key"])
        )
        attempts_change = Append(keyed_df, ranged_by="message_key")
        return {
            "email_attempts": attempts_change,
            "email_tracker": Upsert(summary_df, ["message_key"]),
        }

    consume_deliveries(store, feed, "email_tracker", ["email"], process_batch)
    return store.read("email_tracker")


def build_notices(
    store: Store,
    now: datetime | None = None,
    to_listed_contacts: bool = False,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain ``notification_outbox``: one notice per filing, type and stage, with its recipients.

    Consumes messages from ``feed`` and the store's own email queue. With ``to_listed_contacts``, notices
    for filings that specify no recipients fall back to the business's listed contact.
    """

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        filing_messages_df = extend(
            deliveries_df,
            filing_id="message.email.filingId",
            notice_type="message.email.type",
            stage="message.email.option",
        ).dropna(subset="filing_id")
        requests_df = (
            filing_messages_df.where(is_in("notice_type", NOTIFIED_FILING_TYPES))
            .where(
                "stage = 'PAID' OR (stage = 'COMPLETED' AND notice_type != 'annualReport')"
            )
            .groupBy(NOTICE_KEY)
            .agg(F.min("received_at").alias("first_received_at"))
        )
        filings_df = materialize(
            store.lookup("filings", filing_messages_df.selectExpr("filing_id AS id"))
        )
        notices_df = materialize(
            notices.with_filing_recipients(
                requests_df, filings_df, store.lookup, to_listed_contacts
            )
        )
        merged_df = (
            union_with_stored(store, "notification_outbox", notices_df, NOTICE_KEY)
            .groupBy(NOTICE_KEY)
            .agg(
                *named(
                    recipients="min_by(recipients, first_received_at)",
                    first_received_at="min(first_received_at)",
                )
            )
        )
        unmatched_df = filing_messages_df.join(
            filings_df, F.expr("filing_id = id"), "left_anti"
        )
        return {
            "notification_outbox": Upsert(merged_df, NOTICE_KEY),
            "notification_quarantine": quarantine_deliveries(
                deliveries_df, unmatched_df.where("verdict = 'ok'"), "'unknown_filing'"
            ),
        }

    consume_deliveries(
        store, feed, "notices", ["email"], process_batch, EMAIL_QUEUE, now
    )
    return store.read("notification_outbox")


def build_service_notices(
    store: Store, now: datetime | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain ``service_outbox``: reminders, business numbers, name requests, affiliations and partner information.

    Consumes messages from ``feed`` and the store's own email queue. Messages are deduplicated to their earliest
    delivery, even if it arrives late, and stored in ``service_requests``. A message that references an unknown
    business, filing or request produces no notice and goes to ``service_quarantine``.
    """
    recipient_resolvers = {
        ("reminder",): notices.reminder_recipients,
        ("business_number",): notices.founder_recipients,
        ("mras", "affiliation"): notices.applicant_recipients,
        ("name_request",): notices.name_request_recipients,
    }

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        keyed_df = deliveries_df.withColumn("message_key", _message_dedup_key())
        requests_df = union_with_stored(
            store,
            "service_requests",
            _extract_service_requests(keyed_df),
            ["message_key"],
        )
        requests_df = materialize(
            last_row_per_group(
                requests_df,
                ["message_key"],
                ["-unix_micros(first_received_at)", "-seq"],
            )
        )

        def resolve_recipients(kinds: tuple[str, ...]) -> DataFrame:
            return materialize(
                recipient_resolvers[kinds](
                    requests_df.where(is_in("kind", kinds)), store.lookup
                )
            )

        resolved_df = union(
            *run_concurrently(
                store.spark,
                *(partial(resolve_recipients, kinds) for kinds in recipient_resolvers),
            )
        )
        output_columns = (
            "message_key",
            "kind",
            "identifier",
            "detail",
            "recipients",
            "first_received_at",
        )
        unmatched_df = keyed_df.join(
            requests_df.select("message_key").join(
                resolved_df, "message_key", "left_anti"
            ),
            "message_key",
        )
        return {
            "service_requests": Upsert(requests_df, ["message_key"]),
            "service_outbox": Upsert(
                requests_df.join(resolved_df, "message_key").select(*output_columns),
                ["message_key"],
                requests_df,
            ),
            "service_quarantine": quarantine_deliveries(
                deliveries_df, unmatched_df, "'unknown_reference'"
            ),
        }

    consume_deliveries(
        store, feed, "service_notices", ["email"], process_batch, EMAIL_QUEUE, now
    )
    return store.read("service_outbox")


def _extract_service_requests(keyed_df: DataFrame) -> DataFrame:
    """Extract service notice requests from keyed deliveries, with their ``kind``, ``detail`` and referenced IDs."""
    kind_conditions = {
        "name_request": F.col("message.type") == NAME_REQUEST_EVENT,
        "affiliation": F.col("message.type") == AFFILIATION_EVENT,
        "business_number": "message.email.type = 'businessNumber'",
        "reminder": "message.email.type = 'annualReport' AND message.email.option = 'reminder'",
        "mras": "message.email.type = 'incorporationApplication' AND message.email.option = 'mras'",
    }
    option = F.col("message.data.request.option")
    purpose = F.when(is_in(option, NAME_REQUEST_OPTIONS), option).otherwise("receipt")
    detail = F.when(kind_conditions["name_request"], purpose).when(
        F.col("kind") == "reminder", F.col("message.email.arYear")
    )
    return (
        extend(keyed_df, kind=first_matching_label(kind_conditions))
        .dropna(subset=["message_key", "kind"])
        .select(
            "message_key",
            "kind",
            "seq",
            *named(
                first_received_at="received_at",
                detail=detail,
                business_id="message.email.businessId",
                filing_id="IF(kind = 'mras', message.email.filingId, message.data.filing.header.filingId)",
                named="IF(kind = 'name_request', message.identifier, message.email.identifier)",
            ),
        )
    )


def _message_dedup_key() -> Column:
    """Build the deduplication key for an email message. The key is null if any of its fields is missing."""

    def concat_fields(*fields: str) -> Column:
        return F.expr(" || '_' || ".join(f"message.{field}" for field in fields))

    message_type = F.col("message.type")
    return (
        F.when(message_type == NAME_REQUEST_EVENT, concat_fields("source", "id"))
        .when(
            message_type == AFFILIATION_EVENT,
            concat_fields("type", "data.filing.header.filingId"),
        )
        .when(message_type.isNotNull(), None)
        .when(
            F.expr("message.email.type = 'businessNumber'"),
            concat_fields("email.type", "email.identifier"),
        )
        .when(
            F.expr(
                "message.email.type = 'annualReport' AND message.email.option = 'reminder'"
            ),
            concat_fields(
                "email.type", "email.option", "email.arYear", "email.businessId"
            ),
        )
        .when(
            is_in("message.email.type", NOTIFIED_FILING_TYPES),
            concat_fields("email.type", "email.option", "email.filingId"),
        )
    )


def _summarize_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate deliveries by key. Those up to and including the first success are attempts; the rest are skipped."""
    first_success_df = (
        deliveries_df.where("error IS NULL")
        .groupBy("message_key")
        .agg(*named(success="min(struct(received_at, seq))"))
    )
    flagged_df = extend(
        deliveries_df.join(first_success_df, "message_key", "left"),
        is_attempt="success IS NULL OR struct(received_at, seq) <= success",
    )
    return flagged_df.groupBy("message_key").agg(
        *named(
            status="IF(count(success) > 0, 'COMPLETE', 'FAILED')",
            attempts="count_if(is_attempt)",
            skipped="count_if(NOT is_attempt)",
            last_error="max_by(error, struct(received_at, seq)) FILTER (WHERE is_attempt AND error IS NOT NULL)",
            completed_at="max(success.received_at)",
        )
    )
