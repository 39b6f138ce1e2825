"""Workers that apply announced filings and publish the resulting events and email messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FOUNDING_FILING_TYPES
from cartulary.functions.columns import first_matching_label, holds, named, is_in
from cartulary.functions.documents import ordered_legal_filing_keys, with_bodies
from cartulary.functions.messages import (
    EMAIL_QUEUE,
    EVENT_QUEUE,
    FILER_QUEUE,
    SUBJECT_COLUMNS,
    build_event_messages,
    build_email_messages,
    with_event_columns,
)
from cartulary.functions.strict_json import NON_EMPTY_STRING
from cartulary.jobs.applying import apply_batch
from cartulary.jobs.backlog import exclude_quarantined, finish_open_batch
from cartulary.operators.ledger import due
from cartulary.operators.primitives.frames import extend
from cartulary.session import materialize
from cartulary.sources.store import Append, Change, Store, Upsert
from cartulary.streaming.runner import (
    Feed,
    consume_deliveries,
    quarantine_deliveries,
    union_with_stored,
)

_EVENT_COLUMNS = (
    "id",
    "business_id",
    "filing_type",
    "effective_date",
    "temp_reg",
    "legal_filings",
)


def apply_announced_filings(
    store: Store, now: datetime | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Apply each announced filing exactly once, with all its effects, and publish an event and an email for it.

    Consumes announcements from ``feed`` and the store's own filer queue. If ``now`` is omitted, the completion
    time is the batch's processing time. Returns ``announced_filings``, joined with the last annual report year
    and state of each updated or created business.
    """

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        batch_time = now or datetime.now(UTC)
        finish_open_batch(store, batch_time)
        announcements_df = extend(
            deliveries_df.where("verdict = 'ok'"), **SUBJECT_COLUMNS["filer"]
        )
        filings_df = materialize(
            store.lookup("filings", announcements_df.selectExpr("filing_id AS id"))
        )
        classified_df = materialize(_classify_filings(store, filings_df))
        batch_df = filings_df.join(
            classified_df.where("outcome = 'applied'").selectExpr("filing_id AS id"),
            "id",
        )
        batch_result = apply_batch(store, batch_df, batch_time)

        result_exprs = (
            "id AS filing_id",
            "transaction_id",
            "IF(founds, business_id, NULL) AS created_business_id",
        )
        counts_df = announcements_df.groupBy("filing_id").agg(
            *named(deliveries="count(*)")
        )
        outcomes_df = counts_df.join(classified_df, "filing_id", "left").fillna(
            "unknown", "outcome"
        )
        outcomes_df = materialize(
            outcomes_df.join(
                batch_result.filings.selectExpr(*result_exprs), "filing_id", "left"
            )
        )
        summary_df = _summarize_filing_outcomes(
            union_with_stored(store, "announced_filings", outcomes_df, ["filing_id"])
        )
        rejected_df = announcements_df.join(
            outcomes_df.where("outcome NOT IN ('applied', 'already_applied')"),
            "filing_id",
        )
        return {
            **batch_result.changes,
            **_build_outgoing_messages(store, batch_result.filings),
            "announced_filings": Upsert(summary_df, ["filing_id"]),
            "filer_quarantine": quarantine_deliveries(deliveries_df, rejected_df),
        }

    consume_deliveries(store, feed, "filer", ["filer"], process_batch, FILER_QUEUE, now)
    businesses_df = store.read("businesses").select("id", "last_ar_year", "state")
    join_condition = F.expr(
        "outcome = 'applied' AND coalesce(created_business_id, business_id) = id"
    )
    output_columns = "filing_id deliveries outcome business_id last_ar_year state transaction_id created_business_id"
    return (
        store.read("announced_filings")
        .join(businesses_df, join_condition, "left")
        .select(*output_columns.split())
    )


def publish_business_events(
    store: Store, now: datetime, feed: Feed = Feed()
) -> DataFrame:
    """Stream the ledger and publish one event and one email per due filing. Returns ``business_events``.

    Picks up filings from ``feed`` and from job writes to the store. Skips any that the filer has already published.
    """
    processed_folders = set()

    def select_due_filings(filings_df: DataFrame) -> DataFrame:
        due_df = with_bodies(due(filings_df, now), {}).withColumn(
            "legal_filings", ordered_legal_filing_keys()
        )
        return (
            due_df.where("size(legal_filings) > 0")
            .select(*_EVENT_COLUMNS)
            .dropDuplicates(["id"])
        )

    def build_changes(filings_df: DataFrame) -> dict[str, Change]:
        businesses_df = store.lookup(
            "businesses", filings_df.selectExpr("business_id AS id")
        )
        identifiers_df = businesses_df.selectExpr("id AS business_id", "identifier")
        changes = _build_outgoing_messages(
            store,
            exclude_quarantined(store, filings_df).join(identifiers_df, "business_id"),
        )
        return (
            {}
            if store.has("business_events")
            and changes["business_events"].rows.isEmpty()
            else changes
        )

    def publish_batch(filings_df: DataFrame) -> None:
        store.transact(lambda: build_changes(filings_df))

    def process_new_folders() -> None:
        store.refresh()
        new_folders = (
            set(store.folders("filings")) - processed_folders
            if "filings" in store.written_tables()
            else set()
        )
        if new_folders or not store.has("business_events"):
            reader = store.spark.read.schema(store.read("filings").schema).option(
                "recursiveFileLookup", True
            )
            publish_batch(materialize(select_due_filings(reader.parquet(*new_folders))))
            processed_folders.update(new_folders)

    feed.run(
        store,
        "filings",
        "business_events",
        select_due_filings,
        publish_batch,
        process_new_folders,
    )
    return store.read("business_events")


def _classify_filings(store: Store, filings_df: DataFrame) -> DataFrame:
    """Return the stored ``business_id`` and the ``outcome`` of each announced filing."""
    businesses_df = store.lookup(
        "businesses", filings_df.selectExpr("business_id AS id")
    )
    parse_input_df = extend(
        filings_df, filing_json="IF(transaction_id IS NULL, filing_json, NULL)"
    )
    enriched_df = (
        with_bodies(parse_input_df, {"nameRequest": {"legalType": NON_EMPTY_STRING}})
        .join(
            businesses_df.selectExpr("id AS business_id", "true AS has_business"),
            "business_id",
            "left",
        )
        .join(
            exclude_quarantined(
                store, filings_df.selectExpr("id", "true AS is_admitted")
            ),
            "id",
            "left",
        )
    )
    is_new_with_legal_type = F.expr(
        "business_id IS NULL AND bodies[filing_type].nameRequest.legalType IS NOT NULL"
    )
    outcome_conditions = {
        "already_applied": "transaction_id IS NOT NULL",
        "empty": F.size(ordered_legal_filing_keys()) == 0,
        "no_business": ~holds(
            F.col("has_business")
            | (is_in("filing_type", FOUNDING_FILING_TYPES) & is_new_with_legal_type)
        ),
        "quarantined": "is_admitted IS NULL",
    }
    return enriched_df.select(
        "business_id",
        *named(
            filing_id="id", outcome=first_matching_label(outcome_conditions, "applied")
        ),
    )


def _summarize_filing_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate to one row per filing. Redeliveries do not change the outcome of a filing this worker applied."""
    value_columns = "outcome", "business_id", "created_business_id"
    latest_expr = f"max(struct(transaction_id, outcome != 'unknown', outcome = 'already_applied', {', '.join(value_columns)}))"
    merged_df = outcomes_df.groupBy("filing_id").agg(
        *named(deliveries="sum(deliveries)", latest=latest_expr)
    )
    return merged_df.select(
        "filing_id",
        "deliveries",
        "latest.transaction_id",
        *(f"latest.{name}" for name in value_columns),
    )


def _build_outgoing_messages(store: Store, filings_df: DataFrame) -> dict[str, Change]:
    """Build an event and an email for each unpublished filing. The input must include the business ``identifier``."""
    new_events_df = materialize(
        store.unseen("business_events", _events(filings_df), ["filing_id"])
    )
    return {
        "business_events": Append(
            new_events_df.drop("filing_type"), ranged_by="filing_id"
        ),
        EVENT_QUEUE: Append(build_event_messages(new_events_df), "text"),
        EMAIL_QUEUE: Append(build_email_messages(new_events_df, "COMPLETED"), "text"),
    }


def _events(filings_df: DataFrame) -> DataFrame:
    return with_event_columns(
        filings_df.withColumnsRenamed(
            {"id": "filing_id", "temp_reg": "temp_identifier"}
        )
    ).select(
        "filing_id",
        "filing_type",
        "event_id",
        "event_type",
        "event_source",
        "identifier",
        "effective_date",
        "temp_identifier",
        "legal_filings",
    )
