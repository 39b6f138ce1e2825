"""Sync filings to and from the legacy system, and roll back events written by the registry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import ORDER_FILING_TYPES, CUTOVER_DATE
from cartulary.functions.columns import filled, lookup, named, is_in
from cartulary.functions.dates import to_local_time, timestamp_ntz_literal
from cartulary.functions.documents import CORRECTION_SCHEMA, legal_filings
from cartulary.functions.names import corporation_number
from cartulary.functions.strict_json import DATE, NON_EMPTY_STRING, MapSchema
from cartulary.operators.legacy import codes
from cartulary.operators.legacy.documents import (
    build_legacy_filing_documents,
    with_ledger_columns,
)
from cartulary.operators.legacy.records import get_filing_events
from cartulary.operators.primitives.frames import (
    filter_by_keys,
    extend,
    max_across_frames,
    align_to_schema,
    union,
)
from cartulary.operators.primitives.ordered import with_global_row_number
from cartulary.session import materialize
from cartulary.sources.registry import Registry

# Legal types for which filings can still be made in the legacy system.
INBOUND_CORP_TYPES = ("CP", "BC", "ULC", "CC")


def get_inbound_events(
    registry: Registry, watermark: int | None = None, links: DataFrame | None = None
) -> DataFrame:
    """Return legacy filing events after the watermark that are missing from the ledger.

    Each event's ``outcome`` is ``loaded``, ``failed`` or ``skipped``. An event with an unknown code fails,
    and the corporation's later events are skipped to preserve ordering.
    A filing references only its first event, so ``links`` lists the other events already in the ledger.
    """
    events = get_filing_events(registry.legacy_events).where(
        F.col("event_timestmp") > timestamp_ntz_literal(CUTOVER_DATE)
    )
    if watermark is not None:
        events = events.where(F.col("event_id") > watermark)
    businesses = (
        registry.businesses.groupBy(corporation_number("identifier").alias("corp_num"))
        .agg(F.min("id").alias("business_id"))
        .join(
            registry.legacy_corporations.where(
                is_in("corp_type_cd", INBOUND_CORP_TYPES)
            ),
            "corp_num",
            "left_semi",
        )
    )
    linked_event_ids = registry.filings.selectExpr(
        "legacy_event_id AS event_id"
    ).dropna()
    if links is not None:
        linked_event_ids = linked_event_ids.union(links.select("event_id"))
    pending = events.join(linked_event_ids, "event_id", "left_anti").join(
        businesses, "corp_num"
    )
    pending = materialize(
        extend(pending, filing_type=lookup(codes.FILING_TYPES, "filing_type_cd"))
    )
    return _with_fail_fast_outcome(
        pending, "corp_num", "event_id", "filing_type IS NULL", "loaded"
    )


def get_next_watermark(inbound_events: DataFrame) -> int | None:
    """Return the next run's watermark: one less than the first failed event ID, otherwise the highest event ID."""
    return inbound_events.selectExpr(
        "coalesce(min(event_id) FILTER (WHERE outcome = 'failed') - 1, max(event_id))"
    ).first()[0]


def build_inbound_filings(loaded_events: DataFrame, registry: Registry) -> DataFrame:
    """Build ledger rows for loaded events. Legacy filings require no payment, so their status is ``PAID``."""
    corporations = loaded_events.select("corp_num")
    filtered_registry = registry.replacing(
        legacy_events=filter_by_keys(registry.legacy_events, corporations),
        legacy_records=filter_by_keys(registry.legacy_records, corporations),
        legacy_details=filter_by_keys(registry.legacy_details, corporations),
    )
    new_filings = with_global_row_number(
        loaded_events,
        "id",
        ["event_id"],
        max_across_frames(registry.filings.select("id")),
    )
    # The legacy system can only correct an incorporation, which may itself be in the current batch.
    existing_filings = filter_by_keys(
        registry.filings,
        new_filings.where("filing_type = 'correction'").select("business_id"),
    )
    incorporations = union(
        *(
            df.select("id", "business_id", "filing_type")
            for df in (existing_filings, new_filings)
        )
    )
    incorporations = incorporations.where("filing_type = 'incorporationApplication'")
    new_filings = new_filings.join(
        incorporations.groupBy("business_id").agg(F.min("id").alias("corrected_id")),
        "business_id",
        "left",
    )
    documents = build_legacy_filing_documents(
        new_filings, filtered_registry, "corrected_id"
    ).select("event_id", "document")
    new_filings = new_filings.join(documents, "event_id")
    return align_to_schema(
        registry.filings, extend(with_ledger_columns(new_filings), status="'PAID'")
    )


def get_outbound_filings(registry: Registry) -> DataFrame:
    """Return the legal filings that are missing from the legacy system.

    Each row's ``outcome`` is ``sent`` (with a new ``event_id``), ``failed`` or ``skipped``. A filing with no
    legacy code fails, and the business's later filings are skipped. A correction is deferred until its
    original filing has been sent; corrections for cooperatives are never sent.
    """
    filings = registry.filings
    unlinked = filings.where(
        "status = 'COMPLETED' AND effective_date IS NOT NULL AND legacy_event_id IS NULL"
    )
    unsent = unlinked.where("NOT filing_type <=> 'epoch'")
    body_schema = {
        **dict.fromkeys(("annualReportDate", "annualGeneralMeetingDate"), DATE),
        **dict.fromkeys(
            ("orderDetails", "resolution", "dissolutionType"), NON_EMPTY_STRING
        ),
        "directors": [{}],
        "offices": MapSchema({}),
    }
    parsed_filings = legal_filings(
        unsent, body_schema, doc={"correction": CORRECTION_SCHEMA}
    ).selectExpr(
        "id AS filing_id",
        "legal_filing",
        "business_id",
        "filing_type",
        "filing_date",
        "effective_date",
        "body",
        "doc.correction IS NOT NULL AS has_correction",
        "coalesce(doc.correction.correctedFilingId, id) AS original_id",
    )
    originals = filings.selectExpr(
        "id AS original_id", "legacy_event_id AS original_event_id"
    ).dropna()
    businesses = registry.businesses.select(
        *named(
            business_id="id",
            legal_type="legal_type",
            corp_num=corporation_number("identifier"),
        )
    )
    eligible_filings = (
        parsed_filings.join(businesses, "business_id")
        .join(originals, "original_id", "left")
        .where(
            "NOT filing_type <=> 'correction' OR (original_event_id IS NOT NULL AND NOT legal_type <=> 'CP')"
        )
    )
    mapped_filings = extend(
        eligible_filings,
        code=lookup(codes.OUTBOUND_CODES, "concat(legal_filing, '/', legal_type)"),
        user_id=f"IF(legal_type = 'CP', '{codes.COOPERATIVE_USER}', '{codes.COMPANY_USER}')",
    )
    outcomes = materialize(
        _with_fail_fast_outcome(
            materialize(mapped_filings),
            "business_id",
            "struct(filing_date, filing_id)",
            "code IS NULL",
            "sent",
        )
    )
    max_event_id = max_across_frames(
        registry.legacy_events.select("event_id"), filings.select("legacy_event_id")
    )
    order_by = ["filing_date", "filing_id", "length(legal_filing)", "legal_filing"]
    return union(
        with_global_row_number(
            outcomes.where("outcome = 'sent'"), "event_id", order_by, max_event_id
        ),
        outcomes.where("outcome != 'sent'"),
    )


def build_outbound_events(
    sent_filings: DataFrame, legacy_events: DataFrame
) -> DataFrame:
    """Build a legacy event for each sent legal filing, with timestamps converted to local time."""
    new_events = extend(
        sent_filings,
        event_type_cd="'FILE'",
        event_timestmp=to_local_time("filing_date"),
        filing_type_cd="code",
        effective_dt=to_local_time("effective_date"),
        period_end_dt="body.annualReportDate",
        agm_date="body.annualGeneralMeetingDate",
        notation=format_ledger_text(),
    )
    return align_to_schema(legacy_events, new_events)


def format_ledger_text() -> Column:
    """Return the legacy ledger text for a sent legal filing, or null if it has none."""
    office_label = r"initcap(regexp_replace(key, r'(?<=.)(?=\p{Lu})', ' '))"
    sentence = f"'Change to the ' || {office_label} || '.'"
    address_change_text = f"array_join(transform(sort_array(map_keys(body.offices)), key -> {sentence}), ' ')"
    agm_text = "coalesce(string(body.annualGeneralMeetingDate), 'NO AGM HELD IN ' || year(body.annualReportDate))"
    text_by_filing_type = {
        "annualReport": f"'ANNUAL REPORT - ' || {agm_text}",
        "changeOfDirectors": "IF(array_size(body.directors) > 0, 'Director change.', NULL)",
        "changeOfAddress": address_change_text,
        "transition": address_change_text,
        "dissolution": "IF(body.dissolutionType = 'voluntary', 'Change to the Custodial Office.', NULL)",
        "specialResolution": "body.resolution",
        **dict.fromkeys(ORDER_FILING_TYPES, "body.orderDetails"),
    }
    when_clauses = " ".join(
        f"WHEN '{legal_filing}' THEN {text}"
        for legal_filing, text in text_by_filing_type.items()
    )
    return F.when(
        ~F.col("has_correction"), filled(f"CASE legal_filing {when_clauses} END")
    )


def get_registry_written_events(
    legacy_events: DataFrame,
    start: date,
    end: date,
    corp_nums: Sequence[str] = (),
    filing_codes: Sequence[str] = (),
) -> DataFrame:
    """Return filing events written by the registry from midnight on ``start`` to midnight on ``end``, inclusive.

    Optionally filter by corporation number and filing code.
    """
    events = get_filing_events(legacy_events).where(
        is_in("user_id", (codes.COOPERATIVE_USER, codes.COMPANY_USER))
        & F.col("event_timestmp").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
    if corp_nums:
        events = events.where(is_in("corp_num", corp_nums))
    return (
        events.where(is_in("filing_type_cd", filing_codes)) if filing_codes else events
    )


class Rollback:
    """Roll back events from the legacy tables. Rolling back an incorporation deletes the entire corporation."""

    def __init__(self, registry: Registry, rollback_events: DataFrame):
        rollback_events = materialize(
            rollback_events.select("event_id", "corp_num", "filing_type_cd")
        )
        self._affected = (
            rollback_events.dropna(subset="corp_num")
            .groupBy("corp_num")
            .agg(
                F.bool_or(is_in("filing_type_cd", codes.INCORPORATION_CODES)).alias(
                    "dropped"
                ),
                F.bool_or(is_in("filing_type_cd", codes.ANNUAL_REPORT_CODES)).alias(
                    "lost_report"
                ),
            )
        )
        self._registry = registry
        events = registry.legacy_events.join(
            rollback_events.selectExpr("event_id", "true AS undone"), "event_id", "left"
        )
        self._events = extend(
            events.join(self._affected, "corp_num", "left"),
            deleted="(undone OR dropped) IS TRUE",
        )
        self._records = self._marked(
            registry.legacy_records, "record_id", rollback_events
        )
        self._details = self._marked(
            registry.legacy_details, "detail_id", rollback_events
        )

    def _marked(
        self, df: DataFrame, id_col: str, rollback_events: DataFrame
    ) -> DataFrame:
        """Add ``deleted`` and ``reopened`` flags to each record or detail."""
        # Open rows have a null end_event_id, so join the flag back on the row ID to avoid skew from null keys.
        reopened = df.join(
            rollback_events.selectExpr("event_id AS end_event_id"), "end_event_id"
        )
        flagged = (
            df.join(
                rollback_events.selectExpr(
                    "event_id AS start_event_id", "true AS undone"
                ),
                "start_event_id",
                "left",
            )
            .join(reopened.selectExpr(id_col, "true AS reopened"), id_col, "left")
            .join(self._affected, "corp_num", "left")
        )
        return extend(flagged, deleted="(undone OR dropped) IS TRUE")

    def summary(self) -> DataFrame:
        """Return each affected corporation's deleted and reopened counts, and latest remaining report and AGM dates."""
        is_remaining_report = is_in(
            "filing_type_cd", codes.ANNUAL_REPORT_CODES
        ) & ~F.col("deleted")
        event_stats = (
            self._events.where("dropped IS NOT NULL")
            .groupBy("corp_num", "dropped", "lost_report")
            .agg(
                F.count_if("deleted").alias("events_deleted"),
                F.max(F.when(is_remaining_report, F.col("period_end_dt"))).alias(
                    "last_ar_date"
                ),
                F.max(F.when(is_remaining_report, F.col("agm_date"))).alias(
                    "last_meeting"
                ),
            )
        )
        record_stats = (
            self._records.where("dropped IS NOT NULL")
            .groupBy("corp_num")
            .agg(
                *named(
                    records_deleted="count_if(deleted)",
                    records_reopened="count_if(reopened AND NOT deleted)",
                )
            )
        )
        return event_stats.join(record_stats, "corp_num", "left").fillna(
            0, ["records_deleted", "records_reopened"]
        )

    def tables(self, summary: DataFrame) -> dict[str, DataFrame]:
        """Return the legacy tables after the rollback, keyed by table name."""
        corporations = self._registry.legacy_corporations.join(
            summary, "corp_num", "left"
        ).where("dropped IS NOT TRUE")
        updated_tables = {
            "legacy_corporations": extend(
                corporations,
                last_agm_date="IF(lost_report, last_meeting, last_agm_date)",
            ),
            "legacy_events": self._events.where("NOT deleted"),
        }
        for name, df in (
            ("legacy_records", self._records),
            ("legacy_details", self._details),
        ):
            updated_tables[name] = extend(
                df.where("NOT deleted"), end_event_id="IF(reopened, NULL, end_event_id)"
            )
        return {
            name: df.select(*self._registry.table(name).columns)
            for name, df in updated_tables.items()
        }


def _with_fail_fast_outcome(
    df: DataFrame,
    group_col: str,
    sort_key: str,
    failure_condition: str,
    success_label: str,
) -> DataFrame:
    """Add ``outcome``: in each group, the first failure is ``failed``, earlier rows succeed and later rows are ``skipped``."""
    first_failures = (
        df.where(failure_condition)
        .groupBy(group_col)
        .agg(F.expr(f"min({sort_key})").alias("_stop"))
    )
    outcome = f"CASE WHEN {sort_key} = _stop THEN 'failed' WHEN {sort_key} > _stop THEN 'skipped' ELSE '{success_label}' END"
    return extend(df.join(first_failures, group_col, "left"), outcome=outcome).drop(
        "_stop"
    )
