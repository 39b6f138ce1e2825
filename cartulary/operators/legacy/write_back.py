"""Write sent filings back to the legacy tables, where each event closes old records and opens new ones.

Records are grouped by corporation and *slot*, such as the name, one of the offices or the board.
Most filings replace every record in a slot. A director change closes only the records of the names
it lists, and a correction only those of its subjects. Details, such as share series, are handled
the same way as records.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import NUMBERED_NAME_SUFFIX
from cartulary.functions.columns import ColumnOrName, lookup, named, make_struct
from cartulary.functions.dates import to_local_time
from cartulary.functions.documents import (
    ADDRESSES_SCHEMA,
    DIRECTOR_SCHEMA,
    NAME_REQUEST_SCHEMA,
    OFFICES_SCHEMA,
    PARTY_SCHEMA,
    SHARE_CLASS_SCHEMA,
    TRANSLATIONS_SCHEMA,
    with_bodies,
)
from cartulary.functions.names import (
    country_code,
    legacy_name_key,
    officer_middle_name,
    officer_name_key,
    previous_name_key,
    trim_and_upper,
)
from cartulary.functions.strict_json import DATE, NON_EMPTY_STRING, BOOLEAN
from cartulary.operators.legacy.codes import ALL_OFFICE_TYPES, PARTY_ROLES
from cartulary.operators.legacy.corrections import (
    find_corrected_subjects,
    record_subject,
    with_review_outcome,
    subject,
)
from cartulary.operators.legacy.records import get_current_state_and_names
from cartulary.operators.primitives.frames import (
    filter_by_keys,
    extend,
    max_across_frames,
    align_to_schema,
    union,
)
from cartulary.operators.primitives.ordered import (
    SlicedWindow,
    next_non_null,
    with_global_row_number,
    previous_non_null,
    scan,
)
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry

# An alteration freezes the company in the legacy system, so that it can only be changed in the registry.
FROZEN_TYPE_CODE = "C"

_EVENT_COLUMNS = ["corp_num", "event_id", "corrects"]
_DETAIL_FILTER = "kind IN ('share_series', 'resolution', 'restriction') OR (kind = 'office' AND type_cd <=> 'DS')"
_BODY_SCHEMA = {
    "nameRequest": NAME_REQUEST_SCHEMA,
    "legalName": NON_EMPTY_STRING,
    "business": {"legalType": NON_EMPTY_STRING},
    "annualReportDate": DATE,
    "annualGeneralMeetingDate": DATE,
    "dissolutionType": NON_EMPTY_STRING,
    "hasProvisions": BOOLEAN,
    "offices": OFFICES_SCHEMA,
    "custodialOffice": ADDRESSES_SCHEMA,
    "parties": [PARTY_SCHEMA],
    "directors": [DIRECTOR_SCHEMA],
    "shareStructure": {"shareClasses": [SHARE_CLASS_SCHEMA], "resolutionDates": [DATE]},
    "nameTranslations": TRANSLATIONS_SCHEMA,
}


class WriteBackResult(NamedTuple):
    """The legacy rows inserted or updated by sent filings, and the review outcomes of any corrections."""

    records: DataFrame
    details: DataFrame
    corporations: DataFrame
    review: DataFrame


def compute_write_back(
    sent_filings: DataFrame, registry: Registry, today: date
) -> WriteBackResult:
    """Replay sent legal filings against the legacy tables. Corrections that need manual review are not applied."""
    sent_filings = extend(
        sent_filings.drop("body"), corrects="filing_type <=> 'correction'"
    )
    needs_comparison = "corrects AND legal_filing = 'incorporationApplication'"
    document_refs = extend(
        sent_filings,
        is_original=f"explode(array_distinct(array(false, {needs_comparison})))",
    )
    document_refs = extend(document_refs, id="IF(is_original, original_id, filing_id)")
    documents = materialize(
        document_refs.join(
            filter_by_keys(
                registry.filings.select("id", "filing_json"), document_refs.select("id")
            ),
            "id",
        )
    )
    details = registry.legacy_details.withColumnRenamed("detail_id", "record_id")
    legacy_rows = union(
        extend(registry.legacy_records, is_detail="false"),
        extend(details, is_detail="true"),
    )
    filing_columns = (
        "legal_filing",
        "filing_type",
        "legal_type",
        "effective_date",
        "bodies[legal_filing] AS body",
    )
    existing_records, bodies, subjects = run_concurrently(
        registry.spark,
        lambda: materialize(
            _with_slot_and_subject(
                filter_by_keys(legacy_rows, sent_filings.select("corp_num"))
            )
        ),
        lambda: materialize(
            with_bodies(documents.where("NOT is_original"), _BODY_SCHEMA).selectExpr(
                *_EVENT_COLUMNS, *filing_columns
            )
        ),
        lambda: materialize(find_corrected_subjects(documents.where(needs_comparison))),
    )

    builders = (
        _build_name_records,
        _build_translation_records,
        _build_office_records,
        _build_share_class_records,
        _build_share_series_records,
        _build_resolution_records,
        _build_restriction_records,
        _build_party_records,
    )
    incoming_records = materialize(
        _with_slot_and_subject(
            union(
                *(builder(bodies) for builder in builders),
                _states(bodies, existing_records, today),
            )
        )
    )
    appointments, departures = _build_director_changes(bodies.where("NOT corrects"))
    # Custodians, liquidators and resolutions are appended to their slot. Everything else replaces its slot.
    replacements = incoming_records.where(
        "NOT corrects AND slot NOT IN ('party/RCC', 'party/LIQ', 'resolution')"
    )
    closing_events = materialize(
        union(
            replacements.select("corp_num", "event_id", "slot").distinct(), departures
        )
    )
    new_records = extend(
        union(
            incoming_records.where("position IS NOT NULL"),
            _with_slot_and_subject(appointments),
        ),
        start_event_id="event_id",
    )
    records = materialize(
        _close_records(
            union(existing_records.where("end_event_id IS NULL"), new_records),
            closing_events,
        )
    )

    already_closed = extend(
        existing_records.where("end_event_id IS NOT NULL"), closed_at="0L"
    )
    review = with_review_outcome(
        subjects, union(already_closed, extend(records, closed_at="end_event_id"))
    )
    records = _apply_corrections(records, review.where("outcome = 'written'"))
    changed_records = materialize(
        records.where("record_id IS NULL OR end_event_id IS NOT NULL")
    )
    return WriteBackResult(
        *_assign_ids(changed_records, registry),
        _get_changed_corporations(bodies, registry.legacy_corporations),
        review,
    )


def _get_changed_corporations(bodies: DataFrame, corporations: DataFrame) -> DataFrame:
    """Return the corporation rows to upsert for incorporations, alterations (type and frozen flag) and AGM dates."""
    altered_type = "IF(legal_filing = 'alteration', body.business.legalType, NULL)"
    changes = (
        bodies.where("NOT corrects AND corp_num IS NOT NULL")
        .where(
            "legal_filing IN ('incorporationApplication', 'alteration', 'annualReport')"
        )
        .groupBy("corp_num")
        .agg(
            F.min(
                F.when(
                    F.expr("filing_type = 'incorporationApplication'"),
                    to_local_time("effective_date"),
                )
            ).alias("founded"),
            *named(
                legal_type="max(legal_type)",
                altered_type=f"max_by({altered_type}, event_id) FILTER (WHERE {altered_type} IS NOT NULL)",
                altered="bool_or(legal_filing = 'alteration')",
                meeting="max(body.annualGeneralMeetingDate)",
            ),
        )
    )
    if "corp_frozen_type_cd" not in corporations.columns:
        corporations = extend(corporations, corp_frozen_type_cd="string(NULL)")
    merged = changes.join(
        extend(corporations, is_stored="true"), "corp_num", "left"
    ).where("is_stored OR founded IS NOT NULL")
    return extend(
        merged,
        corp_type_cd="coalesce(altered_type, corp_type_cd, legal_type)",
        recognition_dts="coalesce(recognition_dts, founded)",
        last_agm_date="greatest(last_agm_date, meeting)",
        corp_frozen_type_cd=f"IF(altered, '{FROZEN_TYPE_CODE}', corp_frozen_type_cd)",
    ).select(*corporations.columns)


def build_write_back_log(sent_filings: DataFrame, result: WriteBackResult) -> DataFrame:
    """Return one row per record or detail a sent filing ``opened`` or ``closed``, and per subject ``set_aside``."""
    changed_rows = union(
        result.records, result.details.withColumnRenamed("detail_id", "record_id")
    )
    record_actions = extend(
        _with_slot_and_subject(changed_rows), name=legacy_name_key()
    ).selectExpr(
        "record_id",
        "slot",
        "name",
        "stack(2, 'opened', start_event_id, 'closed', end_event_id) AS (action, event_id)",
    )
    manual_reviews = result.review.where("outcome = 'manual'")
    review_actions = manual_reviews.selectExpr(
        "event_id",
        "subject.part AS slot",
        "subject.item AS name",
        "'set_aside' AS action",
    )
    log_entries = union(record_actions, review_actions)
    return log_entries.join(sent_filings, "event_id").select(
        "filing_id", "event_id", "corp_num", "action", "slot", "record_id", "name"
    )


def _with_slot_and_subject(records: DataFrame) -> DataFrame:
    slot = """CASE WHEN kind = 'share_series' THEN 'share_class'
                   WHEN kind IN ('state', 'share_class', 'resolution', 'restriction') THEN kind
                   WHEN kind = 'name' AND type_cd IN ('CO', 'NB') THEN kind ELSE concat_ws('/', kind, type_cd) END"""
    return extend(records, slot=slot, subject=record_subject())


def _close_records(records: DataFrame, closing_events: DataFrame) -> DataFrame:
    """Close each record at the next event that closes its whole slot, or its name (``member``) in that slot."""
    closing_events = extend(closing_events, closing="struct(event_id, cessation_dt)")
    timeline = materialize(
        union(extend(records, member=legacy_name_key()), closing_events)
    )
    # Within an event, closing rows sort before the records it opens. Existing records sort before all events.
    slot_window = SlicedWindow(
        timeline, ["corp_num", "slot"], ["event_id", "closing IS NULL"]
    )
    member_window = SlicedWindow(
        timeline, ["corp_num", "slot", "member"], ["event_id", "closing IS NULL"]
    )
    timeline = slot_window.scan(
        timeline, replaced=next_non_null("IF(member IS NULL, closing, NULL)")
    )
    timeline = member_window.scan(timeline, departed=next_non_null("closing"))
    return extend(
        timeline.where("closing IS NULL"),
        end_event_id="least(replaced, departed).event_id",
        cessation_dt="coalesce(least(replaced, departed).cessation_dt, cessation_dt)",
    ).drop("closing", "replaced", "departed")


def _apply_corrections(records: DataFrame, written_subjects: DataFrame) -> DataFrame:
    """Keep a correction's records only for its ``written`` subjects, and close those subjects' earlier records."""
    # The registry stores translations in uppercase, whereas the legacy system preserves their original case.
    uppercase_subject = F.when(
        F.col("subject.part") == "translation",
        subject("translation", "upper(subject.item)"),
    )
    subject_variants = F.array_distinct(
        F.array_compact(F.array("subject", uppercase_subject))
    )
    closing_events = written_subjects.select(
        "corp_num", "event_id", F.explode(subject_variants).alias("subject")
    ).distinct()
    retained_records = union(
        records.where("corrects IS NOT TRUE"),
        records.where("corrects").join(closing_events, closing_events.columns),
    )
    timeline = union(retained_records, extend(closing_events, closing="event_id"))
    timeline = scan(
        timeline,
        ["corp_num", "subject"],
        ["event_id", "closing IS NULL"],
        corrected_at=next_non_null("closing"),
    )
    return extend(
        timeline.where("closing IS NULL"),
        end_event_id="least(end_event_id, corrected_at)",
    )


def _assign_ids(
    changed_records: DataFrame, registry: Registry
) -> tuple[DataFrame, DataFrame]:
    """Split changes into records and details, give new rows the next IDs and link each share series to its class."""

    def with_record_ids(df: DataFrame, target_table: DataFrame) -> DataFrame:
        order_by = ["event_id", "slot", "position", "series_position"]
        max_id = max_across_frames(target_table.select(target_table.columns[0]))
        new_rows = with_global_row_number(
            df.where("record_id IS NULL"), "record_id", order_by, max_id
        )
        return union(df.dropna(subset="record_id"), new_rows)

    is_detail = F.expr(f"coalesce(is_detail, {_DETAIL_FILTER})")
    records, details = run_concurrently(
        registry.spark,
        lambda: with_record_ids(
            changed_records.where(~is_detail), registry.legacy_records
        ),
        lambda: with_record_ids(
            changed_records.where(is_detail), registry.legacy_details
        ),
    )
    share_classes = records.where("kind = 'share_class'").selectExpr(
        "event_id", "slot", "position", "record_id AS new_class"
    )
    details = details.join(share_classes, ["event_id", "slot", "position"], "left")
    details = extend(
        details,
        detail_id="record_id",
        class_record_id="coalesce(new_class, class_record_id)",
    )
    return align_to_schema(registry.legacy_records, records), align_to_schema(
        registry.legacy_details, details
    )


def _records(df: DataFrame, kind: str, **columns: ColumnOrName) -> DataFrame:
    """Project rows into records of the given ``kind``. A null ``position`` clears the slot without adding a record."""
    return df.select(
        *_EVENT_COLUMNS, *named(kind=F.lit(kind), **{"position": "position", **columns})
    )


def _build_name_records(bodies: DataFrame) -> DataFrame:
    legal_name = "coalesce(body.nameRequest.legalName, body.legalName)"
    allows_numbered_name = "body.nameRequest IS NOT NULL AND legal_filing IN ('alteration', 'incorporationApplication')"
    name_filings = bodies.where(f"{legal_name} IS NOT NULL OR ({allows_numbered_name})")
    return _records(
        name_filings,
        "name",
        position="0",
        type_cd=f"IF({legal_name} IS NULL, 'NB', 'CO')",
        text_value=f"coalesce({legal_name}, corp_num || '{NUMBERED_NAME_SUFFIX}')",
    )


def _build_translation_records(bodies: DataFrame) -> DataFrame:
    translations = bodies.where("body.nameTranslations IS NOT NULL").selectExpr(
        "*",
        "posexplode_outer(array_compact(body.nameTranslations.name)) AS (position, name)",
    )
    return _records(translations, "name", type_cd="'TR'", text_value="upper(name)")


def _build_office_records(bodies: DataFrame) -> DataFrame:
    offices_sql = "IF(body.custodialOffice IS NULL, body.offices, map('custodialOffice', body.custodialOffice))"
    # Skip annual reports, which only restate the existing offices.
    offices = bodies.where("legal_filing != 'annualReport'").selectExpr(
        "*", f"posexplode({offices_sql}) AS (position, office_type, entry)"
    )
    office_codes = {office_type: code for code, office_type in ALL_OFFICE_TYPES.items()}
    return _records(
        offices,
        "office",
        type_cd=lookup(office_codes, "office_type"),
        **_address_columns(),
    ).dropna(subset="type_cd")


def _build_share_class_records(bodies: DataFrame) -> DataFrame:
    share_classes = bodies.selectExpr(
        "*", "posexplode(body.shareStructure.shareClasses) AS (position, entry)"
    )
    shares = make_struct(
        max_share_ind="IF(entry.hasMaximumShares, 'N', 'Y')",
        share_quantity="IF(entry.hasMaximumShares, entry.maxNumberOfShares, NULL)",
        par_value_ind="IF(entry.hasParValue, 'Y', 'N')",
        par_value_amt="IF(entry.hasParValue, entry.parValue, NULL)",
    )
    return _records(
        share_classes, "share_class", text_value="entry.name", shares=shares
    )


def _build_share_series_records(bodies: DataFrame) -> DataFrame:
    share_classes = bodies.selectExpr(
        "*", "posexplode(body.shareStructure.shareClasses) AS (position, class)"
    )
    return _records(
        share_classes.selectExpr(
            "*", "posexplode(class.series) AS (series_position, entry)"
        ),
        "share_series",
        series_position="series_position",
        text_value="entry.name",
        max_share_ind="IF(entry.hasMaximumShares, 'N', 'Y')",
        share_quantity="IF(entry.hasMaximumShares, entry.maxNumberOfShares, NULL)",
        spec_right_ind="IF(entry.hasRightsOrRestrictions, 'Y', 'N')",
    )


def _build_resolution_records(bodies: DataFrame) -> DataFrame:
    resolutions = bodies.selectExpr(
        "*",
        "posexplode(array_compact(body.shareStructure.resolutionDates)) AS (position, day)",
    )
    return _records(resolutions, "resolution", resolution_dt="day")


def _build_restriction_records(bodies: DataFrame) -> DataFrame:
    transitions = bodies.where("legal_filing = 'transition'")
    return _records(
        transitions,
        "restriction",
        position="0",
        type_cd="IF(body.hasProvisions, 'Y', 'N')",
    )


def _build_party_records(bodies: DataFrame) -> DataFrame:
    parties = bodies.selectExpr("*", "posexplode(body.parties) AS (position, entry)")
    roles = extend(parties, label="explode(array_distinct(entry.roles.roleType))")
    party_codes = {PARTY_ROLES[code]: code for code in ("DIR", "RCC", "LIQ")}
    appointment_date = (
        "get(filter(entry.roles, role -> role.roleType = label), 0).appointmentDate"
    )
    return _records(
        roles,
        "party",
        type_cd=lookup(party_codes, "label"),
        appointment_dt=appointment_date,
        **_party_columns(),
    ).dropna(subset="type_cd")


def _states(bodies: DataFrame, existing_records: DataFrame, today: date) -> DataFrame:
    """Build state changes: ``ACT`` on incorporation or a recent annual report, ``HDV`` on voluntary dissolution."""
    target_state = f"""CASE WHEN legal_filing = 'dissolution' AND body.dissolutionType = 'voluntary' THEN 'HDV'
                     WHEN legal_filing = 'incorporationApplication' AND filing_type = legal_filing THEN 'ACT'
                     WHEN legal_filing = 'annualReport' AND year(body.annualReportDate) >= {today.year - 1}
                         THEN 'ACT' END"""
    state_events = extend(bodies.where("NOT corrects"), wanted=target_state).dropna(
        subset="wanted"
    )
    changes = (
        scan(
            state_events, ["corp_num"], ["event_id"], before=previous_non_null("wanted")
        )
        .join(get_current_state_and_names(existing_records), "corp_num", "left")
        .where("NOT wanted <=> coalesce(before, state.type_cd)")
    )
    return _records(changes, "state", position="0", type_cd="wanted")


def _build_director_changes(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return new records for appointed or updated directors, and the names (``member``) whose records to close."""
    directors = bodies.where("legal_filing = 'changeOfDirectors'").selectExpr(
        "*", "posexplode(body.directors) AS (position, entry)"
    )
    appointed_or_updated = directors.where(
        "array_size(entry.actions) > 0 AND array_contains(entry.actions, 'ceased') IS NOT TRUE"
    )
    previous_name = F.when(
        F.expr("array_contains(entry.actions, 'nameChanged')"),
        previous_name_key("entry.officer"),
    )
    departures = directors.where(
        "exists(entry.actions, action -> action != 'appointed')"
    ).select(
        "corp_num",
        "event_id",
        *named(
            slot="'party/DIR'",
            member=previous_name.otherwise(officer_name_key("entry.officer")),
            cessation_dt="entry.cessationDate",
        ),
    )
    return (
        _records(
            appointed_or_updated,
            "party",
            type_cd="'DIR'",
            appointment_dt="entry.appointmentDate",
            **_party_columns(),
        ),
        departures,
    )


def _party_columns() -> dict[str, Column]:
    return {
        "text_value": trim_and_upper("entry.officer.organizationName"),
        "first_name": trim_and_upper("entry.officer.firstName"),
        "middle_name": trim_and_upper(officer_middle_name("entry.officer")),
        "last_name": trim_and_upper("entry.officer.lastName"),
        **_address_columns(),
    }


def _address_columns() -> dict[str, Column]:
    def to_legacy_address(address: str) -> Column:
        address_struct = make_struct(
            addr_line_1=f"{address}.streetAddress",
            addr_line_2=f"{address}.streetAddressAdditional",
            addr_line_3="string(NULL)",
            city=f"{address}.addressCity",
            province=f"{address}.addressRegion",
            country_typ_cd=country_code(f"{address}.addressCountry"),
            postal_cd=f"{address}.postalCode",
            address_format_type="'BAS'",
        )
        return F.when(F.expr(f"{address} IS NOT NULL"), address_struct)

    return {
        "mailing_addr": to_legacy_address("entry.mailingAddress"),
        "delivery_addr": to_legacy_address("entry.deliveryAddress"),
    }
