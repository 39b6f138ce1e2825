"""Rebuild registry filing documents from legacy events and the records valid as of each event."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartulary.codes import COMPANY_TYPES, ORDER_FILING_TYPES
from cartulary.functions.columns import (
    all_matching_labels,
    filled,
    lookup,
    named,
    is_in,
    array_or_empty,
    make_struct,
)
from cartulary.functions.dates import from_local_time, format_iso_timestamp
from cartulary.functions.documents import ADDRESS_FIELD_MAPPING, ADDRESS_KEYS
from cartulary.functions.names import legacy_name_key
from cartulary.operators.legacy.codes import (
    ALL_OFFICE_TYPES,
    FILING_TYPES,
    FIRM_FILING_TYPES,
    OWNER_LABELS,
    PARTY_ROLES,
    LEGAL_TYPE_BY_FILING_CODE,
)
from cartulary.operators.legacy.records import (
    clean_address,
    with_party_intervals,
    with_record_intervals,
    get_report_source_events,
)
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.intervals import range_join
from cartulary.operators.primitives.ordered import latest, scan
from cartulary.sources.registry import Registry

UNKNOWN_FILING_TYPE = "legacyFiling"

# Sections included in the body of each filing type. The name section is added to every document.
_FULL_COMPANY_SECTIONS = ["offices", "parties", "shares", "series", "translations"]
SECTIONS_BY_FILING_TYPE = {
    "alteration": ["shares", "series", "resolutions", "translations"],
    "annualReport": ["offices", "directors"],
    "changeOfAddress": ["offices"],
    "changeOfDirectors": ["directors"],
    "changeOfRegistration": ["offices", "parties", "industry"],
    "correction": _FULL_COMPANY_SECTIONS,
    "dissolution": ["keepers", "custody"],
    "incorporationApplication": _FULL_COMPANY_SECTIONS,
    "registration": ["offices", "parties", "industry"],
    "transition": [*_FULL_COMPANY_SECTIONS, "restriction"],
    "voluntaryDissolution": ["keepers", "custody"],
}

# SQL predicates that select the legacy records and details for each section.
SECTION_FILTERS = {
    "name": "kind = 'name' AND type_cd IN ('CO', 'NB')",
    "translations": "kind = 'name' AND type_cd = 'TR'",
    "offices": "kind = 'office' AND type_cd != 'DS'",
    "custody": "kind = 'office' AND type_cd = 'DS'",
    "series": "kind = 'share_series'",
    "resolutions": "kind = 'resolution'",
    "restriction": "kind = 'restriction'",
    "shares": "kind = 'share_class'",
    "industry": "kind = 'description'",
    "parties": "kind = 'party'",
    "directors": "kind = 'party' AND type_cd = 'DIR'",
    "keepers": "kind = 'party' AND type_cd IN ('RCC', 'LIQ')",
}


def build_document_header(filing_type: Column) -> Column:
    """Build the document header struct from the columns of a legacy event row."""
    return make_struct(
        name=filing_type,
        date="date(event_timestmp)",
        effectiveDate=format_iso_timestamp(
            from_local_time("coalesce(effective_dt, event_timestmp)")
        ),
        source="'LEGACY'",
        legacyIds="array(event_id)",
    )


def with_ledger_columns(events: DataFrame) -> DataFrame:
    """Add the common ledger columns, derived from each legacy event and its ``document``."""
    return extend(
        events,
        source="'LEGACY'",
        submitter_roles="'system'",
        filing_date=from_local_time("event_timestmp"),
        effective_date=from_local_time("coalesce(effective_dt, event_timestmp)"),
        filing_json="document",
        legacy_event_id="event_id",
        gazette_queued="false",
    )


def to_document_address(address: str) -> Column:
    """Convert a legacy address to the document schema, or return null if the address is null."""
    fields = {
        **clean_address(address),
        "region": f"trim({address}.province)",
        "postal_code": f"trim({address}.postal_cd)",
    }
    return F.when(
        F.expr(f"{address} IS NOT NULL"),
        make_struct(
            **{
                ADDRESS_FIELD_MAPPING[name]: filled(value)
                for name, value in fields.items()
            }
        ),
    )


def to_document_officer() -> Column:
    """Build the document's officer struct from the columns of a party record."""
    name_columns = {
        "firstName": "first_name",
        "middleName": "middle_name",
        "lastName": "last_name",
        "organizationName": "text_value",
    }
    return make_struct(
        partyType="IF(text_value != '', 'organization', 'person')",
        **{field: filled(F.trim(column)) for field, column in name_columns.items()},
    )


def party_role_label() -> Column:
    """Return the document role label for a party record. Requires the corporation's ``corp_type_cd`` column."""
    return F.when(
        F.expr("type_cd IN ('FIO', 'FBO')"), lookup(OWNER_LABELS, "corp_type_cd")
    ).otherwise(lookup(PARTY_ROLES, "type_cd"))


def build_legacy_filing_documents(
    events: DataFrame, registry: Registry, corrected_id: str = "bigint(NULL)"
) -> DataFrame:
    """Build the full JSON ``document`` for each filing event. Unknown codes get a fallback body containing the code.

    A correction also includes the corrected incorporation application, and references the original filing
    through the SQL expression ``corrected_id``.
    """
    typed_events = extend(
        events,
        filing_type=lookup({**FILING_TYPES, **FIRM_FILING_TYPES}, "filing_type_cd"),
    )
    enriched_events = (
        typed_events.join(registry.legacy_corporations, "corp_num", "left")
        .join(_aggregate_document_contents(typed_events, registry), "event_id", "left")
        .join(_get_legal_types_as_of_event(registry.legacy_events), "event_id", "left")
        .withColumn("corp_type_cd", F.coalesce("type_then", "corp_type_cd"))
    )
    filing_key = F.coalesce("filing_type", F.lit(UNKNOWN_FILING_TYPE))
    identifier = F.when(
        is_in("corp_type_cd", COMPANY_TYPES), F.expr("'BC' || corp_num")
    ).otherwise(F.col("corp_num"))
    business = make_struct(
        identifier=identifier, legalType="corp_type_cd", legalName="name.text_value"
    )
    correction = F.to_json(
        make_struct(
            legacyCode="filing_type_cd",
            correctedFilingId=corrected_id,
            correctedFilingType="'incorporationApplication'",
            comment="notation",
        )
    )
    correction_prefix = F.format_string(
        '"correction":%s,"incorporationApplication"', correction
    )
    body_prefix = F.when(filing_key == "correction", correction_prefix).otherwise(
        F.format_string('"%s"', filing_key)
    )
    json_parts = (
        F.to_json(build_document_header(filing_key)),
        F.to_json(business),
        body_prefix,
        F.to_json(_build_document_body()),
    )
    document = F.format_string(
        '{"filing":{"header":%s,"business":%s,%s:%s}}', *json_parts
    )
    return enriched_events.select(
        "event_id", "corp_num", "filing_type", document.alias("document")
    )


def _build_document_body() -> Column:
    def when_filing_type(filing_types: Iterable[str], value: str) -> Column:
        return F.when(is_in("filing_type", filing_types), F.expr(value))

    has_name_request = F.expr(
        "name.is_new OR (name IS NOT NULL AND filing_type = 'correction')"
    )
    share_structure = "struct(classes AS shareClasses, IF(size(resolved) > 0, resolved, NULL) AS resolutionDates)"
    return make_struct(
        legacyCode="filing_type_cd",
        nameRequest=F.when(
            has_name_request,
            make_struct(legalName="name.text_value", legalType="corp_type_cd"),
        ),
        annualReportDate=when_filing_type(["annualReport"], "period_end_dt"),
        annualGeneralMeetingDate=when_filing_type(["annualReport"], "agm_date"),
        startDate=when_filing_type(["registration"], "date(recognition_dts)"),
        business=when_filing_type(
            ["alteration", *FIRM_FILING_TYPES.values()],
            "struct(corp_type_cd AS legalType, naics)",
        ),
        dissolutionType=when_filing_type(
            ["dissolution", "voluntaryDissolution"], "'voluntary'"
        ),
        resolution=when_filing_type(["specialResolution"], "notation"),
        orderDetails=when_filing_type(ORDER_FILING_TYPES, "notation"),
        offices="IF(size(offices) > 0, offices, NULL)",
        directors="IF(size(directors) > 0, directors, NULL)",
        parties="IF(size(parties) > 0, parties, NULL)",
        custodialOffice="custody",
        hasProvisions="has_provisions",
        shareStructure=f"IF(size(classes) + size(resolved) > 0, {share_structure}, NULL)",
        nameTranslations=when_filing_type(
            [
                name
                for name in SECTIONS_BY_FILING_TYPE
                if "translations" in SECTIONS_BY_FILING_TYPE[name]
            ],
            "translations",
        ),
    )


def _get_legal_types_as_of_event(legacy_events: DataFrame) -> DataFrame:
    """Forward-fill the legal type (``type_then``) across each corporation's incorporation and alteration events."""
    events = legacy_events.where(
        is_in("filing_type_cd", (*LEGAL_TYPE_BY_FILING_CODE, "NOALA"))
    ).dropna(subset="corp_num")
    latest_legal_type = latest(lookup(LEGAL_TYPE_BY_FILING_CODE, "filing_type_cd"))
    return scan(events, ["corp_num"], ["event_id"], type_then=latest_legal_type).select(
        "event_id", "type_then"
    )


def _explode_sections(events: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Return one row per event and ``section``, with its join key (``holder``) and as-of event ID (``shown_at``)."""
    source_events = get_report_source_events(legacy_events).select(
        "event_id", "office_event_id", "director_event_id"
    )
    required_sections = F.array_prepend(
        array_or_empty(lookup(SECTIONS_BY_FILING_TYPE, "filing_type")), "name"
    )
    sections = events.join(source_events, "event_id", "left").withColumn(
        "section", F.explode(required_sections)
    )
    source_event_id = "CASE section WHEN 'offices' THEN office_event_id WHEN 'directors' THEN director_event_id END"
    join_columns = named(
        holder="concat(section, '/', corp_num)",
        shown_at=f"coalesce({source_event_id}, event_id)",
    )
    return sections.select("event_id", "filing_type", "section", *join_columns)


def _get_section_records(events: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per event and record in its document. Only director changes include ceased parties."""
    records = registry.legacy_records
    legal_types = registry.legacy_corporations.select("corp_num", "corp_type_cd")
    parties = with_party_intervals(records.where("kind = 'party'")).join(
        legal_types, "corp_num", "left"
    )
    parties = extend(
        parties,
        party_name=legacy_name_key(),
        officer=to_document_officer(),
        role=party_role_label(),
    )
    details = registry.legacy_details.withColumnRenamed("detail_id", "record_id")
    record_intervals = extend(
        union(
            with_record_intervals(union(records.where("kind != 'party'"), details)),
            parties,
        ),
        mailingAddress=to_document_address("mailing_addr"),
        deliveryAddress=to_document_address("delivery_addr"),
    )
    section_records = (
        record_intervals.withColumn(
            "section", F.explode(all_matching_labels(SECTION_FILTERS))
        )
        .withColumn("holder", F.expr("concat(section, '/', corp_num)"))
        .drop(
            "section",
            "mailing_addr",
            "delivery_addr",
            "first_name",
            "middle_name",
            "last_name",
        )
    )
    matched_records = range_join(
        _explode_sections(events, registry.legacy_events),
        section_records,
        "holder",
        "shown_at",
    )
    return matched_records.where(
        "filing_type = 'changeOfDirectors' OR NOT end_event_id <=> shown_at"
    )


def _aggregate_document_contents(events: DataFrame, registry: Registry) -> DataFrame:
    """Aggregate each event's name, industry and other sections into the document schema."""

    def collect_sorted(item: Column, *sections: str) -> Column:
        entry = F.when(
            is_in("section", sections), F.struct("record_id", item.alias("item"))
        )
        return F.sort_array(F.collect_list(entry)).getField("item")

    def latest_where(item: Column, condition: str) -> Column:
        return F.max_by(item, F.expr(f"IF({condition}, record_id, NULL)"))

    addresses = {key: key for key in ADDRESS_KEYS.values()}
    director = make_struct(
        officer="officer",
        **addresses,
        appointmentDate="appointment_dt",
        cessationDate="IF(end_event_id = event_id, cessation_dt, NULL)",
        actions=all_matching_labels(
            {
                "appointed": "start_event_id = event_id",
                "ceased": "end_event_id = event_id",
            }
        ),
    )
    party_role = make_struct(roleType="role", appointmentDate="appointment_dt")
    share_class = make_struct(
        id="string(record_id)",
        name="text_value",
        hasMaximumShares="shares.max_share_ind <=> 'N'",
        maxNumberOfShares="shares.share_quantity",
        hasParValue="shares.par_value_ind <=> 'Y'",
        parValue="shares.par_value_amt",
    )
    series = make_struct(
        id="string(record_id)",
        name="text_value",
        hasMaximumShares="max_share_ind <=> 'N'",
        maxNumberOfShares="share_quantity",
        hasRightsOrRestrictions="spec_right_ind <=> 'Y'",
    )

    # Group each party's records into one entry, and likewise each share class with its series.
    entry_key = """CASE WHEN section IN ('parties', 'keepers') THEN 'party/' || party_name
                    WHEN section = 'series' THEN 'shares/' || class_record_id ELSE section || '/' || record_id END"""
    section_records = extend(
        _get_section_records(events, registry), entry=entry_key
    ).dropna(subset="entry")
    entry_window = Window.partitionBy("event_id", "entry").orderBy("record_id")
    entry_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = extend(
        section_records,
        roles=F.collect_list(party_role).over(entry_window),
        series=F.collect_list(F.when(F.expr("section = 'series'"), series)).over(
            entry_window
        ),
        leader=F.min(F.expr("IF(section = 'series', NULL, record_id)")).over(
            entry_window
        ),
    ).where("section != 'series' AND record_id = leader")

    offices = [
        latest_where(
            make_struct(**addresses), f"section = 'offices' AND type_cd = '{code}'"
        )
        for code in ALL_OFFICE_TYPES
    ]
    aggregations = named(
        name=latest_where(
            make_struct(text_value="text_value", is_new="start_event_id = event_id"),
            "section = 'name'",
        ),
        naics=latest_where(
            make_struct(naicsCode="naics_code", naicsDescription="text_value"),
            "section = 'industry'",
        ),
        offices=F.map_from_arrays(
            F.lit(list(ALL_OFFICE_TYPES.values())), F.array(*offices)
        ),
        custody=latest_where(make_struct(**addresses), "section = 'custody'"),
        has_provisions=latest_where(
            F.expr("type_cd <=> 'Y'"), "section = 'restriction'"
        ),
        directors=collect_sorted(director, "directors"),
        parties=collect_sorted(
            make_struct(officer="officer", **addresses, roles="roles"),
            "parties",
            "keepers",
        ),
        classes=collect_sorted(
            share_class.withField("series", F.col("series")), "shares"
        ),
        resolved="sort_array(collect_set(IF(section = 'resolutions', resolution_dt, NULL)))",
        translations=collect_sorted(
            make_struct(id="string(record_id)", name="text_value"), "translations"
        ),
    )
    non_null_offices = (
        "map_filter(offices, (office, addresses) -> addresses IS NOT NULL)"
    )
    return extend(
        entries.groupBy("event_id").agg(*aggregations), offices=non_null_offices
    )
