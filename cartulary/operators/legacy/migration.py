"""Migrate proprietorships and partnerships from the legacy system."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FIRM_TYPES
from cartulary.functions.columns import (
    first_matching_label,
    holds,
    is_null_or_empty,
    named,
    is_in,
    make_struct,
)
from cartulary.functions.dates import timestamp_ntz_literal
from cartulary.functions.names import country_code, join_non_empty, legacy_name_key
from cartulary.operators.industries import is_full_code, strip_code_tags
from cartulary.operators.legacy.documents import (
    build_document_header,
    to_document_officer,
    party_role_label,
)
from cartulary.operators.primitives.frames import extend, last_row_per_group
from cartulary.operators.primitives.ordered import with_global_row_number
from cartulary.sources.registry import Registry

FIRMS_PER_BATCH = 100
MAX_DESCRIPTION_LENGTH = 150

# Address formats that can be migrated: basic, foreign, advanced, and an old alias for foreign.
ADDRESS_FORMATS = ("BAS", "FOR", "ADV", "OR")


def get_firms_pending_migration(registry: Registry) -> DataFrame:
    """Return unmigrated firms whose first event is a registration, joined to that event."""
    first_events = last_row_per_group(
        registry.legacy_events, ["corp_num"], ["-event_id"]
    )
    registrations = first_events.where(
        "event_type_cd = 'FILE' AND filing_type_cd = 'FRREG'"
    )
    return registry.legacy_corporations.where(
        "NOT processed_status <=> 'COMPLETED'"
    ).join(registrations, "corp_num")


def extract_firms(registry: Registry) -> DataFrame:
    """Extract pending firms as of registration, with cleaned values, a ``document`` and any rejection ``reason``."""
    firms = get_firms_pending_migration(registry)
    registration_records = registry.legacy_records.join(
        firms.selectExpr("event_id AS start_event_id", "corp_type_cd"), "start_event_id"
    )

    def first_where(value: str, condition: str) -> str:
        return f"min_by({value}, record_id) FILTER (WHERE {condition})"

    party = "struct(record_id, role, name, officer, mailingAddress, deliveryAddress, appointment_dt)"
    contents = (
        _clean_records(registration_records)
        .groupBy(F.col("start_event_id").alias("event_id"))
        .agg(
            *named(
                legal_name=first_where(
                    "text_value", "kind = 'name' AND type_cd = 'CO'"
                ),
                trade=first_where(
                    "struct(text_value, naics_code)", "kind = 'description'"
                ),
                office=first_where(
                    "struct(mailingAddress, deliveryAddress)", "kind = 'office'"
                ),
                parties=f"sort_array(collect_list({party}) FILTER (WHERE kind = 'party'))",
                faults="collect_set(fault)",
            )
        )
    )
    rejection_rules = {
        "party_type": "array_contains(faults, 'party_type')",
        "party_name": "array_contains(faults, 'party_name')",
        "no_office": "office IS NULL",
        "address_format": "array_contains(faults, 'address_format')",
    }
    naics_code = F.expr(
        "IF(trade.naics_code NOT IN ('', 'N/A', '0000'), trade.naics_code, NULL)"
    )
    naics_suffix = F.when(
        naics_code.isNotNull() & ~is_full_code(naics_code),
        F.format_string(" (NAICS - %s)", naics_code),
    ).otherwise("")
    extracted = extend(
        firms.join(contents, "event_id", "left"),
        reason=first_matching_label(rejection_rules),
        parties="coalesce(parties, array())",
        start_date="date(recognition_dts)",
        tax_id="bn_15",
        naics_code=naics_code,
        naics_description=F.substring(
            F.concat(F.trim(strip_code_tags("trade.text_value")), naics_suffix),
            1,
            MAX_DESCRIPTION_LENGTH,
        ),
    )
    return extracted.withColumn("document", _build_registration_document())


def migration_documents(firms: DataFrame) -> DataFrame:
    """Select each extracted firm's registration document along with its main fields."""
    return firms.selectExpr(
        "corp_num",
        "event_id",
        "start_date",
        "transform(parties, party -> struct(party.role, party.officer.partyType AS party_type, party.name)) AS parties",
        "office.mailingAddress.streetAddress AS street",
        "office.mailingAddress.streetAddressAdditional AS street_additional",
        "office.mailingAddress.addressFormat AS address_format",
        "document",
    )


def get_migration_outcomes(firms: DataFrame) -> DataFrame:
    """Return each extracted firm's migration status and batch number, batching the oldest registrations first."""
    return with_global_row_number(firms, "rank", ["event_id"]).selectExpr(
        "corp_num",
        "event_id",
        f"(rank - 1) DIV {FIRMS_PER_BATCH} + 1 AS batch_no",
        "IF(reason IS NULL, 'COMPLETED', 'FAILED') AS status",
        "reason",
        "legal_name",
        "tax_id",
        "naics_code",
        "naics_description",
    )


def get_unprocessed_firms(corporations: DataFrame, start: date, end: date) -> DataFrame:
    """Return unprocessed or failed firms recognised from midnight on ``start`` to midnight on ``end``, inclusive."""
    return corporations.where(
        is_in("corp_type_cd", FIRM_TYPES)
        & F.col("recognition_dts").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
        & F.expr("processed_status IS NULL OR processed_status = 'FAILED'")
    )


def find_data_quality_issues(firms: DataFrame, records: DataFrame) -> DataFrame:
    """Return the first failed rule for each of the firms' office and description records, including historical ones."""
    office_rules = {
        "country_missing": is_null_or_empty("mailing_addr.country_typ_cd"),
        "country_unknown": country_code("mailing_addr.country_typ_cd").isNull(),
    }
    description_rules = {
        "code_missing": is_null_or_empty("naics_code"),
        "code_short": "length(naics_code) < 6",
        "description_missing": is_null_or_empty("text_value"),
        "description_long": f"length(text_value) > {MAX_DESCRIPTION_LENGTH}",
        "description_tagged": F.col("text_value").rlike(r"(?i)\[NAICS-[0-9]{6}\]"),
    }
    failed_rule = F.when(
        F.expr("kind = 'office'"), first_matching_label(office_rules)
    ).otherwise(first_matching_label(description_rules))
    records_to_check = records.where(
        "kind = 'description' OR (kind = 'office' AND mailing_addr IS NOT NULL)"
    )
    return (
        records_to_check.join(firms, "corp_num", "left_semi")
        .select("record_id", "corp_num", failed_rule.alias("rule"))
        .dropna(subset="rule")
    )


def _clean_records(records: DataFrame) -> DataFrame:
    """Add each record's highest-priority validation error (``fault``) and its document fields.

    Name columns that do not apply to the party's type are set to null.
    """

    def has_unknown_format(address: str) -> Column:
        return F.col(address).isNotNull() & ~holds(
            is_in(f"{address}.address_format_type", ADDRESS_FORMATS)
        )

    flagged = extend(
        records,
        is_person=holds("first_name != '' OR middle_name != '' OR last_name != ''"),
        is_organization=holds("text_value != ''"),
    )
    validation_rules = {
        "party_type": F.expr("kind = 'party'") & is_null_or_empty("type_cd"),
        "party_name": """kind = 'party' AND NOT CASE type_cd WHEN 'FIO' THEN is_person WHEN 'FBO' THEN is_organization
                                                             WHEN 'FCP' THEN is_person OR is_organization END""",
        "address_format": F.expr("kind IN ('party', 'office')")
        & (has_unknown_format("mailing_addr") | has_unknown_format("delivery_addr")),
    }
    cleaned = extend(
        flagged,
        fault=first_matching_label(validation_rules),
        text_value="IF(kind = 'party' AND (type_cd = 'FIO' OR (type_cd = 'FCP' AND is_person)), NULL, text_value)",
        **{
            name: f"IF(type_cd = 'FBO', NULL, {name})"
            for name in ("first_name", "middle_name", "last_name")
        },
    )
    return extend(
        cleaned,
        role=F.when(F.expr("type_cd IN ('FCP', 'FIO', 'FBO')"), party_role_label()),
        name=legacy_name_key(),
        officer=to_document_officer(),
        mailingAddress=_format_firm_address("mailing_addr"),
        deliveryAddress=_format_firm_address("delivery_addr"),
    )


def _format_firm_address(address: str) -> Column:
    """Convert a firm's address to the document schema, concatenating its second and third lines."""
    document_address = make_struct(
        streetAddress=f"{address}.addr_line_1",
        streetAddressAdditional=join_non_empty(
            f"{address}.addr_line_2", f"{address}.addr_line_3"
        ),
        addressCity=f"{address}.city",
        addressRegion=f"{address}.province",
        addressCountry=f"{address}.country_typ_cd",
        postalCode=f"{address}.postal_cd",
        addressFormat=f"IF({address}.address_format_type = 'OR', 'FOR', {address}.address_format_type)",
    )
    return F.when(F.col(address).isNotNull(), document_address)


def _build_registration_document() -> Column:
    parties = """transform(parties, party -> struct(party.officer, party.mailingAddress, party.deliveryAddress,
        array(struct(party.role AS roleType,
                     coalesce(party.appointment_dt, start_date) AS appointmentDate)) AS roles))"""
    filing = make_struct(
        header=build_document_header(F.lit("registration")),
        business=make_struct(
            identifier="corp_num",
            legalType="corp_type_cd",
            legalName="legal_name",
            taxId="tax_id",
        ),
        registration=make_struct(
            nameRequest=make_struct(legalName="legal_name", legalType="corp_type_cd"),
            startDate="start_date",
            businessType="corp_type_cd",
            business=make_struct(
                naics=make_struct(
                    naicsCode="naics_code", naicsDescription="naics_description"
                )
            ),
            offices=make_struct(businessOffice="office"),
            parties=parties,
        ),
    )
    return F.to_json(make_struct(filing=filing))
