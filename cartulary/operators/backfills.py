"""Backfills for stored rows. Each operator returns the proposed changes; the jobs write them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FIRM_TYPES
from cartulary.functions.columns import (
    filled,
    first_matching_label,
    named,
    is_in,
    array_or_empty,
    sorted_distinct,
)
from cartulary.functions.documents import (
    NAME_REQUEST_SCHEMA,
    may_hold,
    with_document,
    with_main_body,
)
from cartulary.functions.names import corporation_number, numbered_name
from cartulary.functions.strict_json import (
    VARIANT,
    DATE,
    NON_EMPTY_STRING,
    INTEGER,
    STRING,
    MapSchema,
    scalar_to_json,
    patch_json_object,
    members,
    parse_json_columns,
)
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.sources.registry import Registry

# Maps each output column to its JSON key in the alteration metadata.
ALTERATION_METADATA_KEYS = {
    "from_legal_type": "fromLegalType",
    "to_legal_type": "toLegalType",
    "from_legal_name": "fromLegalName",
    "to_legal_name": "toLegalName",
}


def find_missing_tax_ids(registry: Registry) -> DataFrame:
    """Return legacy tax IDs that are missing from the registry. Firms use their program account if available."""
    reference = "string(program_account_ref_no)"
    padded_reference = F.expr(
        f"lpad({reference}, greatest(length({reference}), 4), '0')"
    )
    corporations = registry.legacy_corporations.select(
        "corp_num",
        "bn_15",
        F.concat(filled("bn_9"), filled("business_program_id"), padded_reference).alias(
            "account"
        ),
    )
    missing_tax_id = registry.businesses.where("tax_id IS NULL AND legal_type != 'CP'")
    matched = extend(missing_tax_id, corp_num=corporation_number("identifier")).join(
        corporations, "corp_num"
    )
    return (
        extend(
            matched, account=F.when(is_in("legal_type", FIRM_TYPES), F.col("account"))
        )
        .selectExpr(
            "id AS business_id",
            "identifier",
            "coalesce(account, bn_15) AS tax_id",
            "IF(account IS NULL, 'corporation', 'account') AS origin",
        )
        .where("tax_id != ''")
    )


def find_missing_states(registry: Registry) -> DataFrame:
    """Derive ``new_state`` for businesses with no state. It is null if no filing accounts for a dissolution."""
    filings = registry.filings
    dissolutions = with_main_body(
        filings.where("filing_type = 'dissolution'"), {"dissolutionType": STRING}
    )
    qualifying_filings = union(
        filings.where("filing_type = 'voluntaryDissolution'").select("business_id"),
        dissolutions.where(
            "body IS NULL OR body.dissolutionType IN ('voluntary', 'administrative')"
        ).select("business_id"),
    )
    dissolution_flags = qualifying_filings.distinct().selectExpr(
        "business_id AS id", "true AS explained"
    )
    new_state = first_matching_label(
        {"ACTIVE": "dissolution_date IS NULL", "HISTORICAL": "explained"}
    )
    missing_state = registry.businesses.where("state IS NULL").join(
        dissolution_flags, "id", "left"
    )
    return missing_state.select(
        *named(business_id="id", identifier="identifier", new_state=new_state)
    )


def find_missing_report_years(registry: Registry) -> DataFrame:
    """Return annual reports whose metadata has no year, with the derived year (null if unknown) and patched JSON."""
    reports = registry.filings.where(
        "filing_type = 'annualReport' AND meta_data IS NOT NULL"
    )
    schema = {
        "annualReport": {"annualReportDate": DATE, "annualReportFilingYear": VARIANT}
    }
    missing_year = parse_json_columns(
        reports, "meta_data", meta=schema, whole=MapSchema(VARIANT)
    ).where(
        "meta.annualReport IS NOT NULL AND meta.annualReport.annualReportFilingYear IS NULL"
    )
    versions = registry.businesses_version.selectExpr(
        "id AS business_id", "transaction_id", "last_ar_year"
    )
    with_year = extend(
        missing_year.join(versions, ["business_id", "transaction_id"], "left"),
        report_year="""CASE source WHEN 'LEGACY' THEN year(meta.annualReport.annualReportDate)
                                   WHEN 'NATIVE' THEN last_ar_year END""",
    )
    report_json = patch_json_object(
        members("whole.annualReport"),
        annualReportFilingYear=scalar_to_json("report_year"),
    )
    patched_json = patch_json_object("whole", annualReport=report_json)
    return with_year.select(
        F.col("id").alias("filing_id"),
        "source",
        "report_year",
        patched_json.alias("meta_data"),
    )


def find_stale_alteration_metadata(filings: DataFrame) -> DataFrame:
    """Return completed alterations whose from/to metadata differs from their document, with corrected metadata."""
    alterations = filings.where("status = 'COMPLETED' AND filing_type = 'alteration'")
    doc_schema = {
        "business": {
            "identifier": NON_EMPTY_STRING,
            "legalType": NON_EMPTY_STRING,
            "legalName": NON_EMPTY_STRING,
        },
        "alteration": {
            "business": {"legalType": NON_EMPTY_STRING},
            "nameRequest": NAME_REQUEST_SCHEMA,
        },
    }
    meta_schema = {
        "alteration": dict.fromkeys(ALTERATION_METADATA_KEYS.values(), STRING)
    }
    parsed = parse_json_columns(
        with_document(alterations, doc_schema),
        "meta_data",
        meta=meta_schema,
        whole=MapSchema(VARIANT),
    )
    requested_name = F.coalesce(
        "doc.alteration.nameRequest.legalName", numbered_name("doc.business.identifier")
    )
    has_legal_types = "doc.business.legalType IS NOT NULL AND doc.alteration.business.legalType IS NOT NULL"
    name_changed = (
        "doc.alteration.nameRequest IS NOT NULL AND doc.business.legalName != requested"
    )
    expected = extend(
        extend(parsed, requested=requested_name),
        from_legal_type=f"IF({has_legal_types}, doc.business.legalType, NULL)",
        to_legal_type=f"IF({has_legal_types}, doc.alteration.business.legalType, NULL)",
        from_legal_name=f"IF({name_changed}, doc.business.legalName, NULL)",
        to_legal_name=f"IF({name_changed}, requested, NULL)",
    )
    stale = expected.where(
        " OR ".join(
            f"NOT {name} <=> meta.alteration.{key}"
            for name, key in ALTERATION_METADATA_KEYS.items()
        )
    )
    alteration_json = patch_json_object(
        members("whole.alteration"),
        **{key: scalar_to_json(name) for name, key in ALTERATION_METADATA_KEYS.items()},
    )
    patched_json = patch_json_object("whole", alteration=alteration_json)
    return stale.select(
        F.col("id").alias("filing_id"),
        *ALTERATION_METADATA_KEYS,
        patched_json.alias("meta_data"),
    )


def get_filing_provenance(filings: DataFrame) -> DataFrame:
    """Return the legacy ``event_ids`` that each filing references and the ``new_source`` they imply."""
    prefiltered = extend(
        filings, filing_json=F.when(may_hold(["legacyIds"]), F.col("filing_json"))
    )
    parsed = with_document(prefiltered, {"header": {"legacyIds": [INTEGER]}})
    with_event_ids = extend(
        parsed,
        event_ids=sorted_distinct(
            F.array_append(
                array_or_empty("doc.header.legacyIds"), F.col("legacy_event_id")
            )
        ),
    )
    return with_event_ids.selectExpr(
        "id AS filing_id",
        "source",
        "event_ids",
        "IF(size(event_ids) > 0 OR filing_type = 'epoch', 'LEGACY', 'NATIVE') AS new_source",
    )


def get_missing_source_report(
    provenance: DataFrame, legacy_events: DataFrame
) -> DataFrame:
    """Return the provenance of filings with no source, counting their events not found in the legacy system."""
    missing_source = provenance.where("source IS NULL")
    unmatched_counts = (
        missing_source.selectExpr("filing_id", "explode(event_ids) AS event_id")
        .join(legacy_events, "event_id", "left_anti")
        .groupBy("filing_id")
        .count()
    )
    return missing_source.join(unmatched_counts, "filing_id", "left").selectExpr(
        "filing_id", "event_ids", "new_source", "coalesce(count, 0) AS unknown_events"
    )


def backfill_user_names(users: DataFrame) -> DataFrame:
    """Return all users. Those with no name take the name and email of the latest named row with their username."""
    has_name = "coalesce(firstname, '') != '' OR coalesce(lastname, '') != ''"
    order_by = ["creation_date", "id"]
    with_username = users.where("username != ''")
    name_lookup = last_row_per_group(
        with_username.where(has_name), ["username"], order_by
    )
    updates = with_username.where(f"NOT ({has_name})").join(
        name_lookup.selectExpr(
            "username", "struct(firstname, lastname, email) AS entry"
        ),
        "username",
    )
    latest = last_row_per_group(with_username, ["username"], order_by).selectExpr(
        "id", "true AS is_latest"
    )
    return (
        users.join(updates.select("id", "entry"), "id", "left")
        .join(latest, "id", "left")
        .selectExpr(
            "id AS user_id",
            "username",
            *(
                f"IF(entry IS NULL, {field}, entry.{field}) AS {field}"
                for field in ("firstname", "lastname", "email")
            ),
            "entry IS NOT NULL AS filled",
            "is_latest IS NOT NULL AS is_latest",
        )
    )
