"""Select or rebuild the JSON document to display for each filing."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import (
    ColumnOrName,
    filled,
    holds,
    named,
    is_in,
    make_struct,
)
from cartulary.functions.dates import format_iso_timestamp
from cartulary.functions.documents import ADDRESS_FIELD_MAPPING, ADDRESS_KEYS
from cartulary.functions.names import role_label
from cartulary.functions.strict_json import (
    VARIANT,
    MapSchema,
    scalar_to_json,
    patch_json_object,
    members,
    parse_json_columns,
)
from cartulary.operators.history import (
    SNAPSHOT_KEY,
    offices_as_of,
    get_active_role_intervals,
    with_party_addresses,
)
from cartulary.operators.ledger import applied
from cartulary.operators.parties import aggregate_roles_by_party
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.intervals import range_join
from cartulary.operators.primitives.versions import spans, with_business_as_of
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry

FILINGS_WITH_OFFICES = ("incorporationApplication", "annualReport", "changeOfAddress")
FILINGS_WITH_PARTIES = ("incorporationApplication", "annualReport", "changeOfDirectors")

_BUSINESS_COLUMNS = (
    "identifier",
    "legal_name",
    "legal_type",
    "state",
    "tax_id",
    "founding_date",
    "last_ar_date",
    "restriction_ind",
)


def build_filing_revisions(registry: Registry) -> DataFrame:
    """Return one ``document`` per filing, with its ``origin``.

    Completed incorporations, annual reports, and director and address changes are rebuilt from
    ``history``: their business, offices and parties reflect the registry as of their
    transaction, and everything else stays as filed. A paid or pending filing uses its
    ``repaired`` document if staff made one. All others use the ``stored`` document.
    """
    filings = registry.filings
    is_rebuildable = holds(
        F.expr("status = 'COMPLETED'")
        & is_in("filing_type", FILINGS_WITH_OFFICES + FILINGS_WITH_PARTIES)
    )
    probes = applied(filings.where(is_rebuildable)).selectExpr(
        "id AS filing_id", "filing_type", *SNAPSHOT_KEY
    )
    businesses, offices, parties = run_concurrently(
        registry.spark,
        partial(
            with_business_as_of,
            probes,
            filings,
            registry.businesses_version,
            _BUSINESS_COLUMNS,
        ),
        partial(
            _build_offices_json,
            probes.where(is_in("filing_type", FILINGS_WITH_OFFICES)),
            registry,
        ),
        partial(
            _build_parties_json,
            probes.where(is_in("filing_type", FILINGS_WITH_PARTIES)),
            registry,
        ),
    )
    with_history = (
        filings.where(is_rebuildable)
        .join(businesses.selectExpr("filing_id AS id", "version"), "id", "left")
        .join(offices, "id", "left")
        .join(parties, "id", "left")
    )
    rebuilt = extend(
        parse_json_columns(
            with_history, "filing_json", "filing", filed=MapSchema(VARIANT)
        ),
        origin="IF(version IS NULL, 'stored', 'history')",
        document=F.when(F.col("version").isNull(), F.col("filing_json")).otherwise(
            _rebuild_document()
        ),
    )
    is_repaired = "status IN ('PAID', 'PENDING') AND tech_correction_json != ''"
    other_filings = extend(
        filings.where(~is_rebuildable),
        origin=f"IF({is_repaired}, 'repaired', 'stored')",
        document=f"IF({is_repaired}, tech_correction_json, filing_json)",
    )
    output_cols = (
        "id AS filing_id",
        "business_id",
        "filing_type",
        "status",
        "origin",
        "document",
    )
    return union(
        rebuilt.selectExpr(*output_cols), other_filings.selectExpr(*output_cols)
    )


def _to_document_address(address_col: str) -> Column:
    """Rename the fields of an address struct from table column names to document keys."""
    return F.when(
        F.expr(f"{address_col} IS NOT NULL"),
        make_struct(
            **{
                key: f"{address_col}.{name}"
                for name, key in ADDRESS_FIELD_MAPPING.items()
            }
        ),
    )


def _build_offices_json(probes: DataFrame, registry: Registry) -> DataFrame:
    """Serialise the business's ``offices`` to JSON for each filing ``id``."""
    addresses = offices_as_of(probes, registry, list(ADDRESS_FIELD_MAPPING)).withColumn(
        "address", F.struct(*ADDRESS_FIELD_MAPPING)
    )
    office_struct = make_struct(
        **{
            key: F.max_by(
                _to_document_address("address"),
                F.expr(f"IF(address_type = '{address_type}', id, NULL)"),
            )
            for address_type, key in ADDRESS_KEYS.items()
        }
    )
    return (
        addresses.groupBy("filing_id", "office_type")
        .agg(office_struct.alias("office"))
        .groupBy(F.col("filing_id").alias("id"))
        .agg(
            *named(
                offices="to_json(map_from_entries(sort_array(collect_list(struct(office_type, office)))))"
            )
        )
    )


def _build_parties_json(probes: DataFrame, registry: Registry) -> DataFrame:
    """Serialise ``parties`` to JSON for each filing ``id``: all for an incorporation, otherwise only directors."""
    detail_cols = ["appointment_date", "delivery_address_id", "mailing_address_id"]
    role_cols = ["business_id", "filing_id", "party_type", "email", *detail_cols]
    role_intervals, address_intervals = run_concurrently(
        registry.spark,
        lambda: materialize(
            get_active_role_intervals(registry.party_roles_version, role_cols)
        ),
        lambda: materialize(
            spans(registry.addresses_version, list(ADDRESS_FIELD_MAPPING))
        ),
    )
    # The completing party and the incorporators are attached to the filing itself, not to its business.
    filing_roles = probes.where("filing_type = 'incorporationApplication'").join(
        role_intervals.drop("business_id"), "filing_id"
    )
    roles = union(
        range_join(probes, role_intervals.drop("filing_id"), *SNAPSHOT_KEY),
        filing_roles.where(
            "valid_from <= transaction_id AND transaction_id < valid_to"
        ),
    )
    officer_struct = make_struct(
        id="party_id",
        partyType="party_type",
        firstName=filled("first_name"),
        middleInitial=filled("middle_initial"),
        lastName=filled("last_name"),
        organizationName=filled("organization_name"),
        email=filled("email"),
    )
    included_roles = extend(
        roles.where("filing_type = 'incorporationApplication' OR role = 'director'"),
        officer=officer_struct,
    )
    parties = with_party_addresses(
        aggregate_roles_by_party(
            included_roles, ["filing_id", "transaction_id"], ["officer", *detail_cols]
        ),
        address_intervals,
    )
    party_struct = make_struct(
        officer="officer",
        deliveryAddress=_to_document_address("delivery"),
        mailingAddress=_to_document_address("mailing"),
        appointmentDate="date(appointment_date)",
        roles=F.transform("roles", lambda role: make_struct(roleType=role_label(role))),
    )
    return parties.groupBy(F.col("filing_id").alias("id")).agg(
        F.to_json(F.sort_array(F.collect_list(party_struct))).alias("parties")
    )


def _rebuild_document() -> Column:
    def patch_envelope(key: str, **values: ColumnOrName) -> Column:
        return patch_json_object(
            members(f"filed.{key}"),
            **{name: scalar_to_json(value) for name, value in values.items()},
        )

    def patch_body(key: str, **json_values: ColumnOrName) -> Column:
        is_included = F.expr(
            f"filing_type = '{key}' OR NOT is_variant_null(filed.{key}) AND filed.{key} IS NOT NULL"
        )
        return F.when(
            is_included, patch_json_object(members(f"filed.{key}"), **json_values)
        )

    offices = "coalesce(offices, '{}')"
    parties = "coalesce(parties, '[]')"
    filed_report_date = (
        "try_variant_get(filed.annualReport, '$.annualReportDate', 'string')"
    )
    report_date = scalar_to_json(
        f"coalesce({filed_report_date}, string(date(version.last_ar_date)))"
    )
    filing = patch_json_object(
        "filed",
        header=patch_envelope(
            "header",
            name="filing_type",
            filingId="id",
            status="status",
            effectiveDate=format_iso_timestamp("effective_date"),
        ),
        business=patch_envelope(
            "business",
            identifier="version.identifier",
            legalName="version.legal_name",
            legalType="version.legal_type",
            state="version.state",
            taxId="version.tax_id",
            foundingDate=format_iso_timestamp("version.founding_date"),
            hasRestrictions="version.restriction_ind",
        ),
        incorporationApplication=patch_body(
            "incorporationApplication", offices=offices, parties=parties
        ),
        annualReport=patch_body(
            "annualReport",
            annualReportDate=report_date,
            offices=offices,
            directors=parties,
        ),
        changeOfAddress=patch_body("changeOfAddress", offices=offices),
        changeOfDirectors=patch_body("changeOfDirectors", directors=parties),
    )
    return F.concat(F.lit('{"filing":'), filing, F.lit("}"))
