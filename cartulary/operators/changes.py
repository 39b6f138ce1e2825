"""Summaries of how businesses changed over time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import DISSOLUTION_FILING_TYPES, OWNER_ROLES
from cartulary.functions.columns import all_matching_labels, holds, named, is_in
from cartulary.functions.dates import to_local_time, newest_first
from cartulary.functions.documents import (
    ADDRESS_FIELD_MAPPING,
    ADDRESSES_SCHEMA,
    INDUSTRY_SCHEMA,
    NAME_REQUEST_SCHEMA,
    OFFICER_SCHEMA,
    ROLE_TYPES_SCHEMA,
    with_main_body,
    with_metadata,
)
from cartulary.functions.names import officer_name_key, role_name_key
from cartulary.functions.strict_json import NON_EMPTY_STRING, STRING, MapSchema
from cartulary.operators.history import offices_as_of, roles_as_of
from cartulary.operators.ledger import previous_completed_filing
from cartulary.operators.parties import aggregate_roles_by_party
from cartulary.operators.primitives.frames import extend
from cartulary.operators.primitives.ordered import SlicedWindow, running_count
from cartulary.operators.primitives.versions import (
    get_current_versions,
    with_business_as_of,
)
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry

STATE_CHANGE_FILINGS = (
    *DISSOLUTION_FILING_TYPES,
    "voluntaryLiquidation",
    "restoration",
    "restorationApplication",
)
NAME_CHANGE_FILINGS = ("alteration", "correction", "changeOfName", "specialResolution")

# Country is excluded because documents and stored rows format it differently.
COMPARED_ADDRESS_FIELDS = (
    "street",
    "street_additional",
    "city",
    "region",
    "postal_code",
)


def business_timeline(registry: Registry) -> DataFrame:
    """Return each business's state, name and legal type changes and amalgamations, numbered newest first."""
    completed = registry.filings.where(
        "status = 'COMPLETED' AND business_id IS NOT NULL"
    ).where(
        is_in(
            "filing_type",
            (*STATE_CHANGE_FILINGS, *NAME_CHANGE_FILINGS, "amalgamationApplication"),
        )
    )
    meta_schema = MapSchema(
        {
            "fromLegalName": NON_EMPTY_STRING,
            "toLegalName": STRING,
            "fromLegalType": STRING,
            "toLegalType": STRING,
        }
    )
    parsed = extend(
        with_metadata(completed, meta_schema),
        renamed="IF(meta[filing_type].fromLegalName IS NOT NULL, meta[filing_type], meta['changeOfName'])",
        altered="meta['alteration']",
    )
    kind_conditions = {
        "state": is_in("filing_type", STATE_CHANGE_FILINGS),
        "amalgamation": "filing_type = 'amalgamationApplication'",
        "name": is_in("filing_type", NAME_CHANGE_FILINGS)
        & F.expr("renamed.fromLegalName IS NOT NULL"),
        "type": "filing_type = 'alteration' AND NOT altered.fromLegalType <=> altered.toLegalType",
    }
    entries = extend(
        extend(parsed, kind=F.explode(all_matching_labels(kind_conditions))),
        from_value="CASE kind WHEN 'name' THEN renamed.fromLegalName WHEN 'type' THEN altered.fromLegalType END",
        to_value="""CASE kind WHEN 'name' THEN renamed.toLegalName WHEN 'type' THEN altered.toLegalType
                              WHEN 'state' THEN filing_type END""",
        has_custodians="kind = 'state' AND filing_type = 'dissolution'",
    )
    custodians = (
        get_current_versions(registry.party_roles_version)
        .where("role = 'custodian' AND business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            *named(
                custodians=F.sort_array(F.collect_set(role_name_key())),
                has_custodians="true",
            )
        )
    )
    window = SlicedWindow(
        completed, ["business_id"], [newest_first("effective_date"), "-id"]
    )
    timeline = window.scan(entries, "kind", entry_no=running_count())
    return timeline.join(custodians, ["business_id", "has_custodians"], "left").select(
        F.col("id").alias("filing_id"),
        "kind",
        "business_id",
        "entry_no",
        to_local_time("filing_date").alias("filed_local"),
        "from_value",
        "to_value",
        *named(custodians="coalesce(custodians, array())"),
    )


def registration_changes(registry: Registry) -> DataFrame:
    """Compare each change of registration with the firm's state as of its previous completed filing."""
    filings = registry.filings
    changes = filings.where(
        "status = 'COMPLETED' AND filing_type = 'changeOfRegistration'"
    )
    firm_filings = filings.join(changes.select("business_id").distinct(), "business_id")
    previous_filings = previous_completed_filing(changes, firm_filings).drop(
        "previous_effective_date"
    )
    schema = {
        "nameRequest": NAME_REQUEST_SCHEMA,
        "business": INDUSTRY_SCHEMA,
        "offices": {"businessOffice": ADDRESSES_SCHEMA},
        "parties": [{"officer": OFFICER_SCHEMA, "roles": ROLE_TYPES_SCHEMA}],
    }
    as_of_keys = materialize(
        previous_filings.join(
            filings.selectExpr("id AS previous_filing_id", "transaction_id"),
            "previous_filing_id",
        )
    )
    bodies, firms, offices, roles = run_concurrently(
        registry.spark,
        partial(
            materialize,
            with_main_body(changes, schema).selectExpr("id AS filing_id", "body"),
        ),
        partial(
            with_business_as_of,
            as_of_keys,
            filings,
            registry.businesses_version,
            ["legal_name", "naics_code"],
        ),
        partial(offices_as_of, as_of_keys, registry, COMPARED_ADDRESS_FIELDS),
        partial(roles_as_of, as_of_keys, registry),
    )
    latest_expr = f"max_by(struct({', '.join(COMPARED_ADDRESS_FIELDS)}), id)"
    addresses = (
        offices.where("office_type = 'businessOffice'")
        .groupBy("filing_id")
        .agg(
            *named(
                **{
                    kind: f"{latest_expr} FILTER (WHERE address_type = '{kind}')"
                    for kind in ("mailing", "delivery")
                }
            )
        )
    )
    joined = (
        firms.join(bodies, "filing_id")
        .join(addresses, "filing_id", "left")
        .join(_count_owner_changes(bodies, roles), "filing_id", "left")
    )
    return joined.select(
        "filing_id",
        "previous_filing_id",
        *named(
            name_changed=holds(
                "body.nameRequest.legalName != coalesce(version.legal_name, '')"
            ),
            industry_changed=holds(
                "body.business.naics.naicsCode != coalesce(version.naics_code, '')"
            ),
            mailing_changed=_address_changed_sql("mailing"),
            delivery_changed=_address_changed_sql("delivery"),
            parties_new="coalesce(new, 0)",
            parties_renamed="coalesce(renamed, 0)",
            parties_ceased="IF(array_size(body.parties) > 0, coalesce(unlisted, 0), 0)",
        ),
    )


def _address_changed_sql(address_type: str) -> str:
    filed_address = f"body.offices.businessOffice.{address_type}Address"
    any_field_changed = " OR ".join(
        f"coalesce({filed_address}.{ADDRESS_FIELD_MAPPING[field]}, '') != coalesce({address_type}.{field}, '')"
        for field in COMPARED_ADDRESS_FIELDS
    )
    return f"{filed_address} IS NOT NULL AND ({address_type} IS NULL OR {any_field_changed})"


def _count_owner_changes(bodies: DataFrame, roles: DataFrame) -> DataFrame:
    """Count the owners in each filing that are ``new`` or ``renamed``, and the stored owners it omits (``unlisted``)."""
    stored_owners = aggregate_roles_by_party(
        roles.where(is_in("role", OWNER_ROLES)), ["filing_id"], ["name"]
    )
    filed_owners = (
        bodies.selectExpr("filing_id", "explode(body.parties) AS party")
        .where("arrays_overlap(party.roles.roleType, array('Proprietor', 'Partner'))")
        .select(
            "filing_id",
            *named(
                party_id="party.officer.id",
                listed_name=officer_name_key("party.officer"),
            ),
        )
    )
    return (
        filed_owners.join(stored_owners, ["filing_id", "party_id"], "full")
        .groupBy("filing_id")
        .agg(
            *named(
                new="count_if(name IS NULL)",
                renamed="count_if(name != listed_name)",
                unlisted="count_if(listed_name IS NULL)",
            )
        )
    )
