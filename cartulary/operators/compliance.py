"""Completeness checks for the stored records of proprietorships and partnerships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FIRM_TYPES, OWNER_ROLES
from cartulary.functions.columns import (
    ColumnOrName,
    all_matching_labels,
    is_null_or_empty,
    named,
    is_in,
)
from cartulary.functions.names import role_name_key
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.sources.registry import Registry

REQUIRED_ADDRESS_FIELDS = ("street", "city", "region", "country", "postal_code")


def get_firm_compliance_facts(registry: Registry) -> DataFrame:
    """Return each firm's business office address IDs and its ``has_office`` and ``too_few_owners`` flags."""
    offices = (
        get_current_versions(registry.addresses_version)
        .where("office_type = 'businessOffice'")
        .groupBy("business_id")
        .agg(
            *named(
                has_office="count(*) > 0",
                mailing_id="max(id) FILTER (WHERE address_type = 'mailing')",
                delivery_id="max(id) FILTER (WHERE address_type = 'delivery')",
            )
        )
    )
    owner_counts = (
        get_current_versions(registry.party_roles_version)
        .where(is_in("role", OWNER_ROLES))
        .groupBy("business_id")
        .agg(
            *named(
                proprietors="count_if(role = 'proprietor')",
                partners="count_if(role = 'partner')",
            )
        )
    )
    firms = (
        _get_firms(registry)
        .join(offices, "business_id", "left")
        .join(owner_counts, "business_id", "left")
    )
    return extend(
        firms,
        too_few_owners="IF(legal_type = 'SP', proprietors >= 1, partners >= 2) IS NOT TRUE",
    )


def firm_compliance(registry: Registry) -> DataFrame:
    """One row per firm and warning about its office, its owners or its completing party."""
    firms = _get_firms(registry)
    roles = get_current_versions(registry.party_roles_version).withColumn(
        "name", role_name_key()
    )
    office_checks = _evaluate_warnings(
        get_firm_compliance_facts(registry),
        {"no_office": "has_office IS NULL", "too_few_owners": "too_few_owners"},
        "IF(has_office, map('office_mailing', mailing_id, 'office_delivery', delivery_id), NULL)",
    )
    missing_identifier = F.expr(
        "legal_type = 'SP' AND party_type = 'organization'"
    ) & is_null_or_empty("identifier")
    owner_checks = _evaluate_warnings(
        roles.where(is_in("role", OWNER_ROLES)).join(firms, "business_id"),
        {"owner_name": "name = ''", "owner_identifier": missing_identifier},
        "map('owner_mailing', mailing_address_id)",
    )
    completing_party_checks = _evaluate_warnings(
        firms.join(
            _get_completing_parties(registry.filings, roles), "business_id", "left"
        ),
        {"no_completing_party": "name IS NULL", "completing_name": "name = ''"},
        "IF(name IS NULL, NULL, map('completing_mailing', mailing_address_id))",
    )

    missing_fields = all_matching_labels(
        {field: is_null_or_empty(field) for field in REQUIRED_ADDRESS_FIELDS}
    )
    addresses = get_current_versions(registry.addresses_version).select(
        *named(address_id="id", gaps=missing_fields)
    )
    address_warnings = (
        "transform(coalesce(gaps, array('absent')), gap -> concat(label, '_', gap))"
    )
    return (
        union(office_checks, owner_checks, completing_party_checks)
        .selectExpr(
            "business_id", "warnings", "explode_outer(addresses) AS (label, address_id)"
        )
        .join(addresses, "address_id", "left")
        .selectExpr(
            "business_id", f"explode(concat(warnings, {address_warnings})) AS warning"
        )
        .dropna(subset="warning")
        .distinct()
    )


def _get_firms(registry: Registry) -> DataFrame:
    return registry.businesses.where(is_in("legal_type", FIRM_TYPES)).selectExpr(
        "id AS business_id", "legal_type"
    )


def _evaluate_warnings(
    df: DataFrame, conditions: dict[str, ColumnOrName], address_map_expr: str
) -> DataFrame:
    """Return the warnings triggered by each row and a map of the address IDs still to validate, keyed by label."""
    return df.select(
        "business_id",
        *named(warnings=all_matching_labels(conditions), addresses=address_map_expr),
    )


def _get_completing_parties(filings: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the completing party of each business's latest record conversion, falling back to its registration."""
    candidates = filings.where(
        "status = 'COMPLETED' AND filing_type IN ('conversion', 'registration')"
    )
    latest = last_row_per_group(
        candidates, ["business_id"], ["filing_type = 'conversion'", "filing_date", "id"]
    )
    parties = last_row_per_group(
        roles.where("role = 'completing_party'"), ["filing_id"], ["-id"]
    )
    return latest.selectExpr("business_id", "id AS filing_id").join(
        parties.select("filing_id", "name", "mailing_address_id"), "filing_id"
    )
