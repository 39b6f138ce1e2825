"""Business lookups and summaries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import (
    CORPORATION_TYPES,
    FIRM_TYPES,
    OPEN_STATUSES,
    ORDER_FILING_TYPES,
)
from cartulary.functions import dates
from cartulary.functions.columns import (
    all_matching_labels,
    first_matching_label,
    holds,
    lookup,
    named,
    is_in,
)
from cartulary.operators.compliance import firm_compliance
from cartulary.operators.industries import lookup_industries
from cartulary.operators.parties import get_current_role_holders
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.operators.standing import business_standing
from cartulary.sources.registry import Registry

# Display names for legal types, and the governing acts for types that are not companies.
TYPE_DESCRIPTIONS = {
    "BC": "BC Limited Company",
    "BEN": "BC Benefit Company",
    "CC": "BC Community Contribution Company",
    "CP": "BC Cooperative Association",
    "GP": "General Partnership",
    "LLC": "Limited Liability Company",
    "SP": "Sole Proprietorship",
    "ULC": "BC Unlimited Liability Company",
    "XCP": "Extraprovincial Cooperative Association",
}
GOVERNING_ACTS = {
    "CP": "Cooperative Association Act",
    "GP": "Partnership Act",
    "SP": "Partnership Act",
}
DEFAULT_ACT = "Business Corporations Act"

# Filing permissions: each filing type maps to the legal types eligible for it.
ALLOWED_FILINGS_WHEN_ACTIVE = {
    "alteration": ("BC", "BEN", "ULC"),
    "annualReport": ("CP", "BEN"),
    "changeOfAddress": ("CP", "BEN"),
    "changeOfDirectors": ("CP", "BEN"),
    "changeOfRegistration": FIRM_TYPES,
    "dissolution": (*CORPORATION_TYPES, *FIRM_TYPES),
    "incorporationApplication": ("CP", "BC", "BEN"),
    "registration": FIRM_TYPES,
    "specialResolution": ("CP",),
    "transition": ("BC", "BEN"),
}
STAFF_FILINGS_WHEN_ACTIVE = {
    "conversion": (*FIRM_TYPES, "BEN"),
    "correction": ("CP", "BEN"),
    **dict.fromkeys(ORDER_FILING_TYPES, CORPORATION_TYPES),
}
STAFF_FILINGS_WHEN_HISTORICAL = {
    **dict.fromkeys(ORDER_FILING_TYPES, CORPORATION_TYPES),
    "fullRestoration": CORPORATION_TYPES,
    "limitedRestoration": tuple(
        legal_type for legal_type in CORPORATION_TYPES if legal_type != "CP"
    ),
}


def find_businesses(businesses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return businesses that match a row of ``keys``, using its columns (e.g. ``identifier``) as join keys.

    A name can be reused after dissolution, so a search by name excludes dissolved businesses.
    """
    candidates = (
        businesses.where("dissolution_date IS NULL")
        if "legal_name" in keys.columns
        else businesses
    )
    return candidates.join(keys, keys.columns, "left_semi").select(*businesses.columns)


def match_organizations_to_businesses(registry: Registry) -> DataFrame:
    """Match each organization that holds a role to a registered business by identifier, falling back to name."""

    def build_lookup(
        businesses: DataFrame, join_key: str, key_expr: str, output_col: str
    ) -> DataFrame:
        match_expr = "named_struct('candidates', count(*), 'id', min(id), 'legal_name', min_by(legal_name, id))"
        return (
            businesses.where(f"{key_expr} != ''")
            .groupBy(F.expr(key_expr).alias(join_key))
            .agg(F.expr(match_expr).alias(output_col))
        )

    undissolved = registry.businesses.where("dissolution_date IS NULL")
    organizations = (
        get_current_versions(registry.party_roles_version)
        .where("party_type = 'organization'")
        .join(
            build_lookup(
                registry.businesses, "identifier", "identifier", "by_identifier"
            ),
            "identifier",
            "left",
        )
        .join(
            build_lookup(
                undissolved, "organization_name", "upper(legal_name)", "by_name"
            ),
            "organization_name",
            "left",
        )
    )
    match_conditions = {
        "identifier": "by_identifier IS NOT NULL",
        "name": "by_name IS NOT NULL",
    }
    return extend(organizations, best="coalesce(by_identifier, by_name)").select(
        *named(
            role_id="id",
            matched_by=first_matching_label(match_conditions, "none"),
            candidates="coalesce(best.candidates, 0)",
            matched_business_id="best.id",
            legal_name="best.legal_name",
        )
    )


def allowed_filings(businesses: DataFrame) -> DataFrame:
    """Return the filing types allowed for users and staff per business. An admin freeze marks them all as blocked."""
    return extend(businesses, actor="explode(array('user', 'staff'))").select(
        *named(
            business_id="id",
            actor="actor",
            filing_type=F.explode(allowed_filing_types()),
            blocked="admin_freeze IS TRUE",
        )
    )


def allowed_filing_types() -> Column:
    """Return an array of the filing types allowed for a business row's ``state``, ``legal_type`` and ``actor``."""

    def match_rules(rules: dict[str, tuple[str, ...]]) -> Column:
        return all_matching_labels(
            {
                filing_type: is_in("legal_type", types)
                for filing_type, types in rules.items()
            }
        )

    common_types = match_rules(ALLOWED_FILINGS_WHEN_ACTIVE)
    return (
        F.when(F.expr("state = 'ACTIVE' AND actor = 'user'"), common_types)
        .when(
            F.expr("state = 'ACTIVE'"),
            F.concat(common_types, match_rules(STAFF_FILINGS_WHEN_ACTIVE)),
        )
        .when(
            F.expr("state = 'HISTORICAL' AND actor = 'staff'"),
            match_rules(STAFF_FILINGS_WHEN_HISTORICAL),
        )
        .otherwise(F.array())
    )


def identifier_audit(registry: Registry) -> DataFrame:
    """Count the occurrences of each identifier by origin and flag the formats it matches."""
    identifiers = union(
        registry.businesses.selectExpr("'business' AS origin", "identifier"),
        registry.filings.selectExpr("'filing' AS origin", "temp_reg AS identifier"),
        get_current_versions(registry.party_roles_version).selectExpr(
            "'party' AS origin", "identifier"
        ),
    )
    return extend(
        identifiers.dropna()
        .groupBy("origin", "identifier")
        .agg(F.count("*").alias("uses")),
        is_valid=F.col("identifier").rlike(r"^(NR|(CP|XCP|BC|FM)(?!0{7})[0-9]{7}\z)"),
        is_temporary="startswith(identifier, 'T') AND length(identifier) <= 10",
        is_issuable=F.col("identifier").rlike(r"^(CP|FP|FM|TRUST|OT)[0-9]+\z"),
    )


def business_addresses(registry: Registry) -> DataFrame:
    """Return each business's mailing and delivery addresses.

    The order of precedence is registered office, business office, then the business itself. Both
    addresses come from the first source that exists, even if it is missing one of them.
    """
    sources = "array('business', 'businessOffice', 'registeredOffice')"
    precedence = """CASE WHEN office_type IS NULL THEN 0 WHEN office_type = 'businessOffice' THEN 1
                         WHEN office_type = 'registeredOffice' THEN 2 END"""
    top_address_expr = "max(struct(precedence, id, street, city, postal_code))"
    preferred_addresses = (
        extend(
            get_current_versions(registry.addresses_version).dropna(
                subset="business_id"
            ),
            precedence=precedence,
        )
        .groupBy("business_id")
        .agg(
            *named(
                top="max(precedence)",
                mailing=f"{top_address_expr} FILTER (WHERE address_type = 'mailing')",
                delivery=f"{top_address_expr} FILTER (WHERE address_type = 'delivery')",
                office_types="sort_array(collect_set(office_type))",
            )
        )
    )
    return (
        registry.businesses.selectExpr("id AS business_id")
        .join(preferred_addresses, "business_id", "left")
        .selectExpr(
            "business_id",
            f"get({sources}, top) AS address_source",
            *(
                f"IF({address}.precedence = top, {address}.{field}, NULL) AS {address}_{field}"
                for address in ("mailing", "delivery")
                for field in ("street", "city", "postal_code")
            ),
            "coalesce(office_types, array()) AS office_types",
        )
    )


def business_profile(registry: Registry, now: datetime) -> DataFrame:
    """Return one summary row per business: standing, latest changes, last submitter, industry and open filings."""
    filings = registry.filings.dropna(subset="business_id")
    completed = filings.where("status = 'COMPLETED' AND filing_date IS NOT NULL")
    last_filings = (
        last_row_per_group(completed, ["business_id"], ["filing_date", "id"])
        .join(
            registry.registry_users.selectExpr("id AS submitter_id", "username"),
            "submitter_id",
            "left",
        )
        .selectExpr("business_id", "id AS last_filing_id", "username AS last_submitter")
    )
    open_counts = (
        filings.where(is_in("status", OPEN_STATUSES))
        .groupBy("business_id")
        .agg(*named(open="count(*)"))
    )
    director_counts = (
        get_current_role_holders(registry, "director")
        .groupBy("business_id")
        .agg(*named(directors="count(*)"))
    )
    profiles = (
        lookup_industries(
            registry.businesses.withColumnRenamed("id", "business_id"),
            registry.industry_codes,
        )
        .join(last_filings, "business_id", "left")
        .join(open_counts, "business_id", "left")
        .join(director_counts, "business_id", "left")
    )
    return profiles.select(
        "business_id",
        "identifier",
        "legal_name",
        *named(
            good_standing=holds(dates.good_standing_expiry() > F.lit(now)),
            next_ar_year=dates.next_report_year(),
            last_address_change=dates.to_local_date("last_coa_date"),
            last_director_change=dates.to_local_date("last_cod_date"),
            last_filing_id="last_filing_id",
            last_submitter="last_submitter",
            industry_title="class_title",
            industry_examples="coalesce(array_compact(examples), array())",
            directors="coalesce(directors, 0)",
            open_filings="coalesce(open, 0)",
            can_file="state <=> 'ACTIVE' AND admin_freeze IS NOT TRUE",
        ),
    )


def get_business_obligations(registry: Registry, now: datetime) -> DataFrame:
    """Return each business's governing act, standing, compliance warnings and the filing types allowed for users."""
    warnings = (
        firm_compliance(registry)
        .groupBy("business_id")
        .agg(*named(warnings="sort_array(collect_set(warning))"))
    )
    business_details = extend(registry.businesses, actor="'user'").select(
        *named(
            business_id="id",
            type_description=lookup(TYPE_DESCRIPTIONS, "legal_type"),
            governing_act=F.coalesce(
                lookup(GOVERNING_ACTS, "legal_type"), F.lit(DEFAULT_ACT)
            ),
            may_file=F.when(F.col("admin_freeze"), F.array()).otherwise(
                allowed_filing_types()
            ),
        )
    )
    standing = business_standing(registry.businesses, now).select(
        "business_id", "good_standing", "window_start", "window_end"
    )
    joined = business_details.join(standing, "business_id").join(
        warnings, "business_id", "left"
    )
    return extend(joined, warnings="coalesce(warnings, array())")
