"""Normalise and match the parties listed in filings, and merge them into a firm's owners.

Operators here and in ``directors`` emit *role changes*. A change identifies its role by ``origin``
(``role:ID`` for an existing role, otherwise where it was first listed) and is ordered by
``effective_date``, ``filing_id`` and ``position``. In its other columns, null means unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FILING_ROLES, OWNER_ROLES
from cartulary.functions.columns import (
    first_matching_label,
    holds,
    named,
    is_in,
    make_struct,
)
from cartulary.functions.documents import (
    OFFICER_SCHEMA,
    PARTY_SCHEMA,
    ROLE_TYPES_SCHEMA,
    prefilter_by_keys,
    to_stored_address,
    with_main_body,
)
from cartulary.functions.names import (
    join_non_empty,
    officer_middle_name,
    officer_name_key,
    role_code,
    role_name_key,
    trim_and_upper,
)
from cartulary.operators.parties import get_current_role_holders
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.primitives.ordered import running_count, scan
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.operators.replay.businesses import APPLY_ORDER
from cartulary.session import materialize
from cartulary.sources.registry import Registry

OWNER_LIST_FILINGS = ("changeOfRegistration", "conversion")
CHANGE_ORDER = (*APPLY_ORDER, "position")


def to_party_struct(party_col: str) -> Column:
    """Convert a filed party to a struct of its ``officer`` and two addresses, using the table column names."""
    officer = f"{party_col}.officer"
    officer_struct = make_struct(
        party_type=f"coalesce({officer}.partyType, 'person')",
        first_name=trim_and_upper(f"{officer}.firstName"),
        middle_initial=trim_and_upper(officer_middle_name(officer)),
        last_name=trim_and_upper(f"{officer}.lastName"),
        organization_name=trim_and_upper(f"{officer}.organizationName"),
        identifier=f"{officer}.identifier",
        email=f"{officer}.email",
    )
    return make_struct(
        officer=officer_struct,
        delivery=to_stored_address(f"{party_col}.deliveryAddress"),
        mailing=to_stored_address(f"{party_col}.mailingAddress"),
    )


def get_initial_roles(registry: Registry, *roles: str) -> DataFrame:
    """Return the current holders of the given roles, with their ``origin`` and ``name`` key."""
    return extend(
        get_current_role_holders(registry, *roles),
        origin="concat('role:', id)",
        name=role_name_key(),
    ).drop("filing_id")


def resolve_filed_parties(
    batch: DataFrame, party_roles_version: DataFrame
) -> DataFrame:
    """Return one normalised row per filed party and role, matched to an existing party by business and name."""
    parsed = with_main_body(
        prefilter_by_keys(batch, ["parties"]),
        {"parties": [{"officer": OFFICER_SCHEMA, "roles": ROLE_TYPES_SCHEMA}]},
    )
    parties = extend(
        parsed.selectExpr(
            "id AS filing_id",
            "business_id",
            "posexplode(body.parties) AS (party_position, party)",
        ),
        name=officer_name_key("party.officer"),
        is_organization=join_non_empty("party.officer.organizationName") != "",
        is_person=join_non_empty(
            "party.officer.firstName",
            officer_middle_name("party.officer"),
            "party.officer.lastName",
        )
        != "",
    )
    existing_parties = (
        get_current_versions(party_roles_version)
        .groupBy("business_id", role_name_key().alias("name"))
        .agg(F.min_by("party_id", "id").alias("party_id"))
        .where("name != ''")
    )
    roles = parties.join(existing_parties, ["business_id", "name"], "left").selectExpr(
        "*", "posexplode(party.roles) AS (role_position, listed)"
    )
    return extend(roles, role=role_code("listed.roleType")).select(
        "filing_id",
        "party_position",
        "role_position",
        "name",
        "role",
        *named(
            attached_to=first_matching_label(
                {"filing": is_in("role", FILING_ROLES)}, "business"
            ),
            inconsistent=holds(
                """CASE party.officer.partyType WHEN 'person' THEN is_organization OR NOT is_person
                                       WHEN 'organization' THEN is_person OR NOT is_organization END"""
            ),
        ),
        "party_id",
    )


def extract_role_appointments(batch: DataFrame) -> DataFrame:
    """Return one appointment role change per party and recognised role in each filing's main body."""
    parsed = with_main_body(
        prefilter_by_keys(batch, ["parties"]), {"parties": [PARTY_SCHEMA]}
    )
    parties = parsed.selectExpr(
        "id AS filing_id",
        "filing_type",
        "business_id",
        "effective_date",
        "posexplode(body.parties) AS (position, entry)",
    )
    roles = parties.selectExpr(
        "*", "posexplode(entry.roles) AS (role_position, listed)"
    )
    return (
        extend(
            roles,
            origin="concat_ws(':', 'party', filing_id, position, role_position)",
            role=role_code("listed.roleType"),
            appointment_date="coalesce(timestamp(listed.appointmentDate), effective_date)",
            cessation_date="timestamp(NULL)",
            party=to_party_struct("entry"),
        )
        .drop("entry", "listed", "role_position")
        .dropna(subset="role")
    )


def compute_owner_changes(
    batch: DataFrame, initial_owners: DataFrame, last_name_only: bool = False
) -> DataFrame:
    """Compute the role changes from applying filed party lists to each firm's ``initial_owners``.

    Each list is a full snapshot: it ceases owners whose party id is missing, updates those present,
    and adds entries without an id. An added owner has no id to match on, so the next list ceases it.
    """
    owner_filings = batch.where(is_in("filing_type", OWNER_LIST_FILINGS)).dropna(
        subset="business_id"
    )
    parsed = with_main_body(owner_filings, {"parties": [PARTY_SCHEMA]}).where(
        "array_size(body.parties) > 0"
    )
    party_lists = materialize(
        parsed.selectExpr(
            "business_id", "id AS filing_id", "effective_date", "body.parties"
        )
    )
    party_lists = materialize(
        scan(party_lists, ["business_id"], APPLY_ORDER, list_no=running_count())
    )
    entries = extend(
        party_lists.selectExpr(
            "* EXCEPT (parties)", "posexplode(parties) AS (position, entry)"
        ),
        party_id="entry.officer.id",
        name=officer_name_key("entry.officer"),
        party=to_party_struct("entry"),
    )
    party_key = ["business_id", "party_id"]
    entries_with_id = entries.where("party_id IS NOT NULL")
    updated = (
        last_row_per_group(entries_with_id, party_key, CHANGE_ORDER)
        if last_name_only
        else entries_with_id
    ).join(initial_owners.select(*party_key, "origin"), party_key)

    owner_role = "get(filter(entry.roles, role -> role.roleType IN ('Proprietor', 'Partner')), 0)"
    added = extend(
        entries.where(f"party_id IS NULL AND {owner_role} IS NOT NULL"),
        origin="concat_ws(':', 'filing', filing_id, position)",
        role=f"lower({owner_role}.roleType)",
        appointment_date=f"coalesce(timestamp({owner_role}.appointmentDate), effective_date)",
    )
    first_omissions = union(
        initial_owners.join(
            _find_first_omissions(entries_with_id), party_key, "left"
        ).selectExpr("business_id", "origin", "coalesce(omitted_from, 1) AS list_no"),
        added.selectExpr("business_id", "origin", "list_no + 1 AS list_no"),
    )
    ceased = extend(
        first_omissions.join(party_lists.drop("parties"), ["business_id", "list_no"]),
        cessation_date="effective_date",
        ceased_by="filing_id",
    )
    return union(updated, added, ceased).drop("entry", "list_no", "party_id")


def final_owners(batch: DataFrame, registry: Registry) -> DataFrame:
    """Return the final state of each initial or added proprietor and partner, with any filing that ceased it."""
    initial_owners = materialize(
        get_initial_roles(registry, *OWNER_ROLES).select(
            "origin", "business_id", "party_id", "role", "name"
        )
    )
    latest_name = f"max_by(name, struct({', '.join(CHANGE_ORDER)})) FILTER (WHERE name IS NOT NULL)"
    return (
        union(
            initial_owners,
            compute_owner_changes(batch, initial_owners, last_name_only=True),
        )
        .groupBy("origin", "business_id")
        .agg(
            *named(
                party_id="max(party_id)",
                role="max(role)",
                name=latest_name,
                ceased_by="max(ceased_by)",
            )
        )
    )


def _find_first_omissions(entries: DataFrame) -> DataFrame:
    """Find the first list that omits each party. Only list 1 or a list right after an appearance can qualify."""
    return (
        entries.selectExpr(
            "business_id",
            "party_id",
            "stack(3, list_no, true, list_no + 1, false, 1L, false) AS (list, listed)",
        )
        .groupBy("business_id", "party_id", "list")
        .agg(F.bool_or("listed").alias("listed"))
        .where("NOT listed")
        .groupBy("business_id", "party_id")
        .agg(F.min("list").alias("omitted_from"))
    )
