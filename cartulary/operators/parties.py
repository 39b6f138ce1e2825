"""Resolve party roles and the links between businesses through ownership and shared directors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import OWNER_ROLES
from cartulary.functions.columns import named
from cartulary.functions.names import role_name_key
from cartulary.operators.primitives.frames import extend
from cartulary.operators.primitives.graph import connected_components, shortest_paths
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.session import materialize
from cartulary.sources.registry import Registry


def get_current_role_holders(registry: Registry, *roles: str) -> DataFrame:
    """Return the current holders of the given roles in a business, excluding those with a cessation date."""
    active_roles = get_current_versions(registry.party_roles_version).where(
        "cessation_date IS NULL AND business_id IS NOT NULL"
    )
    return active_roles.where(F.col("role").isin(*roles))


def get_active_roles_by_date(
    roles: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return one row per role and ``on_date``, from appointment (inclusive) to cessation (exclusive)."""
    return extend(roles, on_date=F.explode(F.lit(list(as_of_dates)))).where(
        "date(appointment_date) <= on_date AND (cessation_date IS NULL OR date(cessation_date) > on_date)"
    )


def aggregate_roles_by_party(
    roles: DataFrame, group_by: Sequence[str], detail_columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and party, with its sorted ``roles`` and the details of its lowest-ID role."""
    grouped = roles.dropna(subset="party_id").groupBy(*group_by, "party_id")
    return grouped.agg(
        F.sort_array(F.collect_set("role")).alias("roles"),
        F.min_by(F.struct(*detail_columns), "id").alias("lowest"),
    ).select(*group_by, "party_id", "roles", "lowest.*")


def party_roster(registry: Registry, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each business's active parties on each date. Mailing addresses of cooperative directors are redacted."""
    roles = get_active_roles_by_date(
        get_current_versions(registry.party_roles_version).withColumn(
            "name", role_name_key()
        ),
        as_of_dates,
    )
    parties = aggregate_roles_by_party(
        roles,
        ["on_date", "business_id"],
        ["name", "delivery_address_id", "mailing_address_id"],
    )
    roster = parties.join(
        registry.businesses.selectExpr("id AS business_id", "legal_type"), "business_id"
    )
    for address_type in ("delivery", "mailing"):
        addresses = get_current_versions(registry.addresses_version).selectExpr(
            f"id AS {address_type}_address_id", f"struct(street) AS {address_type}"
        )
        roster = roster.join(addresses, f"{address_type}_address_id", "left")
    is_coop_director = "legal_type = 'CP' AND array_contains(roles, 'director')"
    return roster.selectExpr(
        "on_date",
        "business_id",
        "party_id",
        "name",
        "roles",
        "delivery.street AS delivery_street",
        f"IF({is_coop_director}, NULL, coalesce(mailing, delivery).street) AS mailing_street",
    )


def resolve_firm_ownership_chains(registry: Registry) -> DataFrame:
    """Return the businesses that own each firm, directly or transitively, flagging circular ownership."""
    owners = (
        registry.businesses.where("identifier != ''")
        .groupBy("identifier")
        .agg(F.min("id").alias("target"))
    )
    ownership_edges = (
        get_current_role_holders(registry, *OWNER_ROLES)
        .where("party_type = 'organization'")
        .join(owners, "identifier")
    )
    paths = shortest_paths(
        ownership_edges.selectExpr("business_id AS source", "target").where(
            "source != target"
        )
    )
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS circular"
    )
    owned_firms = (
        paths.where("distance = 1")
        .selectExpr("source AS target", "true AS is_owned")
        .distinct()
    )
    return (
        paths.where("source != target")
        .join(reverse_paths, ["source", "target"], "left")
        .join(owned_firms, "target", "left")
        .select(
            *named(
                business_id="source",
                owner_id="target",
                distance="distance",
                circular="circular IS NOT NULL",
                is_ultimate="is_owned IS NULL",
            )
        )
    )


def find_shared_director_groups(registry: Registry) -> DataFrame:
    """Group businesses into connected components through shared directors, matched on name and postal code.

    Each business is linked only to the lowest business ID of each of its directors, so a director of
    many businesses adds one edge per directorship rather than one per pair of businesses.
    """
    postal_codes = get_current_versions(registry.addresses_version).selectExpr(
        "id AS delivery_address_id", "upper(replace(postal_code, ' ')) AS postal_code"
    )
    directors = get_current_role_holders(registry, "director").join(
        postal_codes, "delivery_address_id", "left"
    )
    directorships = materialize(
        directors.select("business_id", role_name_key().alias("name"), "postal_code")
    )
    matchable_directorships = directorships.where("name != '' AND postal_code != ''")
    min_business_ids = matchable_directorships.groupBy("name", "postal_code").agg(
        F.min("business_id").alias("b")
    )
    components = connected_components(
        matchable_directorships.join(
            min_business_ids, ["name", "postal_code"]
        ).selectExpr("business_id AS a", "b")
    )
    component_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        *named(others="count(*)")
    )
    return (
        directorships.select("business_id")
        .distinct()
        .join(
            components.selectExpr("node AS business_id", "component"),
            "business_id",
            "left",
        )
        .selectExpr("business_id", "coalesce(component, business_id) AS group_id")
        .join(component_sizes, "group_id", "left")
        .selectExpr("business_id", "group_id", "coalesce(others, 0) + 1 AS group_size")
    )
