"""Find all records related to a set of businesses, for export or deletion."""

from pyspark.sql import DataFrame

from cartulary.operators.primitives.frames import union
from cartulary.session import materialize
from cartulary.sources.registry import Registry


def get_related_ids(registry: Registry, businesses: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct IDs related to the given businesses, keyed by table name.

    A role or address is included in full if any of its versions is related. The IDs are deduplicated
    so that callers can use inner joins, whose skewed partitions Spark splits when one business dominates.
    """
    business_ids = businesses.select("id").distinct()
    business_keys = business_ids.toDF("business_id")
    filing_ids = registry.filings.join(business_keys, "business_id").select("id")
    all_roles = registry.party_roles_version
    roles = union(
        all_roles.join(business_keys, "business_id"),
        all_roles.join(filing_ids.toDF("filing_id"), "filing_id"),
    )
    roles = materialize(roles.select("id").distinct())
    address_ids = union(
        registry.addresses_version.join(business_keys, "business_id").select("id"),
        all_roles.join(roles, "id").selectExpr(
            "explode(array(delivery_address_id, mailing_address_id)) AS id"
        ),
    )
    return {
        "businesses": business_ids,
        "businesses_version": business_ids,
        "filings": filing_ids,
        "party_roles_version": roles,
        "addresses_version": materialize(address_ids.dropna().distinct()),
    }
