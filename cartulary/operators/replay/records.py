"""Convert role and office changes into version table rows, assigning ids to new records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import DELETE, FILING_ROLES, INSERT, UPDATE
from cartulary.functions.columns import named, is_in
from cartulary.functions.names import NAME_COLUMNS
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.primitives.ordered import (
    SlicedWindow,
    latest,
    with_global_row_number,
    running_min,
)
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.operators.replay.offices import OFFICE_ADDRESS_KEY
from cartulary.session import materialize
from cartulary.sources.registry import Registry

# A role's identity columns are immutable; its detail columns can be updated by a filing.
_IDENTITY_COLUMNS = (
    "id",
    "business_id",
    "filing_id",
    "party_id",
    "role",
    "appointment_date",
)
_DETAIL_COLUMNS = (
    *NAME_COLUMNS,
    "party_type",
    "identifier",
    "email",
    "delivery_address_id",
    "mailing_address_id",
)
_ROLE_ID_EXPRS = (
    "id AS role",
    "party_id AS party",
    "greatest(delivery_address_id, mailing_address_id) AS address",
)


class LastIds(NamedTuple):
    """High-water marks of the stored or referenced ids. New ids are allocated above them."""

    transaction: int
    business: int
    role: int
    party: int
    address: int

    @classmethod
    def of(cls, registry: Registry) -> "LastIds":
        """Read the maximum ids from the registry tables."""
        transaction_expr = "transaction_id AS transaction"
        ids = union(
            registry.filings.selectExpr(transaction_expr, "business_id AS business"),
            registry.businesses.selectExpr("id AS business"),
            registry.businesses_version.selectExpr(transaction_expr, "id AS business"),
            registry.party_roles_version.selectExpr(transaction_expr, *_ROLE_ID_EXPRS),
            registry.addresses_version.selectExpr(transaction_expr, "id AS address"),
        )
        return cls(*(max_id or 0 for max_id in ids.groupBy().max(*cls._fields).first()))

    def after(self, staged_roles: DataFrame) -> "LastIds":
        """Return the high-water marks updated with the ids allocated to ``staged_roles``."""
        allocated_ids = staged_roles.selectExpr(*_ROLE_ID_EXPRS)
        max_ids = zip(allocated_ids.columns, allocated_ids.groupBy().max().first())
        return self._replace(
            **{name: max(value or 0, getattr(self, name)) for name, value in max_ids}
        )


def stage_role_changes(changes: DataFrame, last_ids: LastIds) -> DataFrame:
    """Stage each role change as an insert with new ids. The changes must have a ``transaction_id``.

    All roles of one filed party share a party id and addresses. An updated party also gets new address
    rows, because its existing mailing and delivery addresses often point to the same row.
    """
    passthrough_cols = [
        "transaction_id",
        "origin",
        "role",
        "appointment_date",
        "cessation_date",
    ]
    changes = materialize(
        changes.select(
            *passthrough_cols, "business_id", "filing_id", "position", "party"
        )
    )
    numbered = with_global_row_number(
        changes, "serial", ["transaction_id", "position", "origin", "party IS NULL"]
    )
    # Each window partition is a single entry of one filing, so it only holds a few rows.
    entry_key = "IF(party IS NULL, origin, to_json(party))"
    numbered = extend(
        numbered,
        party_no=f"min(serial) OVER (PARTITION BY transaction_id, position, {entry_key})",
    )
    is_filing_role = is_in("role", FILING_ROLES)
    staged_roles = numbered.select(
        *passthrough_cols,
        "party.officer.*",
        *named(
            id=f"{last_ids.role} + serial",
            operation_type=F.lit(INSERT),
            business_id=F.when(~is_filing_role, F.col("business_id")),
            filing_id=F.when(is_filing_role, F.col("filing_id")),
            party_id=f"{last_ids.party} + party_no",
            delivery_address_id=f"IF(party.delivery IS NULL, NULL, {last_ids.address} + 2 * party_no - 1)",
            mailing_address_id=f"IF(party.mailing IS NULL, NULL, {last_ids.address} + 2 * party_no)",
            delivery="IF(serial = party_no, party.delivery, NULL)",
            mailing="IF(serial = party_no, party.mailing, NULL)",
        ),
    )
    return materialize(staged_roles)


def build_role_rows(
    staged_roles: DataFrame, party_roles_version: DataFrame
) -> DataFrame:
    """Build one row per role and transaction, keeping its first identity and forward-filling unchanged details."""
    affected_roles = extend(
        get_current_versions(party_roles_version), origin="concat('role:', id)"
    ).join(staged_roles.select("origin").distinct(), "origin")
    role_history = SlicedWindow(staged_roles, ["origin"], ["id"]).scan(
        union(affected_roles, extend(staged_roles, is_draft="true")),
        first=running_min(f"struct({', '.join(_IDENTITY_COLUMNS)}, transaction_id)"),
        details=latest(
            f"IF(is_draft AND party_type IS NULL, NULL, struct({', '.join(_DETAIL_COLUMNS)}))"
        ),
        cessation_date=latest("cessation_date"),
    )
    return last_row_per_group(
        role_history.where("is_draft"), ["origin", "transaction_id"], ["id"]
    ).selectExpr(
        *(f"first.{name}" for name in _IDENTITY_COLUMNS),
        "transaction_id",
        f"IF(transaction_id = first.transaction_id, {INSERT}, {UPDATE}) AS operation_type",
        "cessation_date",
        "details.*",
    )


def build_party_address_rows(staged_roles: DataFrame) -> DataFrame:
    """Unpivot the delivery and mailing addresses of the staged roles into one row per address."""
    unpivot_expr = "stack(2, delivery_address_id, 'delivery', delivery, mailing_address_id, 'mailing', mailing)"
    addresses = staged_roles.selectExpr(
        "transaction_id",
        "operation_type",
        f"{unpivot_expr} AS (id, address_type, address)",
    )
    return addresses.where("address IS NOT NULL").select("*", "address.*")


def build_office_address_rows(changes: DataFrame, last_id: int) -> DataFrame:
    """Build one row per office address and transaction. ``changes`` is evaluated more than once."""
    new_addresses = (
        changes.where("address_id IS NULL")
        .groupBy(OFFICE_ADDRESS_KEY)
        .agg(F.min("transaction_id").alias("inserted_at"))
    )
    return extend(
        changes.join(
            with_global_row_number(
                new_addresses, "new_id", OFFICE_ADDRESS_KEY, last_id
            ),
            OFFICE_ADDRESS_KEY,
            "left",
        ),
        id="coalesce(address_id, new_id)",
        operation_type=f"IF(address IS NULL, {DELETE}, IF(transaction_id = inserted_at, {INSERT}, {UPDATE}))",
    ).select("*", "address.*")
