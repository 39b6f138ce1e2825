"""Shared helpers for the validation rule sets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import ColumnOrName, all_matching_labels
from cartulary.operators.name_requests import with_approval_status
from cartulary.operators.primitives.frames import extend


def evaluate_rules(
    df: DataFrame, rules: Mapping[str, ColumnOrName], *location_cols: str
) -> DataFrame:
    """Return one row per violation, with ``filing_id``, the ``location_cols`` and ``rule``.

    A rule is violated when its condition is true.
    """
    return df.select(
        F.col("id").alias("filing_id"),
        *location_cols,
        F.explode(all_matching_labels(rules)).alias("rule"),
    )


def with_name_request(
    df: DataFrame, name_requests: DataFrame, request_col: str
) -> DataFrame:
    """Look up the name request in ``request_col``, adding a ``request`` struct and a ``name_mismatch`` flag."""
    requests = with_approval_status(name_requests).selectExpr(
        "nr_number",
        "struct(request_type_cd AS type, consumable, approved_name) AS request",
    )
    joined = df.join(requests, F.expr(f"{request_col}.nrNumber = nr_number"), "left")
    return extend(
        joined,
        name_mismatch=f"({request_col}.legalName = request.approved_name) IS NOT TRUE",
    )


def role_count_sql(parties_col: str, role_type: str, any_case: bool = False) -> str:
    """Return a SQL expression that counts the roles of ``role_type`` across all parties."""
    role_type_sql, expected_type = (
        ("lower(role.roleType)", role_type.lower())
        if any_case
        else ("role.roleType", role_type)
    )
    roles_sql = f"flatten(array_compact({parties_col}.roles))"
    return f"coalesce(array_size(filter({roles_sql}, role -> {role_type_sql} = '{expected_type}')), 0)"
