"""Name normalization and match keys for parties, users, companies, roles and countries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartulary.codes import COUNTRY_ALIASES, NUMBERED_NAME_SUFFIX, ROLES
from cartulary.functions.columns import (
    ColumnOrName,
    column,
    filled,
    holds,
    lookup,
    is_in,
)

NAME_COLUMNS = ("organization_name", "first_name", "middle_initial", "last_name")


def trim_and_upper(col: ColumnOrName) -> Column:
    """Trim a string and convert it to uppercase."""
    return F.upper(F.trim(column(col)))


def join_non_empty(*parts: ColumnOrName) -> Column:
    """Join the trimmed, non-empty parts with a space, returning an empty string if there are none."""
    return F.concat_ws(" ", *(filled(F.trim(column(part))) for part in parts))


def name_key(organization_name: ColumnOrName, *personal_names: ColumnOrName) -> Column:
    """Build a party's uppercase match key from its organization name, falling back to its personal names."""
    return F.upper(
        F.coalesce(
            filled(F.trim(column(organization_name))), join_non_empty(*personal_names)
        )
    )


def role_name_key() -> Column:
    """Build the name key for a stored party role."""
    return name_key(*NAME_COLUMNS)


def legacy_name_key() -> Column:
    """Build the name key for a legacy party record."""
    return name_key("text_value", "first_name", "middle_name", "last_name")


def officer_middle_name(officer_col: str) -> Column:
    """Return the middle initial of an officer in a document, falling back to the middle name."""
    return F.coalesce(
        filled(f"trim({officer_col}.middleInitial)"),
        F.expr(f"{officer_col}.middleName"),
    )


def officer_name_key(officer_col: str) -> Column:
    """Build the name key for an officer in a document."""
    return name_key(
        f"{officer_col}.organizationName",
        f"{officer_col}.firstName",
        officer_middle_name(officer_col),
        f"{officer_col}.lastName",
    )


def previous_name_key(officer_col: str) -> Column:
    """Build the name key from a renamed officer's previous name."""
    return F.upper(
        join_non_empty(
            f"{officer_col}.prevFirstName",
            f"{officer_col}.prevMiddleInitial",
            f"{officer_col}.prevLastName",
        )
    )


def role_code(role_type: ColumnOrName) -> Column:
    """The stored role for a label such as ``Completing Party``; null if there is none."""
    code = F.translate(F.lower(column(role_type)), " ", "_")
    return F.when(is_in(code, ROLES), code)


def role_label(role: ColumnOrName) -> Column:
    """Convert a stored role code to the label used in documents."""
    return F.initcap(F.translate(column(role), "_", " "))


def numbered_name(identifier: ColumnOrName) -> Column:
    """Derive the default name of a numbered company from its identifier."""
    return F.concat(F.substr(column(identifier), F.lit(3)), F.lit(NUMBERED_NAME_SUFFIX))


def corporation_number(identifier: ColumnOrName) -> Column:
    """Convert a business identifier to its key in the legacy system."""
    return F.regexp_replace(column(identifier), "^BC", "")


def country_code(country: ColumnOrName) -> Column:
    """Normalize a case-insensitive country code or name to its two-letter code, or null if unknown."""
    code_by_alias = {
        alias.upper(): code
        for code, aliases in COUNTRY_ALIASES.items()
        for alias in (code, *aliases)
    }
    return lookup(code_by_alias, trim_and_upper(country))


def user_display_name() -> Column:
    """Return a user's full name, falling back to the username without its identity-provider prefix or suffix."""
    return F.expr("""
        CASE WHEN firstname != '' OR lastname != '' THEN trim(concat_ws(' ', firstname, lastname))
             WHEN startswith(username, 'idir') THEN substr(username, 6)
             WHEN endswith(username, 'idir') THEN left(username, length(username) - 5)
             WHEN username != '' AND NOT startswith(username, 'bcsc') THEN username
        END""")


def submitted_by_staff() -> Column:
    """Check whether a filing was submitted by staff or by the system."""
    return holds(
        "contains(submitter_roles, 'staff') OR contains(submitter_roles, 'system')"
    )
