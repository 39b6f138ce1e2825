"""Resolve notice recipients. Tables are read through ``find``, which looks up rows for a DataFrame of keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FIRM_TYPES
from cartulary.functions.columns import (
    first_matching_label,
    is_in,
    array_or_empty,
    sorted_distinct,
)
from cartulary.functions.documents import ROLE_TYPES_SCHEMA, with_bodies, with_main_body
from cartulary.functions.strict_json import NON_EMPTY_STRING, STRING
from cartulary.operators.primitives.frames import extend, last_row_per_group
from cartulary.session import materialize

LookupFn = Callable[[str, DataFrame], DataFrame]

# Filing types whose documents contain no contact to notify.
FILINGS_WITHOUT_CONTACT = ("annualReport", "changeOfAddress", "changeOfDirectors")

_RECIPIENTS_SCHEMA = {
    "contactPoint": {"email": NON_EMPTY_STRING},
    "parties": [{"officer": {"email": NON_EMPTY_STRING}, "roles": ROLE_TYPES_SCHEMA}],
}
_BUSINESS_SCHEMA = {"business": {"identifier": STRING}}
# Cooperatives are excluded from the contact lookup.
_CONTACT_LOOKUP_KEY_SQL = (
    "IF(startswith(doc.business.identifier, 'CP'), NULL, doc.business.identifier)"
)


def with_filing_recipients(
    notices: DataFrame,
    filings: DataFrame,
    find: LookupFn,
    include_business_contacts: bool,
) -> DataFrame:
    """Add ``recipients`` to the notices (filing_id, notice_type, stage) for the given filings."""
    filings = filings.selectExpr(
        "id AS filing_id", "submitter_id", "submitter_roles", "filing_json"
    )
    submitters = find("registry_users", filings.selectExpr("submitter_id AS id")).where(
        "email != ''"
    )
    routed_notices = extend(
        with_bodies(
            notices.join(filings, "filing_id"), _RECIPIENTS_SCHEMA, _BUSINESS_SCHEMA
        ),
        body="bodies[IF(notice_type = 'correction', 'incorporationApplication', notice_type)]",
        to_contact="""notice_type IN ('alteration', 'changeOfRegistration', 'correction', 'incorporationApplication')
                      OR (notice_type = 'registration' AND stage = 'COMPLETED')""",
        to_roles="""CASE WHEN notice_type = 'dissolution' THEN array('Custodian')
                         WHEN notice_type IN ('incorporationApplication', 'registration') AND stage = 'PAID'
                             THEN array('Completing Party')
                         WHEN notice_type IN ('registration', 'changeOfRegistration')
                             THEN array('Completing Party', 'Proprietor', 'Partner') END""",
        to_submitter="notice_type = 'dissolution' AND contains(submitter_roles, 'staff') IS NOT TRUE",
        listed_as=F.when(
            is_in("notice_type", FILINGS_WITHOUT_CONTACT),
            F.expr(_CONTACT_LOOKUP_KEY_SQL),
        ),
    )
    direct_emails = F.expr(
        "array(IF(to_contact, body.contactPoint.email, NULL), IF(to_submitter, email, NULL))"
    )
    routed_notices = routed_notices.join(
        submitters.selectExpr("id AS submitter_id", "email"), "submitter_id", "left"
    )
    recipients = sorted_distinct(
        F.concat(direct_emails, _party_emails_sql("to_roles"))
    ).alias("recipients")
    routed_notices = routed_notices.select(*notices.columns, recipients, "listed_as")
    return (
        _with_business_contacts(routed_notices, find)
        if include_business_contacts
        else routed_notices.drop("listed_as")
    )


def reminder_recipients(requests: DataFrame, find: LookupFn) -> DataFrame:
    """Return ``identifier`` and ``recipients`` for each ``message_key`` whose ``business_id`` exists."""
    businesses = find("businesses", requests.selectExpr("business_id AS id"))
    matched_requests = requests.join(
        businesses.selectExpr("id AS business_id", "identifier"), "business_id"
    )
    notices = matched_requests.selectExpr(
        "message_key", "identifier", "identifier AS listed_as"
    )
    return _with_business_contacts(
        extend(notices, recipients="array()::array<string>"), find
    )


def name_request_recipients(requests: DataFrame, find: LookupFn) -> DataFrame:
    """Return ``identifier`` and ``recipients`` for each ``message_key`` whose name request (``named``) exists."""
    request_keys = requests.selectExpr("message_key", "named AS nr_number")
    matched_requests = request_keys.join(
        find("name_requests", request_keys.select("nr_number")).select("nr_number"),
        "nr_number",
    )
    notices = matched_requests.selectExpr(
        "message_key", "nr_number AS identifier", "nr_number AS listed_as"
    )
    return _with_business_contacts(
        extend(notices, recipients="array()::array<string>"), find
    )


def applicant_recipients(requests: DataFrame, find: LookupFn) -> DataFrame:
    """Return the applicant's email for each ``message_key`` whose ``filing_id`` exists.

    Filings without an incorporation application fall back to the business contact.
    """
    filings = find("filings", requests.selectExpr("filing_id AS id")).selectExpr(
        "id AS filing_id", "filing_json"
    )
    parsed_filings = with_bodies(
        requests.join(filings, "filing_id"), _RECIPIENTS_SCHEMA, _BUSINESS_SCHEMA
    )
    notices = extend(
        parsed_filings, application="bodies['incorporationApplication']"
    ).selectExpr(
        "message_key",
        "doc.business.identifier",
        "array(application.contactPoint.email) AS recipients",
        f"IF(application IS NULL, {_CONTACT_LOOKUP_KEY_SQL}, NULL) AS listed_as",
    )
    return _with_business_contacts(notices, find)


def founder_recipients(requests: DataFrame, find: LookupFn) -> DataFrame:
    """Return the founding filing's completing party and contact emails for each ``message_key`` with a known business.

    ``named`` holds the business identifier. Only the latest filing of the founding type is used, and only if completed.
    """
    request_keys = requests.selectExpr("message_key", "named AS identifier")
    founding_filing_type = first_matching_label(
        {"registration": is_in("legal_type", FIRM_TYPES)}, "incorporationApplication"
    )
    businesses = last_row_per_group(
        find("businesses", request_keys.select("identifier")), ["identifier"], ["-id"]
    )
    businesses = extend(businesses, business_id="id", filing_type=founding_filing_type)
    businesses = materialize(
        businesses.select("identifier", "business_id", "filing_type")
    )
    candidates = find("filings", businesses.drop("identifier")).dropna(
        subset="filing_date"
    )
    latest_filings = last_row_per_group(
        candidates, ["business_id"], ["filing_date", "status <=> 'COMPLETED'", "id"]
    )
    founding_filings = with_main_body(
        latest_filings.where("status = 'COMPLETED'"), _RECIPIENTS_SCHEMA
    )
    emails = F.array_append(
        _party_emails_sql("array('Completing Party')"), F.col("body.contactPoint.email")
    )
    matched_requests = request_keys.join(businesses, "identifier").join(
        founding_filings.select("business_id", "body"), "business_id", "left"
    )
    return matched_requests.select(
        "message_key", "identifier", sorted_distinct(emails).alias("recipients")
    )


def _party_emails_sql(roles: str):
    return array_or_empty(
        f"filter(body.parties, party -> arrays_overlap(party.roles.roleType, {roles})).officer.email"
    )


def _with_business_contacts(notices: DataFrame, find: LookupFn) -> DataFrame:
    """Add to ``recipients`` the email of the lowest-ID contact whose identifier matches ``listed_as``."""
    notices = materialize(notices)
    contacts = find("registry_contacts", notices.selectExpr("listed_as AS identifier"))
    contact_emails = contacts.groupBy(F.col("identifier").alias("listed_as")).agg(
        F.min_by("email", "id").alias("listed")
    )
    recipients = sorted_distinct("array_append(recipients, nullif(listed, ''))")
    return (
        notices.join(contact_emails, "listed_as", "left")
        .withColumn("recipients", recipients)
        .drop("listed_as", "listed")
    )
