"""Validation rules for routine filings: annual reports, offices, directors, names, resolutions and orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import HOME_COUNTRY, HOME_REGION, ORDER_FILING_TYPES
from cartulary.functions import dates
from cartulary.functions.columns import (
    is_distinct_from,
    first_matching_label,
    named,
    is_in,
)
from cartulary.functions.documents import (
    ADDRESS_KEYS,
    NAME_REQUEST_SCHEMA,
    explode_addresses,
    legal_filings,
)
from cartulary.functions.names import country_code
from cartulary.functions.strict_json import (
    DATE,
    NON_EMPTY_STRING,
    STRING,
    TIMESTAMP,
    TIMESTAMP_WITH_TEXT,
    MapSchema,
)
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.validation.rules import evaluate_rules
from cartulary.session import materialize
from cartulary.sources.registry import Registry

FIRM_OFFICE_FILINGS = ("registration", "changeOfRegistration")
FILINGS_WITH_COURT_ORDER = (
    "alteration",
    "dissolution",
    "registration",
    "changeOfRegistration",
)

_ADDRESS_LOCATION_SCHEMA = dict.fromkeys(
    ADDRESS_KEYS.values(), {"addressRegion": STRING, "addressCountry": STRING}
)


def check_annual_reports(
    submissions: DataFrame, businesses: DataFrame, today: date
) -> DataFrame:
    """Validate annual report dates against the business's reporting window, returning the first violation per report."""
    body_schema = {"annualReportDate": DATE, "annualGeneralMeetingDate": DATE}
    reports = legal_filings(
        submissions, body_schema, ["annualReport"], {"header": {"date": DATE}}
    )
    report_windows = extend(businesses, ar_year=dates.next_report_year()).select(
        *named(
            business_id="id",
            holds_meetings="legal_type IN ('CP', 'XP')",
            opens=dates.report_window_start("ar_year"),
            closes=dates.report_window_end("ar_year"),
        )
    )
    rules = {
        "date_missing": "body.annualReportDate IS NULL",
        "date_future": f"body.annualReportDate > DATE '{today}'",
        "before_window": "body.annualReportDate < opens",
        "after_window": "body.annualReportDate > closes",
        "submission_date_missing": "holds_meetings AND doc.header.date IS NULL",
        "agm_missing": """holds_meetings AND year(body.annualReportDate) = year(doc.header.date)
                          AND body.annualGeneralMeetingDate IS NULL""",
    }
    return (
        reports.join(report_windows, "business_id")
        .select(*named(filing_id="id", rule=first_matching_label(rules)))
        .dropna()
    )


def check_offices(submissions: DataFrame) -> DataFrame:
    """Flag office addresses outside the home province or country. Firms' mailing addresses are exempt."""
    filing_types = ("changeOfAddress", "incorporationApplication", *FIRM_OFFICE_FILINGS)
    filings = legal_filings(
        submissions, {"offices": MapSchema(_ADDRESS_LOCATION_SCHEMA)}, filing_types
    )
    offices = filings.selectExpr(
        "id", "legal_filing", "explode(body.offices) AS (office_type, office)"
    )
    addresses_to_check = offices.select("*", explode_addresses("office")).where(
        ~is_in("legal_filing", FIRM_OFFICE_FILINGS)
        | F.expr("office_type = 'businessOffice' AND address_type = 'delivery'")
    )
    rules = {
        "region": is_distinct_from("address.addressRegion", F.lit(HOME_REGION)),
        "country": is_distinct_from(
            country_code("address.addressCountry"), F.lit(HOME_COUNTRY)
        ),
    }
    return evaluate_rules(
        addresses_to_check, rules, "legal_filing", "office_type", "address_key"
    )


def check_director_changes(
    submissions: DataFrame, registry: Registry, now: datetime
) -> DataFrame:
    """Flag director changes with an unknown country or an invalid effective date.

    The effective date is required and cannot be in the future, before the founding date or before
    the last director change.
    """
    changes = legal_filings(
        submissions,
        {"directors": [_ADDRESS_LOCATION_SCHEMA]},
        ["changeOfDirectors"],
        {"header": {"effectiveDate": TIMESTAMP}},
    )
    founding_dates = registry.businesses.selectExpr(
        "id AS business_id", "founding_date"
    )
    changes = changes.selectExpr(
        "id", "business_id", "body.directors", "doc.header.effectiveDate AS effective"
    )
    changes = materialize(changes.join(founding_dates, "business_id"))

    completed_filings = registry.filings.where("status = 'COMPLETED'")
    bundled_changes = legal_filings(
        completed_filings.where("NOT filing_type <=> 'changeOfDirectors'"),
        {},
        ["changeOfDirectors"],
    )
    prior_changes = union(
        completed_filings.where("filing_type = 'changeOfDirectors'"), bundled_changes
    )
    last_changes = last_row_per_group(
        prior_changes, ["business_id"], ["filing_date", "id"]
    ).select("business_id", "effective_date")
    rules = {
        "effective_missing": "effective IS NULL",
        "effective_future": F.col("effective") > F.lit(now),
        "before_founding": dates.to_local_date("effective")
        < dates.to_local_date("founding_date"),
        "before_last_change": dates.to_local_date("effective")
        < dates.to_local_date("effective_date"),
    }
    country_violations = (
        changes.selectExpr("id", "posexplode(directors) AS (position, director)")
        .select("id", "position", explode_addresses("director"))
        .where(country_code("address.addressCountry").isNull())
        .selectExpr(
            "id AS filing_id",
            "'country' AS rule",
            "concat('directors/', position, '/', address_key) AS path",
        )
    )
    date_violations = evaluate_rules(
        changes.join(last_changes, "business_id", "left"), rules
    )
    return union(country_violations, extend(date_violations, path="'header'"))


def check_name_changes(submissions: DataFrame) -> DataFrame:
    """Flag name changes that are missing the new legal name."""
    changes = legal_filings(
        submissions,
        {"legalName": NON_EMPTY_STRING, "nameRequest": NAME_REQUEST_SCHEMA},
        ["changeOfName"],
    )
    return evaluate_rules(
        changes,
        {
            "name_missing": "coalesce(body.nameRequest.legalName, body.legalName) IS NULL"
        },
    )


def check_resolutions(
    submissions: DataFrame, businesses: DataFrame, today: date
) -> DataFrame:
    """Flag special resolutions with missing text, signatory or dates, or whose dates are out of order."""
    body_schema = {
        "resolution": NON_EMPTY_STRING,
        "resolutionDate": DATE,
        "signingDate": DATE,
        "signatory": {"givenName": NON_EMPTY_STRING, "familyName": NON_EMPTY_STRING},
    }
    resolutions = legal_filings(submissions, body_schema, ["specialResolution"])
    rules = {
        "text_missing": "body.resolution IS NULL",
        "given_name_missing": "body.signatory.givenName IS NULL",
        "family_name_missing": "body.signatory.familyName IS NULL",
        "resolution_date_missing": "body.resolutionDate IS NULL",
        "signing_date_missing": "body.signingDate IS NULL",
        "resolution_before_founding": "body.resolutionDate < date(founding_date)",
        "resolution_future": f"body.resolutionDate > DATE '{today}'",
        "signing_future": f"body.signingDate > DATE '{today}'",
        "signed_before_resolution": "body.signingDate < body.resolutionDate",
    }
    return evaluate_rules(
        resolutions.join(
            businesses.selectExpr("id AS business_id", "founding_date"), "business_id"
        ),
        rules,
    )


def check_orders(submissions: DataFrame, now: datetime) -> DataFrame:
    """Validate court orders attached to a filing, and orders and notations filed by staff."""
    order_schema = {
        "fileNumber": NON_EMPTY_STRING,
        "effectOfOrder": NON_EMPTY_STRING,
        "orderDetails": NON_EMPTY_STRING,
        "orderDate": TIMESTAMP_WITH_TEXT,
    }
    filings = legal_filings(
        submissions,
        {**order_schema, "courtOrder": order_schema},
        (*ORDER_FILING_TYPES, *FILINGS_WITH_COURT_ORDER),
    )
    is_attached = is_in("legal_filing", FILINGS_WITH_COURT_ORDER)
    order = F.when(is_attached, F.col("body.courtOrder")).otherwise(
        F.col("body").dropFields("courtOrder")
    )
    rules = {
        "file_number": """IF(attached, (length(ruling.fileNumber) BETWEEN 5 AND 20) IS NOT TRUE,
            legal_filing != 'courtOrder' AND ruling.effectOfOrder = 'planOfArrangement'
            AND ruling.fileNumber IS NULL)""",
        "effect": "ruling.effectOfOrder != 'planOfArrangement'",
        "date_format": "attached AND ruling.orderDate.text IS NOT NULL AND ruling.orderDate.time IS NULL",
        "date_future": F.col("attached")
        & (F.col("ruling.orderDate.time") > F.lit(now)),
        "details": "legal_filing = 'courtOrder' AND ruling.orderDetails IS NULL",
    }
    return evaluate_rules(
        extend(filings, attached=is_attached, ruling=order).where("ruling IS NOT NULL"),
        rules,
        "legal_filing",
    )
