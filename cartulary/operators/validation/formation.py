"""Validation rules for business formation: incorporations, share structures and firm registrations."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FIRM_TYPES, HOME_COUNTRY, HOME_REGION
from cartulary.functions.columns import column, is_not_in
from cartulary.functions.documents import (
    COOPERATIVE_FILES_SCHEMA,
    INDUSTRY_SCHEMA,
    NAME_REQUEST_SCHEMA,
    ROLE_TYPES_SCHEMA,
    SHARE_CLASS_SCHEMA,
    legal_filings,
    with_main_body,
)
from cartulary.functions.strict_json import (
    VARIANT,
    DATE,
    NON_EMPTY_STRING,
    STRING,
    TIMESTAMP_WITH_TEXT,
    MapSchema,
    MultiSchema,
)
from cartulary.operators.industries import get_assignable_industries
from cartulary.operators.primitives.frames import extend
from cartulary.operators.validation.rules import (
    role_count_sql,
    evaluate_rules,
    with_name_request,
)
from cartulary.sources.registry import Registry

# Allowed ranges for an incorporation's effective time and a firm's start date, relative to now.
SOONEST_EFFECT = timedelta(minutes=2)
LATEST_EFFECT = timedelta(days=10)
START_MONTHS_BACK, START_DAYS_AHEAD = 24, 90


def check_incorporations(submissions: DataFrame, now: datetime) -> DataFrame:
    """Validate the parties, cooperative documents and effective time of incorporations."""
    mailing_schema = MultiSchema(
        {
            "place": {"addressRegion": STRING, "addressCountry": NON_EMPTY_STRING},
            "fields": MapSchema(VARIANT),
        }
    )
    body_schema = {
        "parties": [{"roles": ROLE_TYPES_SCHEMA, "mailingAddress": mailing_schema}],
        "cooperative": COOPERATIVE_FILES_SCHEMA,
    }
    envelope_schema = {
        "business": {"legalType": STRING},
        "header": {"effectiveDate": TIMESTAMP_WITH_TEXT},
    }
    parsed = with_main_body(
        submissions.where("filing_type = 'incorporationApplication'"),
        body_schema,
        envelope_schema,
    )
    applications = extend(
        parsed.where("body IS NOT NULL"),
        cooperative="doc.business.legalType <=> 'CP'",
        mailing="body.parties.mailingAddress",
        countries="coalesce(array_compact(body.parties.mailingAddress.place.addressCountry), array())",
        effective="doc.header.effectiveDate",
    )
    incorporator_count = role_count_sql("body.parties", "Incorporator")
    is_file_missing = " OR ".join(
        f"body.cooperative.{field} IS NULL" for field in COOPERATIVE_FILES_SCHEMA
    )
    rules = {
        "completing_party": f"{role_count_sql('body.parties', 'Completing Party')} != 1",
        "incorporator": f"IF(cooperative, {incorporator_count} > 0, {incorporator_count} = 0)",
        "directors": f"{role_count_sql('body.parties', 'Director')} < IF(cooperative, 3, 1)",
        "mailing_null": "exists(mailing.fields, fields -> exists(map_values(fields), field -> is_variant_null(field)))",
        "mailing_region": f"cooperative AND array_contains(mailing.place.addressRegion, '{HOME_REGION}') IS NOT TRUE",
        "mailing_country": f"cooperative AND 2 * size(array_remove(countries, '{HOME_COUNTRY}')) >= size(countries)",
        "documents": f"cooperative AND ({is_file_missing})",
        "effective_format": "effective.text IS NOT NULL AND effective.time IS NULL",
        "effective_soon": F.col("effective.time") < F.lit(now + SOONEST_EFFECT),
        "effective_far": F.col("effective.time") > F.lit(now + LATEST_EFFECT),
    }
    return evaluate_rules(applications, rules)


def check_share_structures(
    submissions: DataFrame, incorporated_as: str | None = None
) -> DataFrame:
    """Flag share classes and series with duplicate names, missing values or a maximum above the class limit.

    If ``incorporated_as`` is set, incorporations of any other legal type are skipped.
    """
    body_schema = {"shareStructure": {"shareClasses": [SHARE_CLASS_SCHEMA]}}
    envelope_schema = {"business": {"legalType": STRING}}
    filings = legal_filings(
        submissions,
        body_schema,
        ["incorporationApplication", "alteration"],
        envelope_schema,
    )
    if incorporated_as:
        filings = filings.where(
            f"legal_filing = 'alteration' OR doc.business.legalType = '{incorporated_as}'"
        )
    ordered_entries_sql = """flatten(transform(body.shareStructure.shareClasses, (class, class_position) ->
        transform(sequence(-1, coalesce(array_size(class.series), 0) - 1), series_position ->
            named_struct('class_position', class_position, 'series_position', series_position,
                         'name', IF(series_position < 0, class.name, get(class.series, series_position).name)))))"""
    share_structures = extend(filings, entries=ordered_entries_sql)
    entries = share_structures.selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    ).selectExpr(
        "id",
        "legal_filing",
        "entry.*",
        "array_position(entries.name, entry.name) <= place AS seen_before",
        "get(body.shareStructure.shareClasses, entry.class_position) AS class",
    )
    entries = extend(
        entries,
        is_class="series_position < 0",
        series="get(class.series, series_position)",
    )
    rules = {
        "name_repeated": "name != '' AND seen_before",
        "maximum_missing": """IF(is_class, class.hasMaximumShares AND coalesce(class.maxNumberOfShares, 0) = 0,
                                           series.hasMaximumShares AND coalesce(series.maxNumberOfShares, 0) = 0)""",
        "par_value_missing": "is_class AND class.hasParValue AND coalesce(class.parValue, 0) = 0",
        "currency_missing": "is_class AND class.hasParValue AND coalesce(class.currency, '') = ''",
        "series_exceeds_class": """class.hasMaximumShares AND class.maxNumberOfShares != 0
                                   AND series.hasMaximumShares AND series.maxNumberOfShares != 0
                                   AND series.maxNumberOfShares > class.maxNumberOfShares""",
    }
    return evaluate_rules(
        entries, rules, "legal_filing", "class_position", "series_position"
    )


def check_registrations(
    submissions: DataFrame, registry: Registry, today: date
) -> DataFrame:
    """Validate firm registrations. For a change of registration, only the sections present are checked."""
    body_schema = {
        "nameRequest": NAME_REQUEST_SCHEMA,
        "startDate": DATE,
        "businessType": NON_EMPTY_STRING,
        "business": INDUSTRY_SCHEMA,
        "parties": [{"roles": ROLE_TYPES_SCHEMA}],
    }
    registrations = submissions.where(
        "filing_type IN ('registration', 'changeOfRegistration')"
    )
    parsed = with_main_body(
        registrations, body_schema, {"business": {"legalType": STRING}}
    )
    industry_titles = get_assignable_industries(registry.industry_codes).select(
        "code", "class_title"
    )
    firms = with_name_request(parsed, registry.name_requests, "body.nameRequest")
    firms = extend(
        firms.join(
            industry_titles, F.expr("body.business.naics.naicsCode = code"), "left"
        ),
        is_new="filing_type = 'registration'",
        legal_type="IF(filing_type = 'registration', body.nameRequest.legalType, doc.business.legalType)",
        naics="body.business.naics",
    )
    completing_party_count, proprietor_count, partner_count = (
        role_count_sql("body.parties", role, any_case=True)
        for role in ("Completing Party", "Proprietor", "Partner")
    )
    min_start_date = f"add_months(DATE '{today}', -{START_MONTHS_BACK})"
    max_start_date = f"DATE '{today}' + {START_DAYS_AHEAD}"
    rules = {
        "request_unknown": "(is_new OR body.nameRequest IS NOT NULL) AND request IS NULL",
        "request_not_consumable": "NOT request.consumable",
        "name_mismatch": "request IS NOT NULL AND name_mismatch",
        "industry": "naics.naicsCode IS NOT NULL AND (class_title = naics.naicsDescription) IS NOT TRUE",
        "parties": f"""(is_new OR array_size(body.parties) > 0) AND
            CASE legal_type WHEN 'SP' THEN {completing_party_count} < 1 OR {proprietor_count} < 1
                            WHEN 'GP' THEN {completing_party_count} < 1 OR {partner_count} < 2 END""",
        "business_type": "is_new AND legal_type = 'SP' AND body.businessType IS NULL",
        "start_date": f"is_new AND (body.startDate BETWEEN {min_start_date} AND {max_start_date}) IS NOT TRUE",
    }
    is_invalid_type = F.col("is_new") & is_not_in("legal_type", FIRM_TYPES)
    return evaluate_rules(
        firms,
        {
            "legal_type": is_invalid_type,
            **{
                rule: ~is_invalid_type & column(condition)
                for rule, condition in rules.items()
            },
        },
    )
