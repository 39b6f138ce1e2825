"""Pre-payment processing of submissions: routing, effective dates and fees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import (
    COMPANY_TYPES,
    CORPORATION_TYPES,
    FIRM_TYPES,
    FOUNDING_FILING_TYPES,
    ORDER_FILING_TYPES,
    CUTOVER_DATE,
)
from cartulary.functions.columns import (
    first_matching_label,
    holds,
    lookup,
    named,
    is_not_in,
    is_in,
)
from cartulary.functions.dates import from_local_time, to_local_date
from cartulary.functions.documents import (
    ordered_legal_filing_keys,
    with_bodies,
    with_document,
)
from cartulary.functions.names import submitted_by_staff
from cartulary.functions.strict_json import (
    DATE,
    NON_EMPTY_STRING,
    BOOLEAN,
    INTEGER,
    STRING,
    TIMESTAMP,
)
from cartulary.operators.businesses import allowed_filing_types
from cartulary.operators.primitives.frames import extend
from cartulary.sources.registry import Registry

REJECTION_REASONS = ("unreadable", "no_business", "frozen", "inactive", "staff_only")
FILINGS_ALLOWED_WHEN_INACTIVE = (*ORDER_FILING_TYPES, "restoration")
STAFF_ONLY_FILINGS = (*ORDER_FILING_TYPES, "conversion", "correction", "restoration")

# Fee codes by legal filing and legal type. A director change with no appointments or cessations is free.
FEE_CODES = {
    "affidavit": {"CP": "AFDVT"},
    "alteration": {"BC": "ALTER", "BEN": "ALTER"},
    "annualReport": {"CP": "OTANN", "BEN": "BCANN"},
    "changeOfAddress": {"CP": "OTADD", "BEN": "BCADD"},
    "changeOfDirectors": {"CP": "OTCDR", "BEN": "BCCDR"},
    "changeOfRegistration": dict.fromkeys(FIRM_TYPES, "FMCHANGE"),
    "conversion": dict.fromkeys(FIRM_TYPES, "FMCONV"),
    "correction": {"CP": "CRCTN", "BEN": "CRCTN"},
    "dissolution": dict.fromkeys((*CORPORATION_TYPES, *FIRM_TYPES), "DIS_VOL"),
    "incorporationApplication": {
        "CP": "OTINC",
        **dict.fromkeys(COMPANY_TYPES, "BCINC"),
    },
    "registration": dict.fromkeys(FIRM_TYPES, "FRREG"),
    "specialResolution": {"CP": "SPRLN"},
    "transition": {"BC": "TRANS", "BEN": "TRANS"},
}
FREE_DIRECTOR_CHANGE_CODES = {"CP": "OTFDR", "BEN": "BCFDR"}
ORDER_FEE_CODE = "NOFEE"


def route_submissions(submissions: DataFrame, registry: Registry) -> DataFrame:
    """Add each submission's ``submitted_type`` and ``outcome`` (a rejection reason or a processing route).

    Drafts and filings dated before the business was migrated to the registry skip validation. A
    pre-migration legacy filing is already included in the migration, so it gets the epoch filing's
    transaction ID as ``marker_transaction_id``. ``is_unlinked`` flags legacy filings with no legacy event ID.
    """
    epoch_markers = (
        registry.filings.where("status = 'EPOCH'")
        .groupBy("business_id")
        .agg(
            *named(
                markers="count(*)",
                taken_over_at="max(filing_date)",
                marker="max(transaction_id)",
            )
        )
        .where("markers = 1")
    )
    businesses = registry.businesses.selectExpr(
        "id AS business_id", "struct(state, admin_freeze) AS business"
    )
    header_schema = {
        "name": NON_EMPTY_STRING,
        "date": DATE,
        "source": STRING,
        "legacyIds": [INTEGER],
    }
    parsed = with_document(submissions, {"header": header_schema})
    enriched = parsed.join(businesses, "business_id", "left").join(
        epoch_markers, "business_id", "left"
    )
    outcome_conditions = {
        "unreadable": "doc.header.name IS NULL",
        "no_business": F.expr("business IS NULL")
        & is_not_in("doc.header.name", FOUNDING_FILING_TYPES),
        "frozen": "business.admin_freeze",
        "inactive": F.expr("business IS NOT NULL AND NOT business.state <=> 'ACTIVE'")
        & is_not_in("doc.header.name", FILINGS_ALLOWED_WHEN_INACTIVE),
        "staff_only": is_in("doc.header.name", STAFF_ONLY_FILINGS)
        & ~submitted_by_staff(),
        "draft": "status = 'DRAFT'",
        "pre_epoch": "doc.header.date < taken_over_at",
        "historical": f"doc.header.source = 'LEGACY' AND doc.header.date < DATE '{CUTOVER_DATE}'",
    }
    routed = extend(
        enriched,
        submitted_type="doc.header.name",
        outcome=first_matching_label(outcome_conditions, "to_validate"),
    )
    first_event_id_sql = "coalesce(legacy_event_id, array_min(doc.header.legacyIds))"
    return routed.selectExpr(
        *submissions.columns,
        "submitted_type",
        "outcome",
        "IF(outcome = 'pre_epoch' AND doc.header.source = 'LEGACY', marker, NULL) AS marker_transaction_id",
        f"doc.header.source <=> 'LEGACY' AND {first_event_id_sql} IS NULL AS is_unlinked",
    )


def find_forbidden_submissions(
    submissions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return submissions whose business is ``frozen`` or whose filing type is ``not_allowed``."""
    with_restoration_json = extend(
        submissions, filing_json="IF(filing_type = 'restoration', filing_json, NULL)"
    )
    enriched = extend(
        with_document(
            with_restoration_json, {"restoration": {"type": NON_EMPTY_STRING}}
        ),
        actor=first_matching_label({"staff": submitted_by_staff()}, "user"),
        asked="coalesce(doc.restoration.type, filing_type)",
    ).join(
        businesses.selectExpr(
            "id AS business_id", "state", "legal_type", "admin_freeze"
        ),
        "business_id",
    )
    reasons = {
        "frozen": "admin_freeze",
        "not_allowed": ~holds(F.array_contains(allowed_filing_types(), F.col("asked"))),
    }
    labeled = enriched.select(
        *named(
            filing_id="id",
            business_id="business_id",
            actor="actor",
            filing_type="asked",
            reason=first_matching_label(reasons),
        )
    )
    return labeled.dropna(subset="reason")


def effective_dates(submissions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each submission's requested and actual effective time. The actual time is never before payment.

    Address changes are deferred to the next local midnight, except for cooperatives.
    """
    deferral_flags = businesses.selectExpr(
        "id AS business_id", "NOT legal_type <=> 'CP' AS waits_for_midnight"
    )
    parsed = with_document(
        submissions,
        {"header": {"effectiveDate": TIMESTAMP, "futureEffectiveDate": TIMESTAMP}},
    )
    future_effective_date = F.when(
        is_in("filing_type", FOUNDING_FILING_TYPES),
        F.col("doc.header.futureEffectiveDate"),
    )
    requested_date = F.when(
        F.expr("filing_type = 'changeOfAddress' AND waits_for_midnight"),
        from_local_time(F.date_add(to_local_date("filing_date"), 1)),
    ).otherwise(
        F.coalesce(future_effective_date, "doc.header.effectiveDate", "filing_date")
    )
    return extend(
        parsed.join(deferral_flags, "business_id", "left"), requested=requested_date
    ).selectExpr(
        "id AS filing_id",
        "requested",
        "IF(payment_completion_date > requested, payment_completion_date, requested) AS on_completion",
        "(requested > payment_completion_date) IS TRUE AS future_effective",
    )


def fee_lines(submissions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the fee code to invoice per legal filing.

    For a correction or an order, the submission's other legal filings are not billed.
    """
    body_schema = {
        "nameRequest": {"legalType": STRING},
        "directors": [{"actions": [NON_EMPTY_STRING]}],
    }
    parsed = with_bodies(
        submissions,
        body_schema,
        {"header": {"priority": BOOLEAN, "waiveFees": BOOLEAN}},
    )
    is_order = is_in("filing_type", ORDER_FILING_TYPES)
    billable_filings = (
        F.when(F.expr("bodies['correction'] IS NOT NULL"), F.lit(["correction"]))
        .when(
            is_order,
            F.array_intersect(F.array("filing_type"), ordered_legal_filing_keys()),
        )
        .otherwise(
            F.array_except(ordered_legal_filing_keys(), F.lit(list(ORDER_FILING_TYPES)))
        )
    )
    line_items = parsed.select(
        "business_id",
        "filing_type",
        "doc.header",
        *named(
            filing_id="id",
            legal_filing=F.explode(billable_filings),
            requested_type="bodies[filing_type].nameRequest.legalType",
            changes_board="""exists(bodies['changeOfDirectors'].directors, director ->
                exists(director.actions, action -> action NOT IN ('nameChanged', 'addressChanged')))""",
        ),
    ).join(
        businesses.selectExpr("id AS business_id", "legal_type"), "business_id", "left"
    )

    legal_type = F.when(
        is_in("filing_type", FOUNDING_FILING_TYPES), F.col("requested_type")
    ).otherwise(F.col("legal_type"))
    is_free = F.expr("legal_filing = 'changeOfDirectors' AND changes_board IS NOT TRUE")
    codes_by_key = {
        f"{filing}/{type_code}": code
        for filing, by_type in FEE_CODES.items()
        for type_code, code in by_type.items()
    }
    fee_code = (
        F.when(is_in("legal_filing", ORDER_FILING_TYPES), ORDER_FEE_CODE)
        .when(is_free, lookup(FREE_DIRECTOR_CHANGE_CODES, legal_type))
        .otherwise(
            lookup(codes_by_key, F.concat("legal_filing", F.lit("/"), legal_type))
        )
    )
    supports_fee_options = is_not_in(
        "legal_filing", (*ORDER_FILING_TYPES, "incorporationApplication")
    )
    is_bundled_with_report = holds(
        "filing_type = 'annualReport' AND legal_filing IN ('changeOfAddress', 'changeOfDirectors')"
    )
    return line_items.select(
        "filing_id",
        "legal_filing",
        *named(
            fee_code=fee_code,
            priority=holds("header.priority")
            & supports_fee_options
            & ~is_bundled_with_report,
            waive_fees=holds("header.waiveFees") & supports_fee_options,
        ),
    ).dropna(subset="fee_code")
