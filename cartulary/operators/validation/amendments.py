"""Validation rules for alterations, dissolutions and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FIRM_TYPES, HOME_COUNTRY, HOME_REGION
from cartulary.functions.columns import holds, is_not_in, is_in
from cartulary.functions.documents import (
    ADDRESSES_SCHEMA,
    CORRECTION_SCHEMA,
    NAME_REQUEST_SCHEMA,
    ROLE_TYPES_SCHEMA,
    legal_filings,
)
from cartulary.functions.names import country_code
from cartulary.functions.strict_json import NON_EMPTY_STRING, BOOLEAN, STRING, TIMESTAMP
from cartulary.operators.ledger import with_parent_filing
from cartulary.operators.primitives.frames import filter_by_keys, extend
from cartulary.operators.validation.rules import evaluate_rules, with_name_request
from cartulary.session import materialize
from cartulary.sources.registry import Registry

# Name request types allowed in an alteration, and legal types that can be altered without a name request.
ALTERATION_REQUEST_TYPES = ("CCR", "CCP", "BEC", "BECV")
ALTERABLE_TYPES = ("ULC", "BC", "BEN")

# Legal types whose records must be kept in the province after dissolution.
DISSOLVABLE_CORP_TYPES = ("BC", "BEN", "CCC", "ULC")

# Valid asset and liability statement types for a cooperative's dissolution.
DISSOLUTION_STATEMENTS = (
    "197NoAssetsNoLiabilities",
    "197NoAssetsProvisionsLiabilities",
)


def check_alterations(submissions: DataFrame, name_requests: DataFrame) -> DataFrame:
    """Validate the name, legal types and resolution dates of alterations."""
    rights_schema = {"hasRightsOrRestrictions": BOOLEAN}
    body_schema = {
        "business": {"legalType": STRING},
        "nameRequest": NAME_REQUEST_SCHEMA,
        "shareStructure": {
            "resolutionDates": [STRING],
            "shareClasses": [{**rights_schema, "series": [rights_schema]}],
        },
    }
    alterations = legal_filings(
        submissions,
        body_schema,
        ["alteration"],
        {"business": {"legalType": STRING, "legalName": NON_EMPTY_STRING}},
    )
    rules = {
        "request_unknown": "body.nameRequest.nrNumber IS NOT NULL AND request IS NULL",
        "request_type": F.expr("request IS NOT NULL")
        & is_not_in("request.type", ALTERATION_REQUEST_TYPES),
        "request_not_consumable": "NOT request.consumable",
        "name_mismatch": "request IS NOT NULL AND name_mismatch",
        "legal_type": F.expr("body.nameRequest.nrNumber IS NULL")
        & is_not_in("doc.business.legalType", ALTERABLE_TYPES),
        "name_missing": "body.nameRequest.nrNumber IS NULL AND doc.business.legalName IS NULL",
        "target_type": "NOT body.business.legalType <=> 'BEN'",
        "resolution_date": """coalesce(array_size(body.shareStructure.resolutionDates), 0) = 0
            AND exists(body.shareStructure.shareClasses, class ->
                class.hasRightsOrRestrictions OR array_contains(class.series.hasRightsOrRestrictions, true))""",
    }
    return evaluate_rules(
        with_name_request(alterations, name_requests, "body.nameRequest"), rules
    )


def check_dissolutions(submissions: DataFrame) -> DataFrame:
    """Validate the dissolution type, a cooperative's supporting documents, and the custodian or liquidator."""
    body_schema = {
        **dict.fromkeys(
            (
                "dissolutionType",
                "dissolutionStatementType",
                "affidavitFileKey",
                "affidavitFileName",
            ),
            NON_EMPTY_STRING,
        ),
        "parties": [{"roles": ROLE_TYPES_SCHEMA, **ADDRESSES_SCHEMA}],
    }
    dissolutions = extend(
        legal_filings(
            submissions,
            body_schema,
            ["dissolution"],
            {"business": {"legalType": STRING}, "specialResolution": {}},
        ),
        legal_type="doc.business.legalType",
        keepers="""coalesce(filter(body.parties, party ->
            exists(party.roles, role -> lower(role.roleType) IN ('custodian', 'liquidator'))), array())""",
    )
    is_cooperative = F.expr("legal_type = 'CP'")
    is_corporation = is_in("legal_type", DISSOLVABLE_CORP_TYPES)
    requires_custodian = is_not_in("legal_type", FIRM_TYPES)
    addresses = F.concat("keepers.mailingAddress", "keepers.deliveryAddress")
    in_country = holds(
        F.exists(
            addresses,
            lambda address: country_code(address.addressCountry) == HOME_COUNTRY,
        )
    )
    in_region = holds(
        F.exists(addresses, lambda address: address.addressRegion == HOME_REGION)
    )
    rules = {
        "dissolution_type": F.expr("body.dissolutionType IS NULL")
        | (
            (is_corporation | ~requires_custodian)
            & F.expr("body.dissolutionType != 'voluntary'")
        )
        | (
            is_cooperative
            & F.expr(
                "body.dissolutionType NOT IN ('voluntary', 'voluntaryLiquidation')"
            )
        ),
        "statement_type": is_cooperative
        & is_not_in("body.dissolutionStatementType", DISSOLUTION_STATEMENTS),
        "affidavit": is_cooperative
        & F.expr("body.affidavitFileKey IS NULL OR body.affidavitFileName IS NULL"),
        "resolution": is_cooperative
        & F.expr(
            "body.dissolutionType = 'voluntary' AND doc.specialResolution IS NULL"
        ),
        "keeper_missing": requires_custodian & F.expr("size(keepers) = 0"),
        "keeper_address": requires_custodian
        & F.exists(addresses, lambda address: address.isNull()),
        "keeper_location": (is_cooperative & ~in_country)
        | (is_corporation & ~in_region),
    }
    return evaluate_rules(dissolutions, rules)


def check_corrections(submissions: DataFrame, registry: Registry) -> DataFrame:
    """Validate that each correction targets a correctable filing and makes only permitted changes."""
    incorporation_schema = {
        "nameRequest": NAME_REQUEST_SCHEMA,
        "shareStructure": {"shareClasses": [{"name": STRING}]},
    }
    envelope_schema = {
        "header": {"effectiveDate": TIMESTAMP},
        "incorporationApplication": incorporation_schema,
    }
    corrections = legal_filings(
        submissions, CORRECTION_SCHEMA, ["correction"], envelope_schema
    ).selectExpr(
        "id",
        "business_id",
        "body.correctedFilingId AS target_id",
        "doc.header.effectiveDate AS effective",
        "doc.incorporationApplication AS application",
    )
    corrections = materialize(corrections)
    target_filings = filter_by_keys(
        registry.filings, corrections.selectExpr("target_id AS id")
    )
    targets = with_parent_filing(target_filings, registry.filings).selectExpr(
        "id AS target_id",
        "status = 'COMPLETED' AND NOT parent.status <=> 'COMPLETED' AS correctable",
        "struct(business_id, effective_date) AS target",
    )
    target_applications = legal_filings(
        target_filings,
        {"nameRequest": {"nrNumber": NON_EMPTY_STRING}},
        ["incorporationApplication"],
    )
    joined = corrections.join(targets, "target_id", "left").join(
        target_applications.selectExpr(
            "id AS target_id", "body.nameRequest.nrNumber AS target_request"
        ),
        "target_id",
        "left",
    )
    has_new_request = "target IS NOT NULL AND application.nameRequest.nrNumber != coalesce(target_request, '')"
    rules = {
        "target_invalid": "correctable IS NOT TRUE",
        "target_foreign": "correctable AND NOT business_id <=> target.business_id",
        "shares_empty": """application.shareStructure IS NOT NULL
                           AND coalesce(array_size(application.shareStructure.shareClasses), 0) = 0""",
        "effective_changed": """application IS NOT NULL AND target IS NOT NULL
                                AND effective IS NOT NULL AND NOT effective <=> target.effective_date""",
        "request_not_consumable": f"{has_new_request} AND request.consumable IS NOT TRUE",
        "request_type": f"{has_new_request} AND NOT application.nameRequest.legalType <=> 'BEN'",
        "name_mismatch": f"{has_new_request} AND name_mismatch",
    }
    return evaluate_rules(
        with_name_request(joined, registry.name_requests, "application.nameRequest"),
        rules,
    )
