"""Track which name requests (reserved business names) are still available and which filings consumed them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import holds, lookup, named, is_in, sorted_distinct
from cartulary.functions.documents import (
    CORRECTION_SCHEMA,
    legal_filings,
    prefilter_by_keys,
    with_main_body,
)
from cartulary.functions.strict_json import NON_EMPTY_STRING
from cartulary.operators.primitives.frames import extend, union
from cartulary.session import materialize
from cartulary.sources.registry import Registry

# Maps each request type code to the "legal type:action" pairs it can represent.
REQUEST_CLASSES = {
    "BC": ["BEN:NEW"],
    "BEC": ["BEN:CHG"],
    "BECV": ["BEN:CNV"],
    "CCP": ["CP:CHG"],
    "CCR": ["BC:CHG"],
    "CFR": ["GP:CHG", "SP:CHG"],
    "CP": ["CP:AML", "CP:NEW", "CP:NEW_AML"],
    "CR": ["BC:AML", "BC:NEW", "BC:NEW_AML"],
    "FR": ["GP:NEW", "SP:NEW"],
    "UL": ["ULC:AML", "ULC:NEW"],
}

NAME_REQUEST_FILINGS = (
    "alteration",
    "changeOfName",
    "changeOfRegistration",
    "conversion",
    "incorporationApplication",
    "registration",
)

_NR_NUMBER_SCHEMA = {"nameRequest": {"nrNumber": NON_EMPTY_STRING}}


def with_approval_status(name_requests: DataFrame) -> DataFrame:
    """Add ``consumable`` (approved, or conditional with no consent outstanding) and ``approved_name``."""
    name_state = "CASE state WHEN 'APPROVED' THEN 'APPROVED' WHEN 'CONDITIONAL' THEN 'CONDITION' END"
    return extend(
        name_requests,
        consumable=holds(
            "state = 'APPROVED' OR (state = 'CONDITIONAL' AND coalesce(consent_flag, '') IN ('R', 'N', ''))"
        ),
        approved_name=f"get(filter(names, choice -> choice.state = {name_state}), 0).name",
    )


def name_request_status(registry: Registry) -> DataFrame:
    """Return each request's availability and expiry, extending any that would expire before its filing takes effect."""
    referencing_filings = prefilter_by_keys(registry.filings, ["nrNumber"]).where(
        "transaction_id IS NULL OR status IN ('PAID', 'COMPLETED')"
    )
    usage_by_request = (
        with_main_body(referencing_filings, _NR_NUMBER_SCHEMA)
        .groupBy(F.col("body.nameRequest.nrNumber").alias("nr_number"))
        .agg(
            *named(
                needed_at="max(effective_date) FILTER (WHERE transaction_id IS NULL)",
                taken="bool_or(status IN ('PAID', 'COMPLETED'))",
            )
        )
    )
    return (
        with_approval_status(registry.name_requests)
        .join(usage_by_request, "nr_number", "left")
        .select(
            "nr_number",
            "consumable",
            "approved_name",
            *named(
                classes=sorted_distinct(lookup(REQUEST_CLASSES, "request_type_cd")),
                expires_at="IF(expiration_date < needed_at, needed_at + INTERVAL 24 HOURS, expiration_date)",
                to_incorporate="consumable AND taken IS NOT TRUE",
            ),
        )
    )


def consumed_name_requests(registry: Registry) -> DataFrame:
    """Return the requests consumed by applied filings, excluding corrections that reuse the original's request."""
    bodies = legal_filings(
        prefilter_by_keys(registry.filings, ["nrNumber"]),
        _NR_NUMBER_SCHEMA,
        doc={"correction": CORRECTION_SCHEMA},
    )
    references = bodies.where(is_in("legal_filing", NAME_REQUEST_FILINGS)).selectExpr(
        "id AS filing_id",
        "legal_filing",
        "body.nameRequest.nrNumber AS nr_number",
        "business_id",
        "transaction_id",
        "IF(filing_type = 'correction', doc.correction.correctedFilingId, NULL) AS original_id",
    )
    references = materialize(references.dropna(subset="nr_number"))
    applied_references = references.dropna(subset="transaction_id")
    originals = references.selectExpr(
        "filing_id AS original_id", "legal_filing", "nr_number"
    )
    consumed = union(
        applied_references.where("original_id IS NULL"),
        applied_references.where("original_id IS NOT NULL").join(
            originals, originals.columns, "left_anti"
        ),
    )
    request_states = registry.name_requests.selectExpr(
        "nr_number", "state", "NOT state <=> 'CONSUMED' AS stale"
    )
    return consumed.join(request_states, "nr_number", "left").selectExpr(
        "filing_id",
        "legal_filing",
        "nr_number",
        "business_id",
        "state AS request_state",
        "stale IS TRUE AS needs_update",
    )
