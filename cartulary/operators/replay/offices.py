"""Apply filings to office addresses. A business has one address per office type and address type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FOUNDING_FILING_TYPES
from cartulary.functions.columns import named, is_in
from cartulary.functions.documents import (
    ADDRESS_FIELD_MAPPING,
    ADDRESSES_SCHEMA,
    OFFICES_SCHEMA,
    explode_addresses,
    legal_filings,
    to_stored_address,
)
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.operators.primitives.ordered import SlicedWindow, next_non_null
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.session import materialize

OFFICE_ADDRESS_KEY = ["business_id", "office_type", "address_type"]
AMENDING_FILINGS = ("changeOfAddress", "changeOfRegistration", "dissolution")
REPLACING_FILINGS = ("transition", "conversion")
ALL_OFFICE_FILINGS = (*AMENDING_FILINGS, *REPLACING_FILINGS, *FOUNDING_FILING_TYPES)


def get_current_offices(addresses_version: DataFrame) -> DataFrame:
    """Return the current office addresses: key columns, ``address_id`` and an ``address`` struct."""
    offices = get_current_versions(addresses_version).dropna(subset=OFFICE_ADDRESS_KEY)
    return offices.select(
        *OFFICE_ADDRESS_KEY,
        *named(address_id="id", address=F.struct(*ADDRESS_FIELD_MAPPING)),
    )


def extract_filed_offices(
    batch: DataFrame,
    filing_types: Sequence[str] = (*AMENDING_FILINGS, *REPLACING_FILINGS),
) -> DataFrame:
    """Extract the filed office addresses: key columns, ``address``, ``step`` (the apply order) and ``replaces``.

    When ``replaces`` is true, the legal filing first deletes all other addresses of the business.
    """
    bodies = legal_filings(
        batch.dropna(subset="business_id"),
        {"offices": OFFICES_SCHEMA, "custodialOffice": ADDRESSES_SCHEMA},
        filing_types,
    )
    offices_expr = "IF(legal_filing = 'dissolution', map('custodialOffice', body.custodialOffice), body.offices)"
    offices = bodies.select(
        "business_id",
        F.expr(f"explode({offices_expr}) AS (office_type, office)"),
        *named(
            step="struct(effective_date, id AS filing_id, length(legal_filing) AS size, legal_filing, transaction_id)",
            replaces=~is_in("legal_filing", AMENDING_FILINGS),
        ),
    )
    addresses = offices.select("*", explode_addresses("office")).withColumn(
        "address", to_stored_address("address")
    )
    return materialize(
        addresses.select(*OFFICE_ADDRESS_KEY, "step", "replaces", "address")
    )


def compute_final_offices(
    stored_offices: DataFrame, filed_offices: DataFrame
) -> DataFrame:
    """Return the latest address for each key, unless a later filing replaced the business's offices."""
    replacements = (
        filed_offices.where("replaces")
        .groupBy("business_id")
        .agg(F.max("step").alias("replaced_at"))
    )
    return (
        last_row_per_group(
            union(stored_offices, filed_offices),
            OFFICE_ADDRESS_KEY,
            ["step", "address_id"],
        )
        .join(replacements, "business_id", "left")
        .where("replaced_at IS NULL OR step >= replaced_at")
        .select(*OFFICE_ADDRESS_KEY, "address.*", "step.filing_id")
    )


def compute_office_changes(
    stored_offices: DataFrame, filed_offices: DataFrame
) -> DataFrame:
    """Return net changes per transaction: key columns, ``address_id`` if stored, and ``address`` (null if deleted)."""
    latest_address_ids = stored_offices.groupBy(OFFICE_ADDRESS_KEY).agg(
        F.max("address_id").alias("address_id")
    )
    replaced_offices = stored_offices.join(
        filed_offices.where("replaces").select("business_id").distinct(), "business_id"
    )
    upserts = filed_offices.join(latest_address_ids, OFFICE_ADDRESS_KEY, "left")

    # Sort each replacement marker just before the addresses it writes, so it deletes only earlier ones.
    replacements = (
        filed_offices.where("replaces")
        .selectExpr("business_id", "step", "step AS replacement")
        .distinct()
    )
    address_history = SlicedWindow(filed_offices, ["business_id"], ["step"]).scan(
        union(replaced_offices, upserts, replacements),
        "replacement IS NULL",
        removed_at=next_non_null("replacement"),
    )
    deletes = address_history.where(
        "replacement IS NULL AND removed_at IS NOT NULL"
    ).selectExpr(*OFFICE_ADDRESS_KEY, "address_id", "removed_at AS step")
    changes = extend(union(upserts, deletes), transaction_id="step.transaction_id")
    return last_row_per_group(
        changes,
        [*OFFICE_ADDRESS_KEY, "address_id", "transaction_id"],
        ["step", "address IS NOT NULL"],
    ).drop("step", "replaces")
