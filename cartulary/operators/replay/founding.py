"""Create new businesses from incorporation and registration filings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import CORPORATION_TYPES, FIRM_TYPES, FOUNDING_FILING_TYPES
from cartulary.functions.columns import first_matching_label, lookup, named, is_in
from cartulary.functions.dates import format_iso_timestamp
from cartulary.functions.documents import (
    INDUSTRY_SCHEMA,
    NAME_REQUEST_SCHEMA,
    with_main_body,
)
from cartulary.functions.names import numbered_name
from cartulary.functions.strict_json import (
    VARIANT,
    DATE,
    NON_EMPTY_STRING,
    MapSchema,
    scalar_to_json,
    patch_json_object,
    members,
    parse_json_columns,
)
from cartulary.operators.primitives.frames import (
    filter_by_keys,
    extend,
    last_row_per_group,
    union,
)
from cartulary.operators.primitives.ordered import (
    with_global_row_number,
    running_count,
    scan,
)
from cartulary.operators.replay.businesses import APPLY_ORDER
from cartulary.session import materialize

# First sequence number that the registry issues for each identifier prefix.
FIRST_NUMBER_BY_PREFIX = {"BC": 1, "CP": 1002395, "FM": 1000000}
IDENTIFIER_DIGITS = 7
IDENTIFIER_PATTERN = (
    rf"^({'|'.join(FIRST_NUMBER_BY_PREFIX)})[0-9]{{{IDENTIFIER_DIGITS}}}\z"
)

# Schema of a new business. The number column is set only if the registry generated the identifier.
NEW_BUSINESS_SCHEMA = """filing_id bigint, business_id bigint, identifier string, legal_name string, legal_type string,
    state string, founding_date timestamp, naics_code string, naics_description string, prefix string, number bigint"""


def get_last_identifier_numbers(
    businesses: DataFrame, issued_numbers: Mapping[str, int]
) -> dict[str, int]:
    """Return the high-water mark for each prefix, after which new identifiers are numbered."""
    valid_businesses = businesses.where(F.col("identifier").rlike(IDENTIFIER_PATTERN))
    max_stored_numbers = dict(
        valid_businesses.groupBy(F.substring("identifier", 1, 2))
        .agg(F.expr("max(bigint(substr(identifier, 3)))"))
        .collect()
    )
    return {
        prefix: max(
            first_number - 1,
            max_stored_numbers.get(prefix, 0),
            issued_numbers.get(prefix, 0),
        )
        for prefix, first_number in FIRST_NUMBER_BY_PREFIX.items()
    }


def build_new_businesses(
    batch: DataFrame,
    businesses: DataFrame,
    last_business_id: int,
    issued_numbers: Mapping[str, int],
    keep_legacy_identifiers: bool = False,
) -> DataFrame:
    """Build a business for each founding filing without one, numbered consecutively per prefix in apply order.

    ``issued_numbers`` holds the last number issued per prefix, in case that business is no longer stored.
    With ``keep_legacy_identifiers``, a filing from the legacy system keeps its corporation's identifier, unless a
    stored business or an earlier filing already uses it.
    """
    founding_filings = batch.where(
        F.col("business_id").isNull() & is_in("filing_type", FOUNDING_FILING_TYPES)
    )
    body_schema = {
        "nameRequest": NAME_REQUEST_SCHEMA,
        "startDate": DATE,
        "business": INDUSTRY_SCHEMA,
    }
    parsed = with_main_body(
        founding_filings, body_schema, {"business": {"identifier": NON_EMPTY_STRING}}
    )
    new_businesses = parsed.select(
        *named(
            filing_id="id",
            effective_date="effective_date",
            identifier="IF(source = 'LEGACY' OR legacy_event_id IS NOT NULL, doc.business.identifier, NULL)",
            legal_name="body.nameRequest.legalName",
            legal_type="body.nameRequest.legalType",
            state="'ACTIVE'",
            founding_date="IF(filing_type = 'registration', timestamp(body.startDate), effective_date)",
            naics_code="body.business.naics.naicsCode",
            naics_description="body.business.naics.naicsDescription",
        )
    )
    prefix = first_matching_label(
        {"CP": "legal_type = 'CP'", "FM": is_in("legal_type", FIRM_TYPES)}, "BC"
    )
    new_businesses = materialize(
        new_businesses.dropna(subset="legal_type").withColumn("prefix", prefix)
    )
    new_businesses = with_global_row_number(
        new_businesses, "business_id", APPLY_ORDER, last_business_id
    )

    legacy_candidates = new_businesses.where(
        F.col("identifier").rlike(IDENTIFIER_PATTERN) & F.lit(keep_legacy_identifiers)
    )
    legacy_businesses = materialize(
        last_row_per_group(
            _filter_unregistered(legacy_candidates, businesses),
            ["identifier"],
            ["-business_id"],
        )
    )
    last_numbers = get_last_identifier_numbers(
        union(businesses.select("identifier"), legacy_businesses.select("identifier")),
        issued_numbers,
    )
    unnumbered = new_businesses.join(
        legacy_businesses.select("filing_id"), "filing_id", "left_anti"
    )
    ranked = scan(unnumbered, ["prefix"], APPLY_ORDER, rank=running_count())
    ranked = ranked.withColumn("number", lookup(last_numbers, "prefix") + F.col("rank"))
    ranked = ranked.withColumn(
        "identifier", F.format_string(f"%s%0{IDENTIFIER_DIGITS}d", "prefix", "number")
    )
    return union(ranked, legacy_businesses).withColumn(
        "legal_name", F.coalesce("legal_name", numbered_name("identifier"))
    )


def with_new_identifiers(filings: DataFrame, new_businesses: DataFrame) -> DataFrame:
    """Write the identifier, legal type and founding date into the JSON of each filing that was issued a new number."""
    assigned_identifiers = new_businesses.dropna(subset="number").selectExpr(
        "filing_id AS id", "struct(identifier, legal_type, founding_date) AS given"
    )
    joined = extend(
        filings.join(assigned_identifiers, "id", "left"),
        to_edit="IF(given IS NULL, NULL, filing_json)",
    )
    business_json = patch_json_object(
        members(F.try_variant_get("whole.filing", "$.business", "variant")),
        identifier=scalar_to_json("given.identifier"),
        legalType=scalar_to_json("given.legal_type"),
        foundingDate=scalar_to_json(format_iso_timestamp("given.founding_date")),
    )
    patched_json = patch_json_object(
        "whole",
        filing=patch_json_object(members("whole.filing"), business=business_json),
    )
    filing_json = F.when(F.col("given").isNull(), F.col("filing_json")).otherwise(
        patched_json
    )
    return (
        parse_json_columns(joined, "to_edit", whole=MapSchema(VARIANT))
        .withColumn("filing_json", filing_json)
        .select(*filings.columns)
    )


def build_converted_businesses(
    batch: DataFrame, businesses: DataFrame, last_business_id: int
) -> DataFrame:
    """Build a business for each newly converted corporation, preserving its identifier and deduplicating on it."""
    conversions = batch.where("business_id IS NULL AND filing_type = 'conversion'")
    parsed = with_main_body(
        conversions,
        {"nameRequest": NAME_REQUEST_SCHEMA},
        {"business": {"identifier": NON_EMPTY_STRING}},
    ).select(
        *named(
            filing_id="id",
            identifier="doc.business.identifier",
            legal_name=F.coalesce(
                "body.nameRequest.legalName", numbered_name("doc.business.identifier")
            ),
            legal_type="body.nameRequest.legalType",
            state="'ACTIVE'",
            founding_date="effective_date",
        )
    )
    corporations = parsed.dropna(subset="identifier").where(
        is_in("legal_type", CORPORATION_TYPES)
    )
    deduplicated = last_row_per_group(
        _filter_unregistered(materialize(corporations), businesses),
        ["identifier"],
        ["-filing_id"],
    )
    return with_global_row_number(
        deduplicated, "business_id", ["filing_id"], last_business_id
    )


def _filter_unregistered(candidates: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the candidates whose ``identifier`` does not match an existing business."""
    return candidates.join(
        filter_by_keys(
            businesses.select("identifier"), candidates.select("identifier")
        ),
        "identifier",
        "left_anti",
    )
