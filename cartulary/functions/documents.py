"""Schemas and parsers for filing documents: ``{"filing": {"header": ..., "business": ..., "<type>": body, ...}}``.

A *legal filing* is a key with legal effect whose value is an object, its *body*. A submission may
contain several. The *main body* is the one whose key matches the submission's ``filing_type``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import LEGAL_FILING_TYPES
from cartulary.functions.columns import is_in, make_struct
from cartulary.functions.names import country_code
from cartulary.functions.strict_json import (
    DATE,
    NON_EMPTY_STRING,
    BOOLEAN,
    INTEGER,
    NUMBER,
    STRING,
    MapSchema,
    parse_json_columns,
)

# Maps stored address columns to their JSON field names.
ADDRESS_FIELD_MAPPING = {
    "street": "streetAddress",
    "street_additional": "streetAddressAdditional",
    "city": "addressCity",
    "region": "addressRegion",
    "country": "addressCountry",
    "postal_code": "postalCode",
    "delivery_instructions": "deliveryInstructions",
}
ADDRESS_KEYS = {"mailing": "mailingAddress", "delivery": "deliveryAddress"}

ADDRESS_SCHEMA = dict.fromkeys(ADDRESS_FIELD_MAPPING.values(), STRING)
ADDRESSES_SCHEMA = dict.fromkeys(ADDRESS_KEYS.values(), ADDRESS_SCHEMA)
OFFICES_SCHEMA = MapSchema(ADDRESSES_SCHEMA)

OFFICER_NAMES_SCHEMA = dict.fromkeys(
    ("firstName", "middleInitial", "middleName", "lastName", "organizationName"), STRING
)
PREVIOUS_NAMES_SCHEMA = dict.fromkeys(
    ("prevFirstName", "prevMiddleInitial", "prevLastName"), STRING
)
OFFICER_SCHEMA = {
    **OFFICER_NAMES_SCHEMA,
    "id": INTEGER,
    "partyType": STRING,
    "identifier": STRING,
    "email": NON_EMPTY_STRING,
}
ROLE_TYPES_SCHEMA = [{"roleType": STRING}]
PARTY_SCHEMA = {
    "officer": OFFICER_SCHEMA,
    "roles": [{"roleType": STRING, "appointmentDate": DATE}],
    **ADDRESSES_SCHEMA,
}
DIRECTOR_SCHEMA = {
    "officer": {**OFFICER_SCHEMA, **PREVIOUS_NAMES_SCHEMA},
    "appointmentDate": DATE,
    "cessationDate": DATE,
    "actions": [NON_EMPTY_STRING],
    **ADDRESSES_SCHEMA,
}

SHARE_SERIES_SCHEMA = {
    "name": STRING,
    "priority": INTEGER,
    "hasMaximumShares": BOOLEAN,
    "maxNumberOfShares": INTEGER,
    "hasRightsOrRestrictions": BOOLEAN,
}
SHARE_CLASS_SCHEMA = {
    **SHARE_SERIES_SCHEMA,
    "hasParValue": BOOLEAN,
    "parValue": NUMBER,
    "currency": STRING,
    "series": [SHARE_SERIES_SCHEMA],
}

NAME_REQUEST_SCHEMA = {
    "nrNumber": NON_EMPTY_STRING,
    "legalName": NON_EMPTY_STRING,
    "legalType": NON_EMPTY_STRING,
}
TRANSLATIONS_SCHEMA = [{"id": NON_EMPTY_STRING, "name": NON_EMPTY_STRING}]
INDUSTRY_SCHEMA = {"naics": {"naicsCode": NON_EMPTY_STRING, "naicsDescription": STRING}}
COOPERATIVE_FILES_SCHEMA = dict.fromkeys(
    ("rulesFileKey", "rulesFileName", "memorandumFileKey", "memorandumFileName"),
    NON_EMPTY_STRING,
)
CORRECTION_SCHEMA = {"correctedFilingId": INTEGER}


def may_hold(keys: Sequence[str]) -> Column:
    """Check, without parsing, whether ``filing_json`` may contain any of the keys.

    False positives are possible, but false negatives are not. Keys can be written with Unicode
    escapes, so a document containing such escapes always matches.
    """
    substrings = [*(f'{key}"' for key in keys), r"\u00"]
    return F.expr(
        " OR ".join(
            f"contains(filing_json, r'{substring}')" for substring in substrings
        )
    )


def may_contain_other_filings() -> Column:
    """Check whether ``filing_json`` may contain a legal filing other than ``filing_type``, with no false negatives."""
    matched_types = F.regexp_extract_all(
        "filing_json", F.lit(f'"({"|".join(LEGAL_FILING_TYPES)})"')
    )
    has_escapes = F.col("filing_json").rlike(r"\\u00[4-7]")
    return has_escapes | (
        F.size(F.array_except(matched_types, F.array("filing_type"))) > 0
    )


def prefilter_by_keys(filings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to filings that may contain any of the keys, to avoid parsing the rest."""
    return filings.where(may_hold(keys))


def with_document(filings: DataFrame, schema: dict) -> DataFrame:
    """Add ``doc``, the document parsed with the given schema, or null if it is malformed."""
    return parse_json_columns(filings, "filing_json", "filing", doc=schema)


def with_bodies(
    filings: DataFrame, body_schema: dict, doc: dict | None = None
) -> DataFrame:
    """Add ``bodies``, a map from each document key to its object, and ``doc`` if its schema is given."""
    return parse_json_columns(
        filings,
        "filing_json",
        "filing",
        bodies=MapSchema(body_schema),
        **({"doc": doc} if doc else {}),
    )


def with_main_body(
    filings: DataFrame, body_schema: dict, doc: dict | None = None
) -> DataFrame:
    """Add ``body``, the main body or null, and ``doc`` if its schema is given."""
    return (
        with_bodies(filings, body_schema, doc)
        .withColumn("body", F.expr("bodies[filing_type]"))
        .drop("bodies")
    )


def ordered_legal_filing_keys() -> Column:
    """Return the legal filing keys present in the ``bodies`` column, in the order they are applied."""
    keys_sql = ", ".join(f"'{key}'" for key in LEGAL_FILING_TYPES)
    return F.expr(f"filter(array({keys_sql}), key -> bodies[key] IS NOT NULL)")


def legal_filings(
    filings: DataFrame,
    body_schema: dict,
    filing_types: Sequence[str] | None = None,
    doc: dict | None = None,
) -> DataFrame:
    """Explode into one row per legal filing, adding ``legal_filing`` and ``body``. Optionally filter by type."""
    parsed_df = with_bodies(
        prefilter_by_keys(filings, filing_types) if filing_types else filings,
        body_schema,
        doc,
    )
    return (
        parsed_df.select("*", F.explode("bodies").alias("legal_filing", "body"))
        .where(
            is_in("legal_filing", filing_types or LEGAL_FILING_TYPES)
            & F.expr("body IS NOT NULL")
        )
        .drop("bodies")
    )


def with_metadata(filings: DataFrame, schema: dict | MapSchema) -> DataFrame:
    """Add ``meta``, the metadata recorded when the filing was applied, parsed with the given schema."""
    return parse_json_columns(filings, "meta_data", meta=schema)


def explode_addresses(parent_col: str) -> Column:
    """Explode an office's or party's addresses into rows of ``address_type``, ``address_key`` and ``address``."""
    structs_sql = ", ".join(
        f"named_struct('address_type', '{address_type}', 'address_key', '{key}', 'address', {parent_col}.{key})"
        for address_type, key in ADDRESS_KEYS.items()
    )
    return F.expr(
        f"inline(filter(array({structs_sql}), entry -> entry.address IS NOT NULL))"
    )


def to_stored_address(address_col: str) -> Column:
    """Convert a document address to a struct with the stored column names and a normalized country code."""
    fields = {
        name: f"{address_col}.{key}" for name, key in ADDRESS_FIELD_MAPPING.items()
    }
    fields["country"] = country_code(fields["country"])
    return F.when(F.expr(f"{address_col} IS NOT NULL"), make_struct(**fields))
