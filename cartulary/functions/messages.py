"""Parsing of incoming JSON queue messages and serialization of outgoing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import (
    ColumnOrName,
    first_matching_label,
    named,
    make_struct,
)
from cartulary.functions.dates import format_iso_timestamp
from cartulary.functions.strict_json import (
    NON_EMPTY_STRING,
    INTEGER,
    STRING_OR_INTEGER,
    parse_json_columns,
)

BUSINESS_EVENT_PREFIX = "registry.business."
NAME_REQUEST_EVENT = "registry.names.request"
AFFILIATION_EVENT = "registry.affiliation"

# The outgoing queues. Each is a store table with one JSON message per line.
EMAIL_QUEUE = "outgoing_emails"
EVENT_QUEUE = "outgoing_events"
FILER_QUEUE = "outgoing_filings"

DELIVERY_COLUMNS = ("subject", "seq", "received_at")

_PAYLOAD_SCHEMA = {
    "paymentToken": {"id": STRING_OR_INTEGER, "statusCode": NON_EMPTY_STRING},
    "filing": {"id": INTEGER},
    "email": {
        "type": NON_EMPTY_STRING,
        "option": NON_EMPTY_STRING,
        "identifier": NON_EMPTY_STRING,
        "filingId": INTEGER,
        "businessId": INTEGER,
        "arYear": STRING_OR_INTEGER,
    },
    "data": {
        "filing": {"header": {"filingId": INTEGER}},
        "request": {"option": NON_EMPTY_STRING},
    },
    **dict.fromkeys(("type", "source", "id", "identifier"), NON_EMPTY_STRING),
}

# Typed columns extracted for each subject. The first is required; a message without it is incomplete.
SUBJECT_COLUMNS = {
    "payment": {
        "payment_id": "message.paymentToken.id",
        "status_code": "message.paymentToken.statusCode",
    },
    "filer": {"filing_id": "message.filing.id"},
    "event": {
        "filing_id": "message.data.filing.header.filingId",
        "event_type": "message.type",
        "identifier": "message.identifier",
    },
    "email": {
        "notice_type": "coalesce(message.type, message.email.type)",
        "stage": "message.email.option",
        "filing_id": "coalesce(message.email.filingId, message.data.filing.header.filingId)",
        "identifier": "coalesce(message.email.identifier, message.identifier)",
    },
}


def decode(deliveries: DataFrame) -> DataFrame:
    """Add the parsed ``message``, its validation status ``verdict`` and, if valid, its required field as ``reference``."""
    reference_cases_sql = " ".join(
        f"WHEN '{subject}' THEN string({next(iter(columns.values()))})"
        for subject, columns in SUBJECT_COLUMNS.items()
    )
    error_conditions = {
        "unknown_subject": ~F.col("subject").isin(*SUBJECT_COLUMNS),
        "not_json": "message IS NULL",
        "incomplete": "reference IS NULL",
    }
    decoded_df = parse_json_columns(
        deliveries, "payload", message=_PAYLOAD_SCHEMA
    ).selectExpr("*", f"CASE subject {reference_cases_sql} END AS reference")
    return decoded_df.withColumn(
        "verdict", first_matching_label(error_conditions, "ok")
    )


def encode(df: DataFrame, **fields: ColumnOrName) -> DataFrame:
    """Serialize the given fields to one JSON message per row, in a single ``value`` column."""
    return df.select(F.to_json(make_struct(**fields)).alias("value"))


def build_filer_messages(filings: DataFrame) -> DataFrame:
    """Build messages requesting that each ``filing_id`` be applied."""
    return encode(filings, filing=make_struct(id="filing_id"))


def build_email_messages(filings: DataFrame, stage: str) -> DataFrame:
    """Build messages requesting an email notice for each ``filing_id`` and ``filing_type`` at the given stage."""
    return encode(
        filings,
        email=make_struct(
            filingId="filing_id", type="filing_type", option=F.lit(stage)
        ),
    )


def with_event_columns(filings: DataFrame) -> DataFrame:
    """Add the id, type and source of each filing's business event. The id is deterministic."""
    return filings.select(
        "*",
        *named(
            event_id="concat('filing-', filing_id)",
            event_type=f"concat('{BUSINESS_EVENT_PREFIX}', filing_type)",
            event_source="concat('/business/', identifier, '/filing/', filing_id)",
        ),
    )


def build_event_messages(events: DataFrame) -> DataFrame:
    """Build business event messages from the output of ``with_event_columns``."""
    filing = make_struct(
        header=make_struct(
            filingId="filing_id", effectiveDate=format_iso_timestamp("effective_date")
        ),
        business=make_struct(identifier="identifier"),
        legalFilings="legal_filings",
    )
    return encode(
        events,
        type="event_type",
        source="event_source",
        id="event_id",
        identifier="identifier",
        tempidentifier="temp_identifier",
        data=make_struct(filing=filing),
    )
