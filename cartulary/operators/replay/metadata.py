"""Build and parse the metadata recorded on applied filings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named, make_struct
from cartulary.functions.dates import format_iso_timestamp
from cartulary.functions.documents import with_document, with_metadata
from cartulary.functions.strict_json import NON_EMPTY_STRING, INTEGER, STRING

# Legal filings that can create a business, and those whose metadata records a name change.
BUSINESS_CREATION_FILINGS = ("incorporationApplication", "registration", "conversion")
NAME_SETTING_FILINGS = (
    "alteration",
    "changeOfName",
    "changeOfRegistration",
    "conversion",
    "correction",
    "incorporationApplication",
)


def build_completion_updates(states: DataFrame, now: datetime) -> DataFrame:
    """Build ledger updates for applied filings, keyed by ``id``: transaction id, status, completion date and metadata.

    The metadata has one object per legal filing describing its changes. A correction is held for staff review
    unless it includes the corrected incorporation.
    """

    def null_unless(condition: str, **field_exprs: str) -> dict[str, str]:
        return {
            name: f"IF({condition}, {expr}, NULL)" for name, expr in field_exprs.items()
        }

    report_path = "bodies['annualReport']"
    fields_by_filing = {
        "alteration": {
            "fromLegalType": "before.legal_type",
            "toLegalType": "legal_type",
        },
        "annualReport": {
            "annualReportDate": f"{report_path}.annualReportDate",
            "annualGeneralMeetingDate": f"{report_path}.annualGeneralMeetingDate",
            **null_unless(
                f"{report_path}.annualReportDate IS NOT NULL",
                annualReportFilingYear="last_ar_year",
            ),
        },
        "changeOfRegistration": null_unless(
            "NOT naics_before <=> naics_code",
            fromNaicsCode="naics_before",
            toNaicsCode="naics_code",
            naicsDescription="naics_description",
        ),
        "dissolution": {"dissolutionType": "bodies['dissolution'].dissolutionType"},
    }
    is_renamed = "NOT founds AND NOT before.legal_name <=> legal_name"
    for key in NAME_SETTING_FILINGS:
        fields_by_filing.setdefault(key, {}).update(
            null_unless(
                is_renamed, fromLegalName="before.legal_name", toLegalName="legal_name"
            )
        )
    for key in BUSINESS_CREATION_FILINGS:
        nr_number, legal_name = (
            f"bodies['{key}'].nameRequest.{field}"
            for field in ("nrNumber", "legalName")
        )
        fields_by_filing.setdefault(key, {}).update(
            null_unless(
                f"founds AND {nr_number} IS NOT NULL",
                nrNumber=nr_number,
                legalName=legal_name,
            )
        )
    metadata = make_struct(
        applicationDate=format_iso_timestamp("effective_date"),
        legalFilings="legal_filings",
        **{
            key: F.when(F.array_contains("legal_filings", key), make_struct(**fields))
            for key, fields in fields_by_filing.items()
        },
    )
    needs_review = "bodies['correction'] IS NOT NULL AND bodies['incorporationApplication'] IS NULL"
    return states.select(
        *named(
            id="filing_id",
            transaction_id="transaction_id",
            status=f"IF({needs_review}, 'PENDING_CORRECTION', 'COMPLETED')",
            completion_date=F.lit(now),
            meta_data=F.to_json(metadata),
        )
    )


def parse_recorded_effects(filings: DataFrame) -> DataFrame:
    """Parse the effects recorded in each applied filing's metadata and document. Missing values are null."""
    string_fields = "nrNumber legalName fromLegalName toLegalName fromLegalType toLegalType fromNaicsCode toNaicsCode".split()
    metadata_schema = {
        **dict.fromkeys(
            (*BUSINESS_CREATION_FILINGS, *NAME_SETTING_FILINGS),
            dict.fromkeys(string_fields, STRING),
        ),
        "legalFilings": [STRING],
        "annualReport": {"annualReportFilingYear": INTEGER},
        "dissolution": {"dissolutionType": STRING},
    }

    def coalesce_field(filing_keys: tuple[str, ...], field: str) -> str:
        return (
            "coalesce(" + ", ".join(f"meta.{key}.{field}" for key in filing_keys) + ")"
        )

    return with_metadata(
        with_document(filings, {"business": {"identifier": NON_EMPTY_STRING}}),
        metadata_schema,
    ).select(
        *named(
            filing_id="id",
            legal_filings="meta.legalFilings",
            identifier="doc.business.identifier",
            nr_number=coalesce_field(BUSINESS_CREATION_FILINGS, "nrNumber"),
            requested_name=coalesce_field(BUSINESS_CREATION_FILINGS, "legalName"),
            from_name=coalesce_field(NAME_SETTING_FILINGS, "fromLegalName"),
            to_name=coalesce_field(NAME_SETTING_FILINGS, "toLegalName"),
            from_type="meta.alteration.fromLegalType",
            to_type="meta.alteration.toLegalType",
            from_naics_code="meta.changeOfRegistration.fromNaicsCode",
            to_naics_code="meta.changeOfRegistration.toNaicsCode",
            report_year="try_cast(meta.annualReport.annualReportFilingYear AS int)",
            dissolution_type="meta.dissolution.dissolutionType",
        )
    )
