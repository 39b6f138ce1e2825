"""Query plans for filing intake, lookup and display."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartulary.functions.messages import decode
from cartulary.jobs import intake
from cartulary.operators import ledger, name_requests, outputs, submissions
from cartulary.operators.primitives.frames import union
from cartulary.plans.defaults import NOW, TODAY, create_empty_store, load_registry
from cartulary.session import run_concurrently, materialize

ONE_YEAR_AGO = datetime(TODAY.year - 1, TODAY.month, TODAY.day, tzinfo=UTC)
NAME_CHANGE_FILINGS = ("alteration", "correction", "changeOfName", "specialResolution")


def filing_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all submissions, rejecting or routing each one and storing the results."""
    return intake.take_in_filings(create_empty_store(spark, folder))


def settle_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and validate all submissions, then apply those that are valid and due."""
    return intake.settle_submissions(create_empty_store(spark, folder), NOW)


def filing_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up filings by key, and each business's recent, incomplete and name-change filings, newest first."""
    registry = load_registry(spark, folder)
    output_cols = ("business_id", "filing_type", "status", "filing_date")
    filings = registry.filings.select(
        "id", "payment_id", "temp_reg", "effective_date", *output_cols
    )
    events = materialize(
        decode(registry.queue_messages.where("subject IN ('filer', 'payment')")).drop(
            "payload"
        )
    )
    businesses = registry.businesses.selectExpr("id AS business_id")
    lookups = {
        "id": (filings, events.where("subject = 'filer'").select("message.filing.id")),
        "payment": (
            filings,
            events.where("subject = 'payment'").selectExpr(
                "message.paymentToken.id AS payment_id"
            ),
        ),
        "temporary": (filings, filings.select("temp_reg").where("temp_reg != ''")),
        "status": (filings, businesses, ["PAID", "COMPLETED"], [], ONE_YEAR_AGO),
        "incomplete": (
            filings.where("status != 'COMPLETED'"),
            businesses,
            [],
            ["annualReport"],
        ),
        "types": (
            filings,
            businesses,
            ["COMPLETED"],
            NAME_CHANGE_FILINGS,
            None,
            ["effective_date"],
        ),
    }

    def run_lookup(name: str) -> DataFrame:
        labels = (
            f"'{name}' AS lookup_by",
            f"string(lookup.{lookups[name][1].columns[0]}) AS lookup_key",
        )
        return ledger.find_filings(*lookups[name]).selectExpr(
            *labels, "match_no", "id AS filing_id", *output_cols
        )

    return union(
        *run_concurrently(spark, *(partial(run_lookup, name) for name in lookups))
    )


def release_due_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release time of each paid filing, given hourly runs over the next week."""
    return intake.release_due_filings(
        create_empty_store(spark, folder), NOW + timedelta(days=7), first_run=NOW
    )


def effective_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the legal effective date of each submission."""
    registry = load_registry(spark, folder)
    return submissions.effective_dates(
        ledger.get_unapplied_filings(registry.filings), registry.businesses
    )


def fee_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fee codes to invoice for each submission."""
    registry = load_registry(spark, folder)
    return submissions.fee_lines(
        ledger.get_unapplied_filings(registry.filings), registry.businesses
    )


def stuck_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Find filings that were paid over an hour ago but have not been applied."""
    return ledger.stuck_filings(load_registry(spark, folder), NOW)


def filing_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public filing history of each business."""
    return ledger.filing_ledger(load_registry(spark, folder))


def filing_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the status, flags and list fields of each filing."""
    return ledger.filing_headers(load_registry(spark, folder).filings)


def legal_filing_index(spark: SparkSession, folder: str) -> DataFrame:
    """List the legal filings contained in the ledger's documents."""
    return ledger.legal_filing_index(load_registry(spark, folder).filings)


def latest_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest and incomplete filings per business and filing type."""
    return ledger.latest_filings(load_registry(spark, folder).filings, TODAY)


def previous_completed_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Find the previous completed filing for each filing."""
    registry = load_registry(spark, folder)
    return ledger.previous_completed_filing(registry.filings, registry.filings)


def comment_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all comments into one feed per business."""
    return ledger.comment_feed(load_registry(spark, folder))


def filing_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display name of each filing."""
    return outputs.filing_display_names(load_registry(spark, folder))


def filing_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """List the output documents required for each filing."""
    return outputs.filing_outputs(load_registry(spark, folder))


def filing_document_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles and file names of each filing's documents."""
    return outputs.get_filing_document_titles(load_registry(spark, folder), NOW)


def registrar_at_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the signing registrar for each completed filing."""
    return outputs.registrar_at_filing(load_registry(spark, folder).filings)


def name_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purpose and expiry of each name request."""
    return name_requests.name_request_status(load_registry(spark, folder))


def consumed_name_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name requests consumed by applied filings."""
    return name_requests.consumed_name_requests(load_registry(spark, folder))


def forbidden_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find submissions that the submitter is not authorized to make for the business."""
    registry = load_registry(spark, folder)
    return submissions.find_forbidden_submissions(
        ledger.get_unapplied_filings(registry.filings), registry.businesses
    )
