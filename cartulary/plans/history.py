"""Query plans for point-in-time snapshots and change history."""

from pyspark.sql import DataFrame, SparkSession

from cartulary.operators import changes, corrections, history, reconciliation, revisions
from cartulary.plans.defaults import load_registry


def business_as_of_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business record as of each applied filing."""
    return history.business_as_of_filing(load_registry(spark, folder))


def offices_as_of_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the office addresses as of each applied filing."""
    return history.get_offices_as_of_filing(load_registry(spark, folder))


def parties_as_of_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active parties as of each applied filing."""
    return history.get_parties_as_of_filing(load_registry(spark, folder))


def company_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full company snapshot as of each applied filing."""
    return history.company_snapshot(load_registry(spark, folder))


def version_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the version tables for gaps, overlaps and unclosed versions."""
    return history.audit_version_integrity(load_registry(spark, folder))


def filing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the document to display for each filing."""
    return revisions.build_filing_revisions(load_registry(spark, folder))


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each correction against its original filing."""
    return corrections.diff_corrections(load_registry(spark, folder).filings)


def correction_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the items changed or removed in each corrected incorporation."""
    return corrections.find_corrected_items(load_registry(spark, folder).filings)


def correction_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each corrected filing to the final filing in its correction chain."""
    return corrections.resolve_correction_chains(load_registry(spark, folder).filings)


def registration_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes made by each change-of-registration filing."""
    return changes.registration_changes(load_registry(spark, folder))


def business_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main lifecycle events of each business."""
    return changes.business_timeline(load_registry(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored values that do not reconcile with the ledger."""
    return reconciliation.ledger_reconciliation(load_registry(spark, folder))


def shares_as_of_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share classes and series as of each applied filing."""
    filings = load_registry(spark, folder).filings
    return history.get_shares_as_of(history.get_filing_snapshot_keys(filings), filings)


def names_and_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's current and former name translations, and its resolutions."""
    filings = load_registry(spark, folder).filings
    return history.get_names_and_resolutions_as_of(
        history.get_latest_snapshot_keys(filings), filings
    )
