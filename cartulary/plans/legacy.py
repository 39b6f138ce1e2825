"""Query plans for reading, migrating from and syncing with the legacy system."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartulary.jobs import legacy
from cartulary.operators import reconciliation
from cartulary.operators.legacy import documents, records
from cartulary.plans.defaults import NOW, TODAY, create_empty_store, load_registry

AUDIT_START = date(2000, 1, 1)
ROLLBACK_START = date(2022, 4, 1)


def legacy_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current record of each legacy corporation."""
    return records.legacy_businesses(load_registry(spark, folder))


def legacy_parties_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parties as of each legacy filing event."""
    return records.legacy_parties_at_event(load_registry(spark, folder))


def legacy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offices, names and share classes created by legacy events."""
    return records.legacy_components(load_registry(spark, folder).legacy_records)


def legacy_annual_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build legacy annual reports with their offices and directors."""
    return records.build_legacy_annual_reports(load_registry(spark, folder))


def legacy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical filings of each legacy corporation."""
    return records.legacy_history(load_registry(spark, folder))


def legacy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the registry and the legacy system."""
    return reconciliation.legacy_reconciliation(load_registry(spark, folder))


def legacy_filing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build a registry document for each legacy filing event."""
    registry = load_registry(spark, folder)
    return documents.build_legacy_filing_documents(
        records.get_filing_events(registry.legacy_events), registry
    )


def firm_migration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit firms pending migration for data quality issues."""
    return legacy.audit_firms(create_empty_store(spark, folder), AUDIT_START, TODAY)


def migration_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the registration documents for firms pending migration."""
    return legacy.write_migration_documents(create_empty_store(spark, folder))


def firm_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate pending firms and return the outcome for each."""
    return legacy.migrate_firms(create_empty_store(spark, folder), NOW)


def legacy_inbound_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Pull legacy filings missing from the ledger and return the outcome for each."""
    return legacy.pull_legacy_filings(create_empty_store(spark, folder))


def legacy_outbound_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Push filings missing from the legacy system and return the outcome for each."""
    return legacy.push_filings(create_empty_store(spark, folder))


def legacy_write_back(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy records opened and closed by the outbound sync."""
    return legacy.push_filings_with_records(create_empty_store(spark, folder), TODAY)


def legacy_ledger_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy ledger text for each pushed filing."""
    store = create_empty_store(spark, folder)
    legacy.push_filings(store)
    return legacy.get_legacy_ledger_texts(store)


def legacy_correction_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pushed correction's legacy changes and whether staff must apply them manually."""
    store = create_empty_store(spark, folder)
    legacy.push_filings_with_records(store, TODAY)
    return store.read("correction_review")


def legacy_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the registry's recent events and report what is removed for each corporation."""
    return legacy.roll_back_events(
        create_empty_store(spark, folder), ROLLBACK_START, TODAY
    )
