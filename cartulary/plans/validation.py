"""Query plans that run each validation rule set over all submissions."""

from pyspark.sql import DataFrame, SparkSession

from cartulary.jobs import intake
from cartulary.operators.ledger import get_unapplied_filings
from cartulary.operators.validation import amendments, formation, maintenance
from cartulary.plans.defaults import NOW, TODAY, create_empty_store, load_registry


def validate_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all submissions, accepting or quarantining each one."""
    return intake.validate_submissions(create_empty_store(spark, folder), NOW)


def check_annual_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find annual reports outside their allowed date range."""
    registry = load_registry(spark, folder)
    return maintenance.check_annual_reports(
        get_unapplied_filings(registry.filings), registry.businesses, TODAY
    )


def check_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Find office addresses outside the province or country."""
    return maintenance.check_offices(
        get_unapplied_filings(load_registry(spark, folder).filings)
    )


def check_director_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find director changes with unknown countries or invalid dates."""
    registry = load_registry(spark, folder)
    return maintenance.check_director_changes(
        get_unapplied_filings(registry.filings), registry, NOW
    )


def check_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Find special resolutions with missing fields or invalid dates."""
    registry = load_registry(spark, folder)
    return maintenance.check_resolutions(
        get_unapplied_filings(registry.filings), registry.businesses, TODAY
    )


def check_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid court orders, registrar's orders and notations."""
    return maintenance.check_orders(
        get_unapplied_filings(load_registry(spark, folder).filings), NOW
    )


def check_incorporations(spark: SparkSession, folder: str) -> DataFrame:
    """Find incorporations with invalid parties, documents or timestamps."""
    return formation.check_incorporations(
        get_unapplied_filings(load_registry(spark, folder).filings), NOW
    )


def check_share_structures(spark: SparkSession, folder: str) -> DataFrame:
    """Find share classes and series with duplicate names or invalid amounts."""
    return formation.check_share_structures(
        get_unapplied_filings(load_registry(spark, folder).filings)
    )


def check_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid firm registrations and changes of registration."""
    registry = load_registry(spark, folder)
    return formation.check_registrations(
        get_unapplied_filings(registry.filings), registry, TODAY
    )


def check_alterations(spark: SparkSession, folder: str) -> DataFrame:
    """Find alterations with an invalid name, legal type or resolution date."""
    registry = load_registry(spark, folder)
    return amendments.check_alterations(
        get_unapplied_filings(registry.filings), registry.name_requests
    )


def check_dissolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Find dissolutions with an invalid type, statements or custodians."""
    return amendments.check_dissolutions(
        get_unapplied_filings(load_registry(spark, folder).filings)
    )


def check_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find corrections that are not allowed."""
    registry = load_registry(spark, folder)
    return amendments.check_corrections(
        get_unapplied_filings(registry.filings), registry
    )
