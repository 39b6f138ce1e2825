"""Query plans that replay the ledger into the registry tables."""

from pyspark.sql import DataFrame, SparkSession

from cartulary.jobs import replay
from cartulary.operators.ledger import due
from cartulary.operators.replay import parties
from cartulary.plans.defaults import NOW, create_empty_store, load_registry


def apply_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the backlog of paid filings and return all businesses."""
    return replay.apply_filings(create_empty_store(spark, folder), NOW)


def full_ledger_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the backlog to all tables and report the writes made by each filing."""
    return replay.replay_ledger(create_empty_store(spark, folder), NOW)


def applied_filing_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metadata recorded on each filing when the backlog is applied."""
    return replay.record_effects(create_empty_store(spark, folder), NOW)


def create_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Create businesses from due incorporations and registrations."""
    return replay.create_businesses(create_empty_store(spark, folder), NOW)


def extend_business_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business versions after applying the backlog."""
    return replay.extend_business_history(create_empty_store(spark, folder), NOW)


def apply_office_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the office addresses after applying the backlog."""
    return replay.apply_office_changes(create_empty_store(spark, folder), NOW)


def apply_director_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directors after applying the backlog."""
    return replay.apply_director_changes(create_empty_store(spark, folder), NOW)


def apply_firm_party_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proprietors and partners after applying the backlog."""
    return replay.apply_firm_party_changes(create_empty_store(spark, folder), NOW)


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Link due corrections to their original filings."""
    return replay.apply_corrections(create_empty_store(spark, folder), NOW)


def apply_court_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the orders contained in due filings."""
    return replay.apply_court_orders(create_empty_store(spark, folder), NOW)


def resolve_filed_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Match the parties in due filings to existing party records."""
    registry = load_registry(spark, folder)
    return parties.resolve_filed_parties(
        due(registry.filings, NOW), registry.party_roles_version
    )


def share_structure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each company's history of share classes and series."""
    return replay.rebuild_share_structures(create_empty_store(spark, folder))


def translation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each company's history of name translations."""
    return replay.rebuild_translations(create_empty_store(spark, folder))


def resolution_register(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each business's register of resolutions."""
    return replay.rebuild_resolutions(create_empty_store(spark, folder))
