"""Query plans for loads, exports, purges and backfills."""

from pyspark.sql import DataFrame, SparkSession

from cartulary.jobs import backfills, replay, transfer
from cartulary.plans.defaults import create_empty_store
from cartulary.session import new_work_dir


def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract into a store and reconcile row counts."""
    return transfer.load_registry(create_empty_store(spark), folder)


def bundle_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all cooperatives as a CSV bundle."""
    store = create_empty_store(spark, folder)
    return transfer.export_bundle(
        store, store.read("businesses").where("legal_type = 'CP'"), new_work_dir(spark)
    )


def business_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge all historical businesses."""
    store = create_empty_store(spark, folder)
    return transfer.purge_businesses(
        store, store.read("businesses").where("state = 'HISTORICAL'")
    )


def business_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer all benefit companies, with their shares, translations and resolutions, to an empty store."""
    store = create_empty_store(spark, folder)
    for rebuild in (
        replay.rebuild_share_structures,
        replay.rebuild_translations,
        replay.rebuild_resolutions,
    ):
        rebuild(store)
    companies = store.read("businesses").where("legal_type = 'BEN'")
    return transfer.transfer_businesses(
        store, companies, new_work_dir(spark), new_work_dir(spark)
    )


def tax_id_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing tax IDs."""
    return backfills.backfill_tax_ids(create_empty_store(spark, folder))


def business_state_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing business states."""
    return backfills.backfill_states(create_empty_store(spark, folder))


def report_year_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing annual report years."""
    return backfills.backfill_report_years(create_empty_store(spark, folder))


def alteration_metadata_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the metadata of alteration filings."""
    return backfills.backfill_alteration_metadata(create_empty_store(spark, folder))


def provenance_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing filing sources."""
    return backfills.backfill_provenance(create_empty_store(spark, folder))


def user_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing user names."""
    return backfills.backfill_users(create_empty_store(spark, folder))
