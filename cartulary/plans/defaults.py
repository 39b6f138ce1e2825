"""Default parameters and helpers shared by the ready-to-run queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cartulary.session import new_work_dir
from cartulary.sources.registry import Registry
from cartulary.sources.store import Store

# Fixed as-of timestamp for extracts. Operators never read the system clock.
NOW = datetime(2022, 7, 2, 19, tzinfo=UTC)
TODAY = NOW.date()


def load_registry(spark: SparkSession, folder: str) -> Registry:
    """Load the registry tables from an extract or a store."""
    return Store(spark, folder, folder).registry()


def create_empty_store(spark: SparkSession, source: str | None = None) -> Store:
    """Create an empty store in the shared working directory, optionally layered over an extract or another store."""
    return Store(spark, new_work_dir(spark), source)
