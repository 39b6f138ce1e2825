"""Access to the registry tables as named DataFrames."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartulary.session import configure
from cartulary.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return a table's path within an extract: either a single Parquet file or a directory of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Registry:
    """Exposes each input table as a lazily loaded attribute, such as ``registry.filings``."""

    businesses: DataFrame
    businesses_version: DataFrame
    filings: DataFrame
    party_roles_version: DataFrame
    addresses_version: DataFrame
    registry_users: DataFrame
    queue_messages: DataFrame
    name_requests: DataFrame
    industry_codes: DataFrame
    legacy_corporations: DataFrame
    legacy_events: DataFrame
    legacy_records: DataFrame
    legacy_details: DataFrame
    registry_contacts: DataFrame

    def __init__(self, spark: SparkSession, table_loader: Callable[[str], DataFrame]):
        self.spark = configure(spark)
        self.table = cache(table_loader)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Registry":
        """Create a registry that reads a Parquet extract using the declared schemas."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                table_path(folder, name)
            ),
        )

    def replacing(self, **overrides: DataFrame) -> "Registry":
        """Return a copy with the given tables overridden, for example with a filtered ledger."""
        return Registry(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"The registry has no table {name!r}.")
        return self.table(name)
