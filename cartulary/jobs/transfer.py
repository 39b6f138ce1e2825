"""Import, export and maintenance jobs: extracts, CSV bundles, the industry taxonomy, purges and compaction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.functions.dates import from_local_time
from cartulary.functions.messages import EMAIL_QUEUE, EVENT_QUEUE, FILER_QUEUE
from cartulary.jobs.backlog import get_written_parts
from cartulary.jobs.counters import reset_id_watermarks
from cartulary.operators.bundles import get_related_ids
from cartulary.operators.history import VERSION_TABLES
from cartulary.operators.industries import build_edition_tables
from cartulary.operators.primitives.frames import extend, union
from cartulary.session import run_concurrently, materialize
from cartulary.sources.csv_files import flattened, read_csv_by_header
from cartulary.sources.extracts import read_extract
from cartulary.sources.files import HadoopFileSystem
from cartulary.sources.schemas import DERIVED_SCHEMAS, COURT_ORDER_COLUMNS, SCHEMAS
from cartulary.sources.store import Replace, Store, Upsert

REQUIRED_TABLES = (
    "businesses",
    "businesses_version",
    "filings",
    "party_roles_version",
    "addresses_version",
    "registry_users",
    "legacy_corporations",
    "legacy_events",
    "legacy_records",
)

# Other tables that jobs read. They are loaded too, but left out of the load summary.
SUPPORTING_TABLES = (
    "name_requests",
    "industry_codes",
    "legacy_details",
    "registry_contacts",
)

# Tables partitioned by month, mapped to the timestamp column that determines the partition.
MONTH_PARTITION_COLUMNS = {"filings": "filing_date", "legacy_events": "event_timestmp"}
ROWS_PER_FILE = 250_000

# Tables in a bundle, mapped to the text column whose length is reported after an export.
BUNDLE_TEXT_COLUMNS = {
    "businesses": "legal_name",
    "businesses_version": "legal_name",
    "filings": "filing_json",
    "party_roles_version": "last_name",
    "addresses_version": "delivery_instructions",
    "registry_users": "username",
    "share_classes_version": "name",
    "share_series_version": "name",
    "translations_version": "alias",
    "resolutions": "signatory",
    "filing_documents": "file_name",
}

# Schemas of the two CSV files that make up an edition of the industry taxonomy.
STRUCTURE_SCHEMA = (
    "code_level int, code string, class_title string, class_definition string"
)
ELEMENT_SCHEMA = "code string, position int, label string, description string"


def load_registry(
    store: Store,
    source: str,
    source_format: str = "parquet",
    supporting: Sequence[str] = SUPPORTING_TABLES,
) -> DataFrame:
    """Load an extract or a database into the store, and return a summary of the required tables as read back.

    Every table is validated against its declared schema before anything is written. Tables with local
    timestamps are converted to UTC and stored as ``<table>_utc``. The unconverted tables are also kept,
    because the jobs that sync with the legacy system need its original timestamps.
    """
    names = (*REQUIRED_TABLES, *supporting)
    readers = (
        partial(read_extract, store.spark, source, name, source_format)
        for name in names
    )
    tables = run_concurrently(store.spark, *readers)
    target_names, changes = {}, reset_id_watermarks()
    for name, df in zip(names, tables):
        utc_columns = {
            column: from_local_time(column)
            for column, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        changes[name] = Replace(df)
        target_names[name], df = f"{name}_utc" if utc_columns else name, df.withColumns(
            utc_columns
        )
        changes[target_names[name]] = (
            _partition_by_month(df, MONTH_PARTITION_COLUMNS[name])
            if name in MONTH_PARTITION_COLUMNS
            else Replace(df)
        )
    store.commit(changes)

    def read_keys(name: str) -> DataFrame:
        df = store.read(target_names[name])
        time = MONTH_PARTITION_COLUMNS.get(name, "timestamp(NULL)")
        period = _build_month_sql(time) if name in MONTH_PARTITION_COLUMNS else "'all'"
        return df.select(
            *named(
                table_name=F.lit(name),
                period=period,
                key=f"string({df.columns[0]})",
                time=time,
            )
        )

    return (
        union(
            *run_concurrently(
                store.spark, *(partial(read_keys, name) for name in REQUIRED_TABLES)
            )
        )
        .groupBy("table_name", "period")
        .agg(
            *named(
                row_count="count(*)",
                key_count="count(DISTINCT key)",
                first_time="min(time)",
                last_time="max(time)",
            )
        )
    )


def export_bundle(store: Store, businesses: DataFrame, folder: str) -> DataFrame:
    """Export the businesses and their related rows as one CSV dataset per table, overwriting any earlier bundle.

    Shares, translations, resolutions and attached files are included if the store has those tables.
    Returns the key of each row as read back, with the length of its main text column as an integrity check.
    """
    bundle = Store(store.spark, folder)
    bundle.commit(
        {
            name: Replace(flattened(df), "csv")
            for name, df in _select_bundle_rows(store, businesses).items()
        }
    )
    return _get_bundle_row_sizes(bundle)


def import_bundle(store: Store, folder: str) -> DataFrame:
    """Upsert a CSV bundle into the store, replacing all existing rows with the same id or business id.

    ``folder`` is an exported bundle, or contains ``<table>.csv`` files or folders. Malformed
    records go to ``import_quarantine``. Returns the ``table_name`` and ``id`` of the imported rows.
    """

    def read_table(name: str, paths: list[str]) -> DataFrame:
        df = read_csv_by_header(
            store.spark,
            paths,
            (SCHEMAS | DERIVED_SCHEMAS)[name],
            optional=COURT_ORDER_COLUMNS,
        )
        return materialize(
            extend(df, table_name=F.lit(name), key=_get_grouping_key(name))
        )

    table_paths = _get_bundle_paths(Store(store.spark, folder))
    parsed_dfs = run_concurrently(
        store.spark,
        *(partial(read_table, name, paths) for name, paths in table_paths.items()),
    )
    is_valid = F.expr("problem IS NULL AND key IS NOT NULL")
    upserts = {
        name: Upsert(
            df.where(is_valid).drop("table_name", "key", "problem", "raw_record"),
            [_get_grouping_key(name)],
        )
        for name, df in zip(table_paths, parsed_dfs)
    }
    records = union(
        *(
            df.selectExpr("table_name", "key", "key AS id", "problem", "raw_record")
            for df in parsed_dfs
        )
    )
    quarantine = records.where(~is_valid).drop("key").fillna("missing_id", "problem")
    store.commit(
        {**upserts, "import_quarantine": Replace(quarantine), **reset_id_watermarks()}
    )
    return records.where(is_valid).select("table_name", "id").distinct()


def purge_businesses(store: Store, businesses: DataFrame) -> DataFrame:
    """Write a new snapshot without the businesses and their dependent rows.

    Derived tables are purged by ``business_id``, or by ``filing_id`` if they have no such column.
    Returns the number of rows deleted per registry table and id.
    """
    registry = store.registry()
    ids = get_related_ids(registry, businesses)
    delete_keys = dict(ids)
    for name, table in store.written_tables().items():
        columns = (
            store.read(name).columns
            if table.format == "parquet" and name not in SCHEMAS
            else []
        )
        for foreign_key, parent_table in (
            ("filing_id", "filings"),
            ("business_id", "businesses"),
        ):
            if foreign_key in columns:
                delete_keys[name] = ids[parent_table].toDF(foreign_key)
    store.commit(
        {
            name: Upsert(store.read(name).limit(0), keys.columns, keys)
            for name, keys in delete_keys.items()
        }
    )
    deleted = (
        registry.table(name)
        .join(ids[name], "id")
        .select(F.lit(name).alias("table_name"), "id")
        for name in ids
    )
    return (
        union(*deleted).groupBy("table_name", "id").agg(*named(rows_deleted="count(*)"))
    )


def transfer_businesses(
    store: Store, businesses: DataFrame, target: str, folder: str
) -> DataFrame:
    """Move businesses to the store at ``target`` through a bundle in ``folder``: export, import, verify, purge.

    The source is purged only if the target's row count and text length match the export for every key. Returns
    these statistics per table and key for both stores, as read back.
    """
    if get_written_parts(store):
        raise RuntimeError(
            "Some due filings are applied only in part. Apply them before moving businesses."
        )
    export_dfs = _select_bundle_rows(store, businesses)
    bundle = Store(store.spark, folder)
    target_store = Store(store.spark, target)
    bundle.commit(
        {name: Replace(flattened(df), "csv") for name, df in export_dfs.items()}
    )
    import_bundle(target_store, folder)

    def summarize(row_sizes: DataFrame) -> DataFrame:
        return row_sizes.groupBy("table_name", "id").agg(
            *named(row_count="count(*)", text_length="sum(text_length)")
        )

    target_stats = materialize(summarize(_get_bundle_row_sizes(target_store)))
    if (
        not summarize(
            union(*(_get_row_sizes(name, df) for name, df in export_dfs.items()))
        )
        .subtract(target_stats)
        .isEmpty()
    ):
        raise RuntimeError(
            f"The store at {target} does not hold what was exported, so nothing was purged."
        )
    purge_businesses(store, businesses)
    all_stats = union(
        extend(summarize(_get_bundle_row_sizes(store)), store="'source'"),
        extend(target_stats, store="'target'"),
    )
    short_name = F.when(
        F.col("table_name").isin(*DERIVED_SCHEMAS),
        F.expr("replace(table_name, '_version')"),
    )
    return extend(
        all_stats, table_name=short_name.otherwise(F.col("table_name"))
    ).select("store", *target_stats.columns)


def load_industry_codes(
    store: Store,
    structure_csv: str,
    elements_csv: str,
    year: int,
    version: int,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load one edition into ``industry_structures`` and ``industry_elements``, leaving other editions unchanged.

    Malformed records go to ``industry_quarantine``. Returns one row per element, and one per code without elements.
    """
    schemas_by_path = {structure_csv: STRUCTURE_SCHEMA, elements_csv: ELEMENT_SCHEMA}
    parsed_dfs = [
        materialize(read_csv_by_header(store.spark, path, schema, encoding))
        for path, schema in schemas_by_path.items()
    ]
    valid_dfs = (
        df.where("problem IS NULL").drop("problem", "raw_record") for df in parsed_dfs
    )
    edition_filter = f"edition_year = {year} AND edition_version = {version}"
    changes = {
        name: Replace(
            union(store.read(name).where(f"NOT ({edition_filter})"), df)
            if store.has(name)
            else df
        )
        for name, df in zip(
            ("industry_structures", "industry_elements"),
            build_edition_tables(*valid_dfs, year, version),
        )
    }
    quarantine = union(
        *(df.select("problem", "raw_record").dropna() for df in parsed_dfs)
    )
    store.commit({**changes, "industry_quarantine": Replace(quarantine)})

    elements = store.read("industry_elements").select(
        "naics_key", "position", "element_type", "description"
    )
    return (
        store.read("industry_structures")
        .where(edition_filter)
        .join(elements, "naics_key", "left")
        .selectExpr(
            "code",
            "coalesce(position, -1) AS position",
            "naics_key",
            "code_level",
            "edition_year",
            "edition_version",
            "class_title",
            "class_definition",
            "element_type",
            "description",
        )
    )


def compact_tables(store: Store, tables: Sequence[str]) -> None:
    """Compact each table into a single folder. Queues are rejected because workers track offsets by folder count."""
    if queues := {EMAIL_QUEUE, EVENT_QUEUE, FILER_QUEUE} & set(tables):
        raise ValueError(f"A queue cannot be compacted: {', '.join(sorted(queues))}.")
    formats = {name: table.format for name, table in store.written_tables().items()}
    store.commit(
        {
            name: Replace(
                store.read(name).hint("rebalance"), formats.get(name, "parquet")
            )
            for name in tables
        }
    )


def _get_grouping_key(name: str) -> str:
    """Return the key column that groups a table's rows for export and upsert."""
    return "business_id" if name in DERIVED_SCHEMAS else "id"


def _select_bundle_rows(store: Store, businesses: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to export for the businesses, keyed by table name."""
    registry = store.registry()
    ids = get_related_ids(registry, businesses)
    ids["registry_users"] = (
        registry.filings.join(ids["filings"], "id")
        .selectExpr("submitter_id AS id")
        .distinct()
    )
    ids |= {
        name: ids["businesses"].toDF("business_id")
        for name in DERIVED_SCHEMAS
        if store.has(name)
    }
    return dict(
        zip(
            ids,
            run_concurrently(
                store.spark,
                *(partial(store.lookup, *lookup_args) for lookup_args in ids.items()),
            ),
        )
    )


def _get_bundle_row_sizes(store: Store) -> DataFrame:
    return union(
        *(
            _get_row_sizes(name, store.read(name))
            for name in BUNDLE_TEXT_COLUMNS
            if store.has(name)
        )
    )


def _get_row_sizes(name: str, df: DataFrame) -> DataFrame:
    """Return each row's key and the length of its main text column."""
    transaction_id = "transaction_id" if name in VERSION_TABLES else "0L"
    text_length = F.length(BUNDLE_TEXT_COLUMNS[name])
    return df.select(
        *named(
            table_name=F.lit(name),
            id=_get_grouping_key(name),
            transaction_id=transaction_id,
            text_length=text_length,
        )
    )


def _get_bundle_paths(bundle: Store) -> dict[str, list[str]]:
    """Return the paths of each table present in the bundle."""
    if bundle.has_commits:
        return {
            name: bundle.folders(name)
            for name in BUNDLE_TEXT_COLUMNS
            if bundle.has(name)
        }
    fs = HadoopFileSystem(bundle.spark, bundle.root)
    table_paths = {
        name: [path]
        for name in BUNDLE_TEXT_COLUMNS
        if fs.exists(path := f"{bundle.root}/{name}.csv")
    }
    if not table_paths:
        raise FileNotFoundError(
            f"{bundle.root} holds no CSV files of any registry table."
        )
    return table_paths


def _build_month_sql(time: str) -> str:
    return f"coalesce(date_format({time}, 'yyyy-MM'), 'none')"


def _partition_by_month(df: DataFrame, time: str) -> Replace:
    """Build an overwrite partitioned by month, salting each month in proportion to its row count to handle skew."""
    with_period = extend(df, period=_build_month_sql(time))
    # Safe to broadcast: there is only one row per month.
    file_counts = F.broadcast(
        with_period.groupBy("period").agg(
            F.ceil(F.count("*") / ROWS_PER_FILE).alias("files")
        )
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = with_period.join(file_counts, "period").repartition(
        num_partitions, "period", F.pmod(F.xxhash64(df.columns[0]), "files")
    )
    return Replace(salted.select(*with_period.columns), partition_by=["period"])
