"""Jobs that apply the backlog of paid filings.

Every job that completes a filing applies all of its effects. These jobs differ in which due filings they select
and in what they return. Jobs that write only one part of a filing leave it in the backlog. Regardless of run
order or reruns, the jobs converge to the state that ``replay_ledger`` produces.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FOUNDING_FILING_TYPES
from cartulary.functions.columns import is_in
from cartulary.jobs import applying, counters
from cartulary.jobs.backlog import (
    get_backlog,
    finish_open_batch,
    get_filings_missing_part,
    filter_to_existing_businesses,
    reserve,
)
from cartulary.operators.primitives.frames import (
    filter_by_keys,
    union,
    get_updated_rows,
)
from cartulary.operators.primitives.versions import (
    VERSION_COLUMNS,
    VERSION_KEY,
    build_version_upserts,
)
from cartulary.operators.replay import (
    annotations,
    directors,
    offices,
    parties,
    structures,
)
from cartulary.operators.replay.businesses import (
    to_version_changes,
    compute_business_states,
    get_max_transaction_id,
    parse_filing_effects,
)
from cartulary.operators.replay.metadata import parse_recorded_effects
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry
from cartulary.sources.store import Replace, Store, Upsert

# Tables whose rows carry the id of the transaction that wrote them.
TRANSACTION_TABLES = (
    "businesses_version",
    "party_roles_version",
    "addresses_version",
    "share_classes_version",
    "share_series_version",
    "translations_version",
    "resolutions",
    "filing_documents",
)


def replay_ledger(store: Store, now: datetime) -> DataFrame:
    """Apply all due filings to all tables in one commit. Businesses from the legacy system keep their identifiers.

    Filings that cannot be applied go to ``set_aside_filings``. Returns one row per due filing with its outcome
    and the number of rows it wrote to each table.
    """
    applied_filings = _apply_backlog(store, now)
    outcomes = applied_filings.selectExpr(
        "id AS filing_id", "business_id", "transaction_id", "status AS outcome"
    )
    skipped = store.read("set_aside_filings")
    existing_tables = filter(store.has, TRANSACTION_TABLES)
    table_dfs = (
        store.read(name).select("transaction_id", F.lit(name).alias("table"))
        for name in existing_tables
    )
    written_rows = union(*table_dfs).join(outcomes, "transaction_id", "left_semi")
    counts = (
        written_rows.groupBy("transaction_id")
        .pivot("table", list(TRANSACTION_TABLES))
        .count()
    )
    summary = union(
        outcomes.join(counts, "transaction_id", "left"),
        skipped.withColumnRenamed("reason", "outcome"),
    )
    return summary.select(*outcomes.columns, *TRANSACTION_TABLES).fillna(
        0, TRANSACTION_TABLES
    )


def record_effects(store: Store, now: datetime) -> DataFrame:
    """Like ``replay_ledger``, but return the effects recorded in each applied filing's metadata and document."""
    return parse_recorded_effects(_apply_backlog(store, now))


def apply_filings(store: Store, now: datetime) -> DataFrame:
    """Apply the due filings of existing businesses to all tables, and mark them completed.

    Filings without a legal filing go to ``set_aside_filings``. Returns the current state of every business.
    """
    counts = _apply_backlog(store, now, stored_only=True).groupBy("business_id").count()
    businesses = store.read("businesses").withColumnRenamed("id", "business_id")
    return businesses.join(counts, "business_id", "left").selectExpr(
        "business_id",
        "legal_name",
        "legal_type",
        "state",
        "dissolution_date",
        "last_ar_year",
        "last_ar_date",
        "last_coa_date",
        "last_cod_date",
        "restriction_ind",
        "coalesce(count, 0) AS applied",
    )


def create_businesses(store: Store, now: datetime) -> DataFrame:
    """Create a business, with its offices, parties, shares and files, for each due founding filing."""
    founding_filings = get_backlog(store, now).where(
        F.col("business_id").isNull() & is_in("filing_type", FOUNDING_FILING_TYPES)
    )
    result = applying.apply_batch(store, founding_filings, now)
    store.commit(result.changes)
    return result.founded.drop("naics_description", "prefix", "number")


def extend_business_history(store: Store, now: datetime) -> DataFrame:
    """Add a business version for each due filing that changes a name, legal type or state."""
    filings = get_filings_missing_part(store, "history", now)
    registry = store.registry()
    versions = registry.businesses_version
    reserved_filings, last_ids, reservation_changes = reserve(
        store, "history", filings, get_max_transaction_id(registry.filings, versions)
    )
    states = compute_business_states(
        materialize(parse_filing_effects(reserved_filings)), registry.businesses
    )
    changed = states.where("before != struct(legal_name, legal_type, state)")
    changed = changed.join(
        reserved_filings.selectExpr("id AS filing_id", "transaction_id"), "filing_id"
    )
    upserts = build_version_upserts(
        versions, materialize(to_version_changes(changed, versions.columns))
    )
    store.commit(
        {
            **reservation_changes,
            **counters.build_id_watermarks(last_ids),
            "businesses_version": Upsert(upserts, VERSION_KEY),
        }
    )
    return store.read("businesses_version").select(
        *VERSION_COLUMNS, "legal_name", "legal_type", "state"
    )


def apply_office_changes(store: Store, now: datetime) -> DataFrame:
    """Write the office addresses in due filings to ``addresses_version``. Returns all office addresses."""

    def build_report(filings: DataFrame, registry: Registry) -> DataFrame:
        current_offices = offices.get_current_offices(registry.addresses_version)
        merged = offices.compute_final_offices(
            current_offices, offices.extract_filed_offices(filings)
        )
        return merged.select(
            *offices.OFFICE_ADDRESS_KEY,
            "street",
            "city",
            "region",
            "postal_code",
            "country",
            "filing_id"
        )

    return _apply_part(store, "offices", now, build_report)


def apply_director_changes(store: Store, now: datetime) -> DataFrame:
    """Write the director changes in due filings to ``party_roles_version``. Returns all directors."""
    return _apply_part(
        store, "directors", now, partial(directors.final_directors, today=now.date())
    )


def apply_firm_party_changes(store: Store, now: datetime) -> DataFrame:
    """Write the party lists in due filings to ``party_roles_version``. Returns all proprietors and partners."""
    return _apply_part(store, "owners", now, parties.final_owners)


def apply_corrections(store: Store, now: datetime) -> DataFrame:
    """Apply due corrections: link each to its original filing, add a comment to both, and write the corrected values.

    A corrected business's other due filings are applied in the same batch to preserve filing order.
    """
    links = materialize(
        annotations.get_correction_links(
            get_backlog(store, now), partial(store.lookup, "filings")
        )
    )
    finish_open_batch(store, now)
    filings = get_backlog(store, now)
    corrections = filter_by_keys(filings, links.selectExpr("filing_id AS id"))
    batch = union(
        corrections.where("business_id IS NULL"),
        filter_by_keys(filings, corrections.select("business_id")),
    )
    store.commit(applying.apply_batch(store, batch, now).changes)
    return links.drop("submitter_id", "effective_date")


def apply_court_orders(store: Store, now: datetime) -> DataFrame:
    """Copy the court orders in due filings into the ledger's order columns."""
    batch = get_backlog(store, now)
    orders = materialize(annotations.extract_court_orders(batch))
    store.commit(
        {
            "filings": Upsert(
                get_updated_rows(batch, annotations.to_ledger_order_columns(orders))
            )
        }
    )
    return orders


def rebuild_share_structures(store: Store) -> DataFrame:
    """Rebuild ``share_classes_version`` and ``share_series_version`` from the applied filings."""
    history = materialize(
        structures.build_share_structure_history(store.read("filings"))
    )
    store.commit(
        {
            name: Replace(df)
            for name, df in applying.split_share_history(history).items()
        }
    )
    return history


def rebuild_translations(store: Store) -> DataFrame:
    """Rebuild ``translations_version`` from the applied filings."""
    return _replace(
        store,
        "translations_version",
        structures.build_translation_history(store.read("filings")),
    )


def rebuild_resolutions(store: Store) -> DataFrame:
    """Rebuild ``resolutions`` from the applied filings."""
    return _replace(
        store,
        "resolutions",
        structures.build_resolution_register(store.read("filings")),
    )


def _apply_backlog(store: Store, now: datetime, stored_only: bool = False) -> DataFrame:
    """Apply the due filings, optionally only those of existing businesses. Returns their updated ledger rows."""
    due_ids = get_backlog(store, now).select("id")
    finish_open_batch(store, now)
    filings = get_backlog(store, now)
    batch = filter_to_existing_businesses(store, filings) if stored_only else filings
    result = applying.apply_batch(store, batch, now, keep_legacy_identifiers=True)
    reason_sql = "IF(size(legal_filings) = 0, 'no_legal_filing', 'nothing_to_apply_to') AS reason"
    skipped = parse_filing_effects(
        filings.join(result.filings.select("id"), "id", "left_anti")
    )
    skipped = skipped.where("size(legal_filings) = 0") if stored_only else skipped
    store.commit(
        {
            **result.changes,
            "set_aside_filings": Replace(
                skipped.selectExpr("filing_id", "business_id", reason_sql)
            ),
        }
    )
    return store.lookup("filings", due_ids).where("transaction_id IS NOT NULL")


def _apply_part(
    store: Store,
    part: str,
    now: datetime,
    build_report: Callable[[DataFrame, Registry], DataFrame],
):
    """Write one part of the due filings. Returns a report built from the filings missing it and the pre-write tables."""
    filings = get_filings_missing_part(store, part, now)

    def write_part() -> None:
        (reserved_filings, last_ids, reservation_changes), current_versions = (
            run_concurrently(
                store.spark,
                partial(reserve, store, part, filings),
                partial(applying.open_versions, store, filings, [part]),
            )
        )
        version_changes, last_ids = applying.party_and_address_tables(
            store, reserved_filings, current_versions, last_ids, now, [part]
        )
        store.commit(
            {
                **reservation_changes,
                **version_changes,
                **counters.build_id_watermarks(last_ids),
            }
        )

    return run_concurrently(
        store.spark, partial(build_report, filings, store.registry()), write_part
    )[0]


def _replace(store: Store, name: str, df: DataFrame) -> DataFrame:
    store.commit({name: Replace(df)})
    return store.read(name)
