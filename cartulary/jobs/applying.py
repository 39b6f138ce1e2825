"""Compute the store changes that apply a batch of filings. Jobs and the filer worker commit them.

``apply_batch`` is the only code that completes a submission, and it always includes all of its effects. It
reads stored rows only for the batch's businesses, and skips tables that no filing in the batch affects.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FILING_ROLES, FOUNDING_FILING_TYPES, INSERT, OWNER_ROLES
from cartulary.functions.columns import is_in
from cartulary.functions.documents import may_hold
from cartulary.jobs import counters
from cartulary.operators.history import SNAPSHOT_KEY
from cartulary.operators.industries import lookup_industries
from cartulary.operators.primitives.frames import (
    extend,
    max_across_frames,
    last_row_per_group,
    align_to_schema,
    union,
    get_updated_rows,
    upsert,
)
from cartulary.operators.primitives.versions import VERSION_KEY, build_version_upserts
from cartulary.operators.replay import (
    annotations,
    directors,
    founding,
    offices,
    parties,
    records,
    structures,
)
from cartulary.operators.replay.businesses import (
    to_version_changes,
    compute_business_states,
    parse_filing_effects,
    assign_transaction_ids,
)
from cartulary.operators.replay.metadata import build_completion_updates
from cartulary.operators.replay.records import LastIds
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry
from cartulary.sources.store import Append, Change, Store, Upsert

# Roles that a filing only appends. Directors and owners are merged with the active ones instead.
APPEND_ONLY_ROLES = (*FILING_ROLES, "custodian", "liquidator")

# JSON keys for each part of batch processing. A document can affect a part only if it has one of its keys.
DOCUMENT_KEYS_BY_PART = {
    "offices": ("offices", "custodialOffice"),
    "directors": ("changeOfDirectors", "transition", "incorporationApplication"),
    "owners": parties.OWNER_LIST_FILINGS,
    "parties": ("parties",),
    "structures": structures.RELEVANT_JSON_KEYS,
    "corrections": ("correction",),
}
ROLES = "party_roles_version"
ADDRESSES = "addresses_version"
PARTS_BY_TABLE = {ROLES: {"directors", "owners", "parties"}, ADDRESSES: {"offices"}}


@dataclass(frozen=True)
class BatchResult:
    """The result of a batch: the changes to commit, the applied filings, and the new (``founded``) businesses.

    Each row of ``filings`` has the filing's ledger columns, its ``legal_filings`` and its business's ``identifier``.
    """

    changes: dict[str, Change]
    filings: DataFrame
    founded: DataFrame


def apply_batch(
    store: Store,
    submissions: DataFrame,
    now: datetime,
    keep_legacy_identifiers: bool = False,
    reserved: DataFrame | None = None,
    done: Collection[str] = (),
) -> BatchResult:
    """Apply ledger rows to every table, skipping rows that have no legal filing or no business.

    ``reserved`` maps filings to previously reserved transaction ids, and ``done`` lists the parts
    already written under those ids.
    """
    batch, last = run_concurrently(
        store.spark,
        lambda: materialize(submissions.hint("rebalance")),
        partial(counters.last_ids, store),
    )
    parts = get_affected_parts(batch) - set(done)
    effects, open_rows, new_businesses, stored = run_concurrently(
        store.spark,
        lambda: materialize(
            parse_filing_effects(batch).where("size(legal_filings) > 0")
        ),
        partial(open_versions, store, batch, parts),
        partial(
            _build_new_businesses, store, batch, last.business, keep_legacy_identifiers
        ),
        lambda: materialize(
            store.lookup("businesses", batch.selectExpr("business_id AS id"))
        ),
    )
    businesses = union(
        stored, align_to_schema(stored, extend(new_businesses, id="business_id"))
    )
    effects = _resolve_businesses(effects, new_businesses, businesses)
    effects = (
        assign_transaction_ids(effects, last.transaction)
        if reserved is None
        else effects.join(reserved, "filing_id")
    )
    assignments = effects.selectExpr(
        "filing_id AS id", *SNAPSHOT_KEY, "founds", "legal_filings"
    )
    applied = materialize(batch.drop(*SNAPSHOT_KEY).join(assignments, "id"))

    def build_business_and_ledger_changes() -> dict[str, Change]:
        states = materialize(compute_business_states(effects, businesses))
        completed = _build_completed_filings(applied, states, new_businesses, now).drop(
            "founds", "legal_filings"
        )
        business_changes, ledger_rows = run_concurrently(
            store.spark,
            partial(_build_business_changes, store, states, stored),
            lambda: (
                _link_corrections(store, batch, completed, now)
                if "corrections" in parts
                else completed
            ),
        )
        return {**business_changes, "filings": Upsert(ledger_rows)}

    (
        core_changes,
        (version_changes, last),
        structure_changes,
        number_watermarks,
        (max_transaction_id, max_business_id),
    ) = run_concurrently(
        store.spark,
        build_business_and_ledger_changes,
        partial(party_and_address_tables, store, applied, open_rows, last, now, parts),
        lambda: (
            _build_structure_changes(store, applied) if "structures" in parts else {}
        ),
        partial(counters.number_marks, new_businesses),
        applied.selectExpr(
            "coalesce(max(transaction_id), 0)", "coalesce(max(business_id), 0)"
        ).first,
    )
    last = last._replace(
        transaction=max(max_transaction_id, last.transaction),
        business=max(max_business_id, last.business),
    )
    with_identifiers = applied.join(
        businesses.selectExpr("id AS business_id", "identifier"), "business_id"
    )
    return BatchResult(
        {
            **core_changes,
            **version_changes,
            **structure_changes,
            **number_watermarks,
            **counters.build_id_watermarks(last),
        },
        with_identifiers,
        new_businesses,
    )


def get_affected_parts(batch: DataFrame) -> set[str]:
    """Return the parts that any document in the batch may affect, without parsing the JSON."""
    flags = batch.select(
        *(F.bool_or(may_hold(keys)) for keys in DOCUMENT_KEYS_BY_PART.values())
    ).first()
    return {
        part for part, is_affected in zip(DOCUMENT_KEYS_BY_PART, flags) if is_affected
    }


def open_versions(
    store: Store, batch: DataFrame, parts: Collection[str]
) -> dict[str, DataFrame]:
    """Return the open versions for the batch's businesses from each version table that ``parts`` affect."""

    def read_open_versions(table: str) -> DataFrame:
        business_versions = store.lookup(table, batch.select("business_id")).where(
            "end_transaction_id IS NULL"
        )
        # Look up again by id: a later open version may belong to another business, and it takes precedence.
        return materialize(
            store.lookup(table, business_versions.select("id")).where(
                "end_transaction_id IS NULL"
            )
        )

    tables = [
        table
        for table, table_parts in PARTS_BY_TABLE.items()
        if table_parts & set(parts)
    ]
    return dict(
        zip(
            tables,
            run_concurrently(
                store.spark, *(partial(read_open_versions, table) for table in tables)
            ),
        )
    )


def party_and_address_tables(
    store: Store,
    applied: DataFrame,
    stored: dict[str, DataFrame],
    last: LastIds,
    now: datetime,
    parts: Collection[str],
) -> tuple[dict[str, Change], LastIds]:
    """Build the role and address version upserts for ``parts`` against the ``stored`` open versions.

    The filings must already have transaction ids. Also returns the updated highest ids in use.
    """
    registry = store.registry().replacing(
        **{ADDRESSES: store.read(ADDRESSES).limit(0), **stored}
    )

    def build_office_changes() -> DataFrame:
        filed_offices = offices.extract_filed_offices(
            applied, offices.ALL_OFFICE_FILINGS
        )
        return materialize(
            offices.compute_office_changes(
                offices.get_current_offices(stored[ADDRESSES]), filed_offices
            )
        )

    def build_upsert(table: str, rows: DataFrame) -> Upsert:
        changes = materialize(align_to_schema(registry.table(table), rows))
        return Upsert(
            build_version_upserts(registry.table(table), changes), VERSION_KEY
        )

    staged_roles, office_changes = run_concurrently(
        store.spark,
        lambda: (
            records.stage_role_changes(
                _build_role_changes(registry, applied, now, parts), last
            )
            if ROLES in stored
            else None
        ),
        lambda: build_office_changes() if ADDRESSES in stored else None,
    )

    def build_address_changes() -> tuple[dict[str, Change], LastIds]:
        updated_ids, address_dfs = (
            (last.after(staged_roles), [records.build_party_address_rows(staged_roles)])
            if staged_roles
            else (last, [])
        )
        if office_changes:
            address_dfs.append(
                records.build_office_address_rows(office_changes, updated_ids.address)
            )
            updated_ids = updated_ids._replace(
                address=max(
                    updated_ids.address, max_across_frames(address_dfs[-1].select("id"))
                )
            )
        return (
            {ADDRESSES: build_upsert(ADDRESSES, union(*address_dfs))}
            if address_dfs
            else {}
        ), updated_ids

    role_changes, (address_changes, updated_ids) = run_concurrently(
        store.spark,
        lambda: (
            {
                ROLES: build_upsert(
                    ROLES, records.build_role_rows(staged_roles, stored[ROLES])
                )
            }
            if staged_roles
            else {}
        ),
        build_address_changes,
    )
    return role_changes | address_changes, updated_ids


def bulk_load_businesses(
    store: Store,
    new_businesses: DataFrame,
    filings: DataFrame,
    last: LastIds,
    now: datetime,
) -> dict[str, Change]:
    """Build the appends that load external businesses with their founding ``filings``, offices and parties.

    No existing rows have to be merged or closed, so this is much cheaper than ``apply_batch``.
    """
    filings = materialize(filings)
    effects = assign_transaction_ids(parse_filing_effects(filings), last.transaction)
    transactions = effects.select("filing_id", "transaction_id")
    inserts = extend(
        effects.join(new_businesses.drop("business_id", "effective_date"), "filing_id"),
        id="business_id",
        operation_type=F.lit(INSERT),
        founds="true",
        before="struct(legal_name, legal_type, state)",
        naics_before="naics_code",
        last_ar_year="int(NULL)",
    )
    completed, staged_roles = run_concurrently(
        store.spark,
        lambda: materialize(
            get_updated_rows(filings, build_completion_updates(inserts, now))
        ),
        lambda: records.stage_role_changes(
            parties.extract_role_appointments(filings).join(transactions, "filing_id"),
            last,
        ),
    )
    new_offices = last_row_per_group(
        offices.extract_filed_offices(completed, FOUNDING_FILING_TYPES),
        offices.OFFICE_ADDRESS_KEY,
        ["step"],
    )
    new_offices = materialize(
        extend(
            new_offices, transaction_id="step.transaction_id", address_id="bigint(NULL)"
        )
    )
    rows_by_table = {
        "businesses": inserts,
        "businesses_version": inserts,
        "filings": completed,
        "party_roles_version": staged_roles,
        "addresses_version": union(
            records.build_party_address_rows(staged_roles),
            records.build_office_address_rows(
                new_offices, last.after(staged_roles).address
            ),
        ),
    }
    changes = {
        name: Append(align_to_schema(store.read(name), rows))
        for name, rows in rows_by_table.items()
    }
    return {**changes, **counters.reset_id_watermarks()}


def split_share_history(history: DataFrame) -> dict[str, DataFrame]:
    """Split a share history into the share class and share series version tables."""
    return {
        "share_classes_version": history.where("series_position < 0").drop(
            "series_position"
        ),
        "share_series_version": history.where("series_position >= 0").drop(
            "par_value", "currency"
        ),
    }


def _build_new_businesses(
    store: Store, batch: DataFrame, last_id: int, keep_legacy_identifiers: bool
) -> DataFrame:
    """Build the businesses that a batch creates. A missing industry description defaults to the NAICS class title."""
    registry = store.registry()
    unassigned_filings = batch.where("business_id IS NULL")
    type_checks = F.bool_or(is_in("filing_type", FOUNDING_FILING_TYPES)), F.bool_or(
        F.col("filing_type") == "conversion"
    )
    has_founding_filings, has_conversions = unassigned_filings.select(
        *type_checks
    ).first()
    new_businesses = store.spark.read.load([], "parquet", founding.NEW_BUSINESS_SCHEMA)
    if has_founding_filings:
        last_numbers = counters.get_last_issued_numbers(store)
        base_rows = founding.build_new_businesses(
            unassigned_filings,
            registry.businesses,
            last_id,
            last_numbers,
            keep_legacy_identifiers,
        )
        with_industries = lookup_industries(base_rows, registry.industry_codes)
        with_descriptions = extend(
            with_industries,
            naics_description="coalesce(naics_description, class_title)",
        )
        new_businesses = materialize(align_to_schema(new_businesses, with_descriptions))
    if has_conversions:
        last_id = max(last_id, max_across_frames(new_businesses.select("business_id")))
        used_identifiers = union(
            registry.businesses.select("identifier"),
            new_businesses.select("identifier"),
        )
        new_businesses = union(
            new_businesses,
            founding.build_converted_businesses(
                unassigned_filings, used_identifiers, last_id
            ),
        )
    return new_businesses


def _resolve_businesses(
    effects: DataFrame, new_businesses: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Match each filing to an existing business or the one it creates (``founds``), dropping unmatched filings."""
    resolved = effects.join(
        new_businesses.selectExpr("filing_id", "business_id AS new_id"),
        "filing_id",
        "left",
    )
    resolved = extend(
        resolved,
        business_id="coalesce(business_id, new_id)",
        founds="new_id IS NOT NULL",
    )
    return resolved.join(businesses.selectExpr("id AS business_id"), "business_id")


def _build_completed_filings(
    applied: DataFrame, states: DataFrame, new_businesses: DataFrame, now: datetime
) -> DataFrame:
    """Set the ledger rows' status, metadata and court order columns, and add new identifiers to their documents."""
    court_orders = annotations.to_ledger_order_columns(
        annotations.extract_court_orders(applied)
    )
    updates = build_completion_updates(states, now).join(court_orders, "id", "left")
    completed = applied.drop(*updates.columns[1:]).join(updates, "id")
    return founding.with_new_identifiers(completed, new_businesses)


def _link_corrections(
    store: Store, batch: DataFrame, completed: DataFrame, now: datetime
) -> DataFrame:
    """Return the completed rows plus the filings they correct, with correction links and comments added."""
    completed, links = run_concurrently(
        store.spark,
        partial(materialize, completed),
        lambda: materialize(
            annotations.get_correction_links(batch, partial(store.lookup, "filings"))
        ),
    )
    linked_filings = store.lookup(
        "filings", links.selectExpr("explode(array(filing_id, original_id)) AS id")
    )
    corrected = materialize(
        annotations.apply_correction_links(
            upsert(linked_filings, completed, ["id"]), links, now
        )
    )
    return upsert(completed, corrected, ["id"])


def _build_business_changes(
    store: Store, states: DataFrame, stored: DataFrame
) -> dict[str, Change]:
    history = store.lookup("businesses_version", stored.select("id"))
    versions = to_version_changes(states, history.columns, "founds")
    latest = last_row_per_group(versions, ["id"], ["transaction_id"]).join(
        stored.select("id", "comments"), "id", "left"
    )
    return {
        "businesses": Upsert(latest.select(*stored.columns)),
        "businesses_version": Upsert(
            build_version_upserts(history, versions), VERSION_KEY
        ),
    }


def _build_structure_changes(store: Store, applied: DataFrame) -> dict[str, Change]:
    """Recompute the tables derived solely from the ledger, for businesses whose new filings affect them."""
    new_filings = materialize(
        structures.filter_relevant_filings(applied).select(
            "id", *SNAPSHOT_KEY, "filing_type", "filing_json"
        )
    )
    prior_filings = store.lookup("filings", new_filings.select("business_id")).dropna(
        subset="transaction_id"
    )
    filings = materialize(
        union(
            structures.filter_relevant_filings(prior_filings).select(
                *new_filings.columns
            ),
            new_filings,
        ).hint("rebalance")
    )
    shares, translations, resolutions = run_concurrently(
        store.spark,
        lambda: materialize(structures.build_share_structure_history(filings)),
        lambda: structures.build_translation_history(filings),
        lambda: structures.build_resolution_register(filings),
    )
    tables = {
        **split_share_history(shares),
        "translations_version": translations,
        "resolutions": resolutions,
        "filing_documents": structures.extract_attached_files(filings),
    }
    return {name: Upsert(rows, ["business_id"]) for name, rows in tables.items()}


def _build_role_changes(
    registry: Registry, applied: DataFrame, now: datetime, parts: Collection[str]
) -> DataFrame:
    """Build all role changes for the given ``parts``, each with its transaction id."""
    non_founding_filings = applied.where("NOT founds")

    def build_director_changes() -> DataFrame:
        entries = union(
            directors.extract_director_entries(non_founding_filings),
            directors.extract_roster_entries(non_founding_filings),
        )
        initial_directors = parties.get_initial_roles(registry, "director").select(
            "id", "origin", "business_id", "name"
        )
        return extend(
            directors.compute_director_changes(entries, initial_directors, now.date()),
            position="step",
        )

    builders = {
        "directors": build_director_changes,
        "owners": lambda: parties.compute_owner_changes(
            non_founding_filings, parties.get_initial_roles(registry, *OWNER_ROLES)
        ),
        "parties": lambda: extend(
            parties.extract_role_appointments(applied),
            if_founding=~is_in("role", APPEND_ONLY_ROLES),
        ),
    }
    changes = union(
        *run_concurrently(
            registry.spark, *(builders[part] for part in builders if part in parts)
        )
    )
    changes = changes.join(
        applied.selectExpr("id AS filing_id", "transaction_id", "founds"), "filing_id"
    )
    return (
        changes.where("founds OR if_founding IS NOT TRUE")
        if "parties" in parts
        else changes
    )
