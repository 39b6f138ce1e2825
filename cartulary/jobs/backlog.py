"""Manage the backlog of pending filings and the open batch, which is applied one part at a time.

A job that writes only offices, directors, owners or business versions reserves a transaction id for each due
filing in ``open_batch``. Those filings remain due. The next job that completes any filing finishes them first,
reusing the reserved ids and skipping the parts already written. This lets the jobs run in any order.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from cartulary.jobs import counters
from cartulary.jobs.applying import apply_batch
from cartulary.operators.ledger import due
from cartulary.operators.primitives.frames import extend, max_across_frames
from cartulary.operators.replay.businesses import assign_transaction_ids
from cartulary.session import materialize
from cartulary.sources.store import Change, ProgressMarker, Replace, Store

# Quarantine tables that block a submission from being applied, mapped to their filing id column.
QUARANTINE_KEYS = {
    "intake_quarantine": "id",
    "invalid_filings": "filing_id",
    "settlement_quarantine": "filing_id",
}

OPEN_BATCH_MARKER = "open_batch"
_SEPARATE_PARTS = ("offices", "directors", "owners", "history")


def exclude_quarantined(store: Store, filings: DataFrame) -> DataFrame:
    """Drop filings whose ``id`` appears in any quarantine table."""
    for table, key in QUARANTINE_KEYS.items():
        filings = store.unseen(
            table, filings.withColumnRenamed("id", key), [key]
        ).withColumnRenamed(key, "id")
    return filings


def get_backlog(store: Store, now: datetime) -> DataFrame:
    """Return the due filings that are not quarantined."""
    return exclude_quarantined(store, due(store.read("filings"), now))


def filter_to_existing_businesses(store: Store, filings: DataFrame) -> DataFrame:
    """Keep only filings whose business exists in the store."""
    business_ids = store.read("businesses").selectExpr("id AS business_id")
    return filings.join(business_ids, "business_id").select(*filings.columns)


def get_written_parts(store: Store) -> list[str]:
    """Return the parts of the open batch that are already written, or an empty list if no batch is open."""
    return [
        part for part in _SEPARATE_PARTS if store.mark(f"{OPEN_BATCH_MARKER}_{part}")
    ]


def finish_open_batch(store: Store, now: datetime) -> None:
    """Apply the remaining parts of the open batch, if there is one, and complete its filings."""
    if written_parts := get_written_parts(store):
        reserved = store.read(OPEN_BATCH_MARKER)
        filings = store.lookup("filings", reserved.selectExpr("filing_id AS id"))
        changes = apply_batch(
            store, filings, now, reserved=reserved, done=written_parts
        ).changes
        store.commit(
            {
                **changes,
                **{
                    f"{OPEN_BATCH_MARKER}_{part}": ProgressMarker(None)
                    for part in written_parts
                },
            }
        )


def get_filings_missing_part(store: Store, part: str, now: datetime) -> DataFrame:
    """Return the due filings whose ``part`` is not written yet. Finish the open batch first if the backlog changed."""
    if get_written_parts(store):
        pending_ids = filter_to_existing_businesses(
            store, get_backlog(store, now)
        ).select("id")
        reserved_ids = store.read(OPEN_BATCH_MARKER).select("filing_id")
        if (
            not pending_ids.union(reserved_ids)
            .groupBy("id")
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            finish_open_batch(store, now)
    filings = get_backlog(store, now)
    return materialize(
        filings.limit(0)
        if part in get_written_parts(store)
        else filings.hint("rebalance")
    )


def reserve(
    store: Store, part: str, filings: DataFrame, after: int | None = None
) -> tuple:
    """Return existing businesses' filings with reserved transaction ids, the highest ids, and the changes to commit.

    A new batch takes the transaction ids following ``after``, which defaults to the highest one in use.
    """
    last = counters.last_ids(store)
    changes = dict[str, Change]({f"{OPEN_BATCH_MARKER}_{part}": ProgressMarker(1)})
    if get_written_parts(store):
        reserved = store.read(OPEN_BATCH_MARKER)
    else:
        pending = filter_to_existing_businesses(store, filings).selectExpr(
            "id AS filing_id", "effective_date"
        )
        reserved = assign_transaction_ids(
            pending, last.transaction if after is None else after
        ).drop("effective_date")
        last = last._replace(
            transaction=max(
                last.transaction, max_across_frames(reserved.select("transaction_id"))
            )
        )
        changes[OPEN_BATCH_MARKER] = Replace(reserved)
    with_transactions = filings.drop("transaction_id").join(
        reserved.withColumnRenamed("filing_id", "id"), "id"
    )
    return materialize(extend(with_transactions, founds="false")), last, changes
