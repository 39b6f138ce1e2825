"""Views of the filing ledger: histories, derived statuses, latest filings and comments."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import (
    filled,
    first_matching_label,
    holds,
    is_null_or_empty,
    named,
    is_in,
)
from cartulary.functions.dates import newest_first
from cartulary.functions.documents import (
    ordered_legal_filing_keys,
    may_contain_other_filings,
    with_bodies,
)
from cartulary.functions.names import submitted_by_staff, user_display_name
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.intervals import find_previous_smaller
from cartulary.operators.primitives.ordered import running_count, scan
from cartulary.session import materialize
from cartulary.sources.registry import Registry

PAGE_SIZE = 25
STAFF_LABEL = "Registry Staff"
STUCK_FILING_THRESHOLD = timedelta(hours=1)


def get_unapplied_filings(filings: DataFrame) -> DataFrame:
    """Return the filings that have no transaction yet."""
    return filings.where("transaction_id IS NULL")


def applied(filings: DataFrame) -> DataFrame:
    """Return the filings that have been applied to a business."""
    return filings.where("transaction_id IS NOT NULL AND business_id IS NOT NULL")


def due(filings: DataFrame, now: datetime) -> DataFrame:
    """Return the backlog of paid, unapplied filings effective at or before ``now``."""
    return get_unapplied_filings(filings).where(is_due(now))


def is_due(now: datetime) -> Column:
    """Return whether an unapplied filing is paid and effective at or before ``now``."""
    return F.expr("status = 'PAID'") & (F.col("effective_date") <= F.lit(now))


def find_filings(
    filings: DataFrame,
    keys: DataFrame,
    statuses: Sequence[str] = (),
    filing_types: Sequence[str] = (),
    since: datetime | None = None,
    order_by: Sequence[str] = ("filing_date", "effective_date"),
) -> DataFrame:
    """Look up the filings that match each distinct row of ``keys`` on its columns and pass the given filters.

    Returns a ``lookup`` struct (the key), ``match_no`` (1 for the newest filing by ``order_by``) and the
    filing's columns. An unmatched key gets a single row with ``match_no`` 0.
    """
    if statuses:
        filings = filings.where(is_in("status", statuses))
    if filing_types:
        filings = filings.where(is_in("filing_type", filing_types))
    if since:
        filings = filings.where(F.col("filing_date") >= F.lit(since))
    lookup_keys = keys.dropna().distinct().withColumn("lookup", F.struct(*keys.columns))
    matches = materialize(filings.join(lookup_keys, keys.columns))
    ranked = scan(
        matches,
        keys.columns,
        [*map(newest_first, order_by), "-id"],
        match_no=running_count(),
    )
    unmatched_keys = lookup_keys.join(
        matches.select(*keys.columns).distinct(), keys.columns, "left_anti"
    )
    results = union(ranked, unmatched_keys.selectExpr("lookup", "0L AS match_no"))
    return results.select("lookup", "match_no", *filings.columns)


def with_parent_filing(df: DataFrame, filings: DataFrame) -> DataFrame:
    """Add a ``parent`` struct with the id, type and status of the filing that corrects each row, if any."""
    parents = filings.selectExpr(
        "id AS parent_filing_id", "struct(id, filing_type, status) AS parent"
    )
    corrected = filings.select("id", "parent_filing_id").join(
        parents, "parent_filing_id"
    )
    # Most filings have no parent, so join on the filing's own id to avoid partition skew from null join keys.
    return df.join(corrected.select("id", "parent"), "id", "left")


def legal_filing_index(filings: DataFrame) -> DataFrame:
    """Return one row per legal filing in the ledger, numbered in the order it is applied within its filing."""
    exploded = with_bodies(filings, {}).select(
        "*", F.posexplode(ordered_legal_filing_keys()).alias("position", "legal_filing")
    )
    return exploded.selectExpr(
        "id AS filing_id",
        "position",
        "legal_filing",
        "legal_filing <=> filing_type AS is_main",
        "business_id",
        "status",
    )


def filing_ledger(
    registry: Registry,
    statuses: Sequence[str] = ("COMPLETED", "PAID"),
    for_staff: bool = False,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each business's paginated filing history, newest first. Staff names are masked unless ``for_staff``."""
    filtered_filings = registry.filings.where(is_in("status", statuses)).dropna(
        subset="business_id"
    )
    entries = extend(
        filtered_filings, comment_count="bigint(coalesce(array_size(comments), 0))"
    )
    entries = scan(
        entries,
        ["business_id"],
        [newest_first("filing_date"), "-id"],
        entry_no=running_count(),
    )
    users = registry.registry_users.where("username != ''").select(
        *named(
            submitter_id="id",
            user_name=F.coalesce(filled(user_display_name()), "username"),
        )
    )
    visible_name = (
        F.col("user_name")
        if for_staff
        else F.when(~submitted_by_staff(), F.col("user_name"))
    )
    return with_parent_filing(
        entries.join(users, "submitter_id", "left"), registry.filings
    ).select(
        *named(
            filing_id="id",
            business_id="business_id",
            entry_no="entry_no",
            page=f"(entry_no - 1) DIV {page_size} + 1",
            filing_type="filing_type",
            status="status",
            submitter=F.coalesce(visible_name, F.lit(STAFF_LABEL)),
            comment_count="comment_count",
            correction_id="parent.id",
            correction_status="parent.status",
            future_effective=holds("effective_date > payment_completion_date"),
        )
    )


def filing_headers(filings: DataFrame) -> DataFrame:
    """Return each filing's derived status, lock and correction flags, affected filings and comments."""
    status_conditions = {
        "PENDING_CORRECTION": "status = 'PENDING_CORRECTION'",
        "EPOCH": "filing_type = 'epoch'",
        "CORRECTED": "transaction_id IS NOT NULL AND parent.status = 'COMPLETED'",
        "COMPLETED": "transaction_id IS NOT NULL",
        "PAID": "payment_completion_date IS NOT NULL OR source = 'LEGACY'",
        "PENDING": "payment_id != ''",
    }
    children = (
        filings.dropna(subset="parent_filing_id")
        .groupBy(F.col("parent_filing_id").alias("id"))
        .agg(F.sort_array(F.collect_list("id")).alias("affected"))
    )
    sorted_comments = "sort_array(transform(comments, (entry, position) -> (entry.created_at, position, entry.comment)))"
    return (
        with_parent_filing(filings, filings)
        .join(children, "id", "left")
        .select(
            *named(
                filing_id="id",
                derived_status=first_matching_label(status_conditions, "DRAFT"),
                locked=holds(
                    "deletion_locked OR payment_id != '' OR legacy_event_id IS NOT NULL"
                ),
                is_corrected=holds(
                    "parent.filing_type = 'correction' AND parent.status = 'COMPLETED'"
                ),
                correction_pending=holds(
                    "parent.filing_type = 'correction' AND parent.status = 'PENDING_CORRECTION'"
                ),
                affected_filings="coalesce(affected, array())",
                comments=f"coalesce(array_compact({sorted_comments}.comment), array())",
            )
        )
    )


def latest_filings(filings: DataFrame, today: date) -> DataFrame:
    """Return the latest filings per business and filing type, with incomplete and completed-this-year counts.

    ``latest_of_type_id`` is null while a newer filing of the type is incomplete.
    ``latest_containing_id`` also considers filings that include the type as a secondary legal filing.
    """
    dated_filings = extend(
        filings.dropna(subset=["business_id", "filing_date"]),
        completed="status <=> 'COMPLETED'",
    )
    filing_types = F.array_compact(
        F.array_union(F.array("filing_type"), ordered_legal_filing_keys())
    )
    parse_input = extend(
        dated_filings,
        filing_json=F.when(may_contain_other_filings(), F.col("filing_json")),
    )
    summary = (
        extend(with_bodies(parse_input, {}), type=F.explode(filing_types))
        .groupBy("business_id", "type")
        .agg(
            *named(
                newest="max(struct(filing_date, completed, id)) FILTER (WHERE type = filing_type)",
                filing_date="max(filing_date) FILTER (WHERE completed)",
                incomplete="count_if(type = filing_type AND status != 'COMPLETED')",
                completed_this_year=f"count_if(type = filing_type AND completed AND year(filing_date) >= {today.year})",
            )
        )
    )
    max_id_per_timestamp = (
        dated_filings.where("completed")
        .groupBy("business_id", "filing_date")
        .agg(F.max("id").alias("last_id"))
    )
    return summary.join(
        max_id_per_timestamp, ["business_id", "filing_date"], "left"
    ).selectExpr(
        "business_id",
        "type AS filing_type",
        "IF(newest.completed, newest.id, NULL) AS latest_of_type_id",
        "last_id AS latest_containing_id",
        "incomplete",
        "completed_this_year",
    )


def previous_completed_filing(
    target_filings: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return the latest completed filing that precedes each target filing by both id and effective date."""
    completed = filings.where("status = 'COMPLETED' AND business_id IS NOT NULL")
    lookup_keys = target_filings.dropna(subset="business_id").select(
        "id", "business_id", "effective_date"
    )
    previous_filings = find_previous_smaller(
        lookup_keys, completed, "business_id", "effective_date", "id"
    )
    return previous_filings.selectExpr(
        "id AS filing_id",
        "business_id",
        "found.value AS previous_filing_id",
        "found.time AS previous_effective_date",
    )


def stuck_filings(registry: Registry, now: datetime) -> DataFrame:
    """Return the filings that were paid over an hour ago and are still not applied."""
    paid_at = F.col("payment_completion_date")
    overdue = registry.filings.where(
        F.expr("status = 'PAID'") & (paid_at < F.lit(now - STUCK_FILING_THRESHOLD))
    )
    identifiers = registry.businesses.selectExpr("id AS business_id", "identifier")
    return overdue.join(identifiers, "business_id", "left").select(
        *named(
            filing_id="id",
            identifier="coalesce(identifier, temp_reg)",
            filing_type="filing_type",
            waiting_seconds=F.timestamp_diff("SECOND", paid_at, F.lit(now)),
            awaiting_effective_date=holds(F.col("effective_date") > F.lit(now)),
        )
    )


def comment_feed(registry: Registry) -> DataFrame:
    """Combine business and filing comments into one feed per business, newest first."""
    comment_targets = union(
        registry.businesses.selectExpr(
            "'business' AS target", "id AS target_id", "id AS business_id", "comments"
        ),
        registry.filings.selectExpr(
            "'filing' AS target", "id AS target_id", "business_id", "comments"
        ),
    )
    entries = comment_targets.selectExpr(
        "*", "posexplode(comments) AS (position, entry)"
    )
    entries = entries.select(
        "target", "target_id", "position", "business_id", "entry.*"
    )
    order_by = [newest_first("created_at"), "target", "target_id", "position"]
    authors = registry.registry_users.select(
        *named(staff_id="id", author=user_display_name())
    )
    feed = scan(entries, ["business_id"], order_by, entry_no=running_count()).join(
        authors, "staff_id", "left"
    )
    return feed.select(
        "target",
        "target_id",
        "position",
        "business_id",
        "entry_no",
        "created_at",
        "author",
        "comment",
    ).withColumn("is_empty", is_null_or_empty("comment"))
