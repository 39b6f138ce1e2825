"""Runs the payment, filer and email workers as a pipeline, each consuming the previous worker's output queue."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.jobs.intake import build_release_changes
from cartulary.sources.store import Change, Store
from cartulary.streaming.emails import build_notices
from cartulary.streaming.filer import apply_announced_filings
from cartulary.streaming.payments import process_payments
from cartulary.streaming.runner import Feed


def follow_payments(
    store: Store, now: datetime | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Process payments, apply their filings and build the notices. Deferred filings wait for their effective date.

    Returns one row per paid filing with the filer's outcome (``held`` if there is none yet) and the
    recipients of its PAID and COMPLETED notices.
    """

    def release_effective_filings() -> dict[str, Change]:
        as_of = F.lit(now or datetime.now(UTC))
        effective_df = store.read("paid_filings").where(
            ~F.col("released") & (F.col("effective_date") <= as_of)
        )
        unreleased_df = store.unseen(
            "released_filings",
            effective_df.withColumn("released_at", as_of),
            ["filing_id"],
        )
        return (
            {}
            if unreleased_df.isEmpty()
            else build_release_changes(store, unreleased_df)
        )

    def run_downstream_workers() -> None:
        store.transact(release_effective_filings)
        apply_announced_filings(store, now, Feed(store_only=True))
        build_notices(store, now, to_listed_contacts=True, feed=Feed(store_only=True))

    process_payments(store, feed, then=run_downstream_workers)
    summary_df = store.read("paid_filings").join(
        store.read("announced_filings"), "filing_id", "left"
    )
    for stage in ("PAID", "COMPLETED"):
        notices_df = store.read("notification_outbox").where(F.col("stage") == stage)
        recipients_expr = f"recipients AS {stage.lower()}_recipients"
        notices_df = notices_df.selectExpr(
            "filing_id", "notice_type AS filing_type", recipients_expr
        )
        summary_df = summary_df.join(notices_df, ["filing_id", "filing_type"], "left")
    output_columns = (
        "filing_id",
        "paid_at",
        "outcome",
        "paid_recipients",
        "completed_recipients",
        "transaction_id",
    )
    return summary_df.select(*output_columns).fillna("held", "outcome")
