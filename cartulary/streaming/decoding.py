"""Worker that decodes raw queue deliveries into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.functions.messages import DELIVERY_COLUMNS, SUBJECT_COLUMNS
from cartulary.operators.primitives.frames import union
from cartulary.sources.store import Append, Change, Store
from cartulary.streaming.runner import Feed, consume_deliveries, quarantine_deliveries


def decode_messages(store: Store, feed: Feed = Feed()) -> DataFrame:
    """Route each delivery to ``<subject>_messages`` or ``undecodable_messages``, and return every ``verdict``."""

    def process_batch(deliveries_df: DataFrame) -> dict[str, Change]:
        decoded_df = deliveries_df.where("verdict = 'ok'")
        changes = {
            f"{subject}_messages": Append(
                decoded_df.where(F.col("subject") == subject).select(
                    *DELIVERY_COLUMNS, "reference", *named(**columns)
                ),
                ranged_by="seq",
            )
            for subject, columns in SUBJECT_COLUMNS.items()
        }
        return {**changes, "undecodable_messages": quarantine_deliveries(deliveries_df)}

    consume_deliveries(store, feed, "decoder", (), process_batch)
    decoded_dfs = (
        store.read(f"{subject}_messages").selectExpr(
            *DELIVERY_COLUMNS, "'ok' AS verdict", "reference"
        )
        for subject in SUBJECT_COLUMNS
    )
    return union(
        *decoded_dfs,
        store.read("undecodable_messages").selectExpr(
            *DELIVERY_COLUMNS, "reason AS verdict"
        ),
    )
