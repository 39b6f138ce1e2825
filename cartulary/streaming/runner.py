"""Micro-batch runner for queue workers.

Deliveries can be duplicated and arrive arbitrarily late, so their state cannot be expired with a watermark.
Workers therefore keep state in store tables instead of executor memory, and read only the key ranges
that a batch touches. Each micro-batch commits its output atomically with the keys of the deliveries it
processed. A batch replayed after a failure skips those deliveries, which gives exactly-once semantics.
Workers can share a store and consume the messages that other workers enqueue in it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartulary.functions.columns import ColumnOrName, column, named
from cartulary.functions.messages import DELIVERY_COLUMNS, decode
from cartulary.operators.primitives.frames import union
from cartulary.session import materialize
from cartulary.sources.schemas import SCHEMAS
from cartulary.sources.store import Append, Change, ProgressMarker, Store


@dataclass(frozen=True)
class Feed:
    """Input source and trigger configuration for a worker.

    By default, the worker processes the available Parquet files in the store's source and then stops.
    ``stream`` overrides the input with any streaming DataFrame that has the table's columns, ``store_only``
    disables file input, and ``every`` (e.g. "30 seconds") runs the worker continuously at that trigger interval.
    """

    stream: DataFrame | None = None
    every: str | None = None
    files_per_batch: int = 1000
    store_only: bool = False

    def run(
        self,
        store: Store,
        table: str,
        worker: str,
        preprocess: Callable[[DataFrame], DataFrame],
        batch_handler: Callable[[DataFrame], None],
        catch_up: Callable[[], None],
    ) -> None:
        """Pass each preprocessed micro-batch of a table to ``batch_handler``, resuming from the worker's checkpoint.

        ``catch_up`` runs after every micro-batch and once at the end. In a continuously running worker,
        every commit to the store triggers a micro-batch.
        """

        def process_batch(batch: DataFrame, _: int) -> None:
            prepared_df = materialize(preprocess(batch))
            if not (self.every and prepared_df.isEmpty()):
                batch_handler(prepared_df)
            catch_up()

        streams = self._streams(store, table)
        trigger = {"availableNow": True}
        if self.every:
            catch_up()
            streams.append(
                store.spark.readStream.text(store.manifest_path("*")).where(
                    "value IS NULL"
                )
            )
            worker = f"{worker}_running"
            trigger = {"processingTime": self.every}
        if streams:
            writer = union(*streams).to(StructType.fromDDL(SCHEMAS[table])).writeStream
            checkpoint = f"{store.root}/_checkpoints/{worker}"
            writer.foreachBatch(process_batch).trigger(**trigger).start(
                checkpointLocation=checkpoint
            ).awaitTermination()
        catch_up()

    def _streams(self, store: Store, table: str) -> list[DataFrame]:
        if self.stream is not None:
            return [self.stream]
        if self.store_only or store.source is None:
            return []
        reader = store.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Use a glob pattern so the path can be either a single file or a directory of incoming files.
        return [reader.parquet(f"{store.source}/{{{table}}}.parquet")]


def consume_deliveries(
    store: Store,
    feed: Feed,
    worker: str,
    subjects: Sequence[str],
    handler: Callable[[DataFrame], dict[str, Change]],
    queue: str | None = None,
    now: datetime | None = None,
    then: Callable[[], None] = lambda: None,
) -> None:
    """Apply ``handler`` to each batch of new, decoded deliveries and commit the changes it returns.

    Deliveries are filtered to ``subjects`` unless it is empty. Messages that jobs write to the store's ``queue``
    are also delivered, with ``now`` as their timestamp and a negative ``seq``.
    The ``then`` callback runs whenever the worker has caught up.
    """
    handled_table = f"{worker}_handled"
    offset_key = f"{worker}_position"

    def process_new_deliveries(deliveries: DataFrame) -> dict[str, Change]:
        if store.folders(handled_table):
            deliveries = materialize(
                store.unseen(handled_table, deliveries, DELIVERY_COLUMNS)
            )
        return {
            **handler(deliveries),
            handled_table: Append(
                deliveries.select(*DELIVERY_COLUMNS), ranged_by="seq"
            ),
        }

    def process_queued_messages() -> dict[str, Change]:
        folders = store.folders(queue) if queue else []
        unread_folders = folders[store.mark(offset_key) or 0 :]
        if store.has(handled_table) and not unread_folders:
            return {}
        metadata = {
            "subject": next(iter(subjects), ""),
            "received_at": now or datetime.now(UTC),
        }
        messages = store.spark.read.load(
            unread_folders, "text", "payload string"
        ).distinct()
        messages = messages.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        deliveries = materialize(
            decode(
                messages.select(
                    "*", *named(seq=f"{-len(folders)}L", reply="string(NULL)")
                )
            )
        )
        empty_append = Append(
            deliveries.select(*DELIVERY_COLUMNS).limit(0), ranged_by="seq"
        )
        return {
            **handler(deliveries),
            offset_key: ProgressMarker(len(folders)),
            **({} if store.has(handled_table) else {handled_table: empty_append}),
        }

    def preprocess(batch: DataFrame) -> DataFrame:
        return decode(
            (
                batch.where(F.col("subject").isin(*subjects)) if subjects else batch
            ).dropDuplicates(DELIVERY_COLUMNS)
        )

    def catch_up() -> None:
        store.transact(process_queued_messages)
        then()

    feed.run(
        store,
        "queue_messages",
        worker,
        preprocess,
        lambda df: store.transact(lambda: process_new_deliveries(df)),
        catch_up,
    )


def quarantine_deliveries(
    deliveries: DataFrame,
    rejected: DataFrame | None = None,
    reason: ColumnOrName = "outcome",
) -> Append:
    """Build an append of the undecodable and rejected deliveries, each with its reason and raw payload."""
    invalid_dfs = [
        deliveries.where("verdict != 'ok'").withColumn("reason", F.col("verdict"))
    ]
    if rejected is not None:
        invalid_dfs.append(rejected.withColumn("reason", column(reason)))
    return Append(
        union(
            *(df.select(*DELIVERY_COLUMNS, "reason", "payload") for df in invalid_dfs)
        ),
        ranged_by="seq",
    )


def union_with_stored(
    store: Store, table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Union ``df`` with the stored rows that match its keys. Note that ``df`` is evaluated more than once."""
    return (
        union(store.lookup(table, df.select(*key_columns)), df)
        if store.has(table)
        else df
    )
