"""Track the highest ids and identifier numbers issued. They are stored as watermarks to avoid per-batch table scans."""

from pyspark.sql import DataFrame

from cartulary.operators.replay.founding import FIRST_NUMBER_BY_PREFIX
from cartulary.operators.replay.records import LastIds
from cartulary.sources.store import Change, ProgressMarker, Store


def last_ids(store: Store) -> LastIds:
    """Return the highest ids in use, scanning the tables only if a watermark is missing."""
    watermarks = [store.mark(f"last_{name}_id") for name in LastIds._fields]
    return LastIds.of(store.registry()) if None in watermarks else LastIds(*watermarks)


def build_id_watermarks(last: LastIds) -> dict[str, Change]:
    """Build the watermark updates for a job that has assigned ids."""
    return {
        f"last_{name}_id": ProgressMarker(value)
        for name, value in last._asdict().items()
    }


def reset_id_watermarks() -> dict[str, Change]:
    """Build the changes that clear the id watermarks, for a job that loads rows with preassigned ids."""
    return {f"last_{name}_id": ProgressMarker(None) for name in LastIds._fields}


def get_last_issued_numbers(store: Store) -> dict[str, int]:
    """Return the last number issued for each identifier prefix."""
    return {
        prefix: store.mark(f"last_{prefix}_number") or 0
        for prefix in FIRST_NUMBER_BY_PREFIX
    }


def number_marks(founded: DataFrame) -> dict[str, Change]:
    """Build the watermark updates that prevent the numbers of new businesses from being reissued."""
    max_numbers = (
        founded.dropna(subset="number").groupBy("prefix").max("number").collect()
    )
    return {
        f"last_{prefix}_number": ProgressMarker(number)
        for prefix, number in max_numbers
    }
