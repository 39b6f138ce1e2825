"""Sequentially match director change entries to active directors by name."""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

ROWS_PER_BATCH = 10_000
DIRECTOR_UPDATE_SCHEMA = pa.schema(
    {
        "business_id": pa.int64(),
        "origin": pa.string(),
        "step": pa.int64(),
        "omitted_from": pa.int64(),
    }
)


class DirectorEntry(NamedTuple):
    """One entry of a director change. ``rosters`` is the business's running roster count, including this entry."""

    business_id: int
    name_group: int
    step: int
    rosters: int
    origin: str
    name: str
    known_as: str
    in_roster: bool
    appoints: bool
    amends: bool
    stays: bool


class DirectorUpdate(NamedTuple):
    """An update to a director: either the step of the entry that sets their values or the roster that omits them."""

    origin: str
    step: int | None = None
    omitted_from: int | None = None


class BoardState:
    """Tracks the active directors for a group of names, ordered by earliest appointment.

    A name stays active only while every roster (a full list of directors) includes it, and each
    listing produces an entry for that name. If a name's last seen roster is behind the running
    count, the following roster omitted it. Omissions are therefore detected lazily, without
    scanning every name for each roster.
    """

    def __init__(self):
        self._seats: dict[str, list[tuple[int, str]]] = {}
        self._listed_through: dict[str, int] = {}

    def fold(self, entries: Iterator[DirectorEntry]) -> Iterator[DirectorUpdate]:
        """Apply the entries in order, then mark the remaining directors as omitted from the next roster, if any."""
        for entry in entries:
            yield from self._catch_up(entry)
            yield from self._apply(entry)
        for name in list(self._seats):
            yield from self._vacate(name)

    def _catch_up(self, entry: DirectorEntry) -> Iterator[DirectorUpdate]:
        prior_roster_count = entry.rosters - entry.in_roster
        for name in (entry.name, entry.known_as):
            if self._listed_through.get(name, prior_roster_count) < prior_roster_count:
                yield from self._vacate(name)
            self._listed_through[name] = entry.rosters

    def _apply(self, entry: DirectorEntry) -> Iterator[DirectorUpdate]:
        is_new_in_roster = entry.in_roster and not self._seats.get(entry.name)
        if entry.appoints or is_new_in_roster:
            yield self._seat(entry, entry.step, entry.origin)
        if entry.amends and not is_new_in_roster and self._seats.get(entry.known_as):
            yield self._seat(entry, *heappop(self._seats[entry.known_as]))

    def _seat(
        self, entry: DirectorEntry, appointment_step: int, origin: str
    ) -> DirectorUpdate:
        if entry.stays:
            heappush(self._seats.setdefault(entry.name, []), (appointment_step, origin))
        return DirectorUpdate(origin, step=entry.step)

    def _vacate(self, name: str) -> list[DirectorUpdate]:
        return [
            DirectorUpdate(origin, omitted_from=self._listed_through[name] + 1)
            for _, origin in self._seats.pop(name, ())
        ]


def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream director updates one group at a time from a partition sorted by business, name group and step."""
    entries = (
        DirectorEntry(*row)
        for batch in batches
        for row in zip(*(values.to_pylist() for values in batch.columns))
    )
    groups = groupby(entries, attrgetter("business_id", "name_group"))
    updates = (
        (business_id, *update)
        for (business_id, _), group in groups
        for update in BoardState().fold(group)
    )
    for rows in batched(updates, ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(values) for values in zip(*rows)], schema=DIRECTOR_UPDATE_SCHEMA
        )
