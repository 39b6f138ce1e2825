"""Apply director changes to each business's board.

Filings refer to directors by name, and a rename affects which director later entries match, so this
step must run sequentially. The sequential fold is kept minimal: it reads only names and flags, and
resolves only which director each entry updates. Names depend on each other only through renames, so a
large board is partitioned into connected components of the rename graph, each processed independently.
"""

from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartulary.functions.columns import ColumnOrName, holds, named
from cartulary.functions.documents import DIRECTOR_SCHEMA, PARTY_SCHEMA, legal_filings
from cartulary.functions.names import officer_name_key, previous_name_key
from cartulary.operators.primitives.frames import filter_by_keys, extend, union
from cartulary.operators.primitives.graph import connected_components
from cartulary.operators.primitives.ordered import SlicedWindow, running_count
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.operators.replay import board
from cartulary.operators.replay.parties import get_initial_roles, to_party_struct
from cartulary.session import materialize
from cartulary.sources.registry import Registry


def extract_director_entries(batch: DataFrame) -> DataFrame:
    """Extract director change entries. A legacy filing has no actions and is treated as a roster of the full board."""
    changes = legal_filings(
        batch.dropna(subset="business_id"),
        {"directors": [DIRECTOR_SCHEMA]},
        ["changeOfDirectors"],
    )
    entries = changes.selectExpr(
        "*",
        "legacy_event_id IS NOT NULL AS in_roster",
        "posexplode(body.directors) AS (position, entry)",
    )
    is_rename = F.expr("NOT in_roster AND array_contains(entry.actions, 'nameChanged')")
    return _entries(
        entries,
        origin="concat_ws(':', 'filing', id, position)",
        in_roster="in_roster",
        appoints=holds("NOT in_roster AND array_contains(entry.actions, 'appointed')"),
        amends=holds(
            "in_roster OR exists(entry.actions, action -> action != 'appointed')"
        ),
        known_as=F.when(is_rename, previous_name_key("entry.officer")),
        appointment_date="coalesce(timestamp(entry.appointmentDate), effective_date)",
        cessation_date="timestamp(entry.cessationDate)",
    )


def extract_roster_entries(batch: DataFrame) -> DataFrame:
    """Extract the directors in transitions and corrected incorporations as roster entries."""
    bodies = legal_filings(
        batch.dropna(subset="business_id"),
        {"parties": [PARTY_SCHEMA]},
        ["transition", "incorporationApplication"],
    )
    directors = "filter(body.parties, party -> array_contains(party.roles.roleType, 'Director'))"
    return _entries(
        bodies.selectExpr("*", f"posexplode({directors}) AS (position, entry)"),
        origin="concat_ws(':', legal_filing, id, position)",
        in_roster="true",
        amends="true",
        appointment_date="effective_date",
    )


def compute_director_changes(
    entries: DataFrame, directors: DataFrame, today: date
) -> DataFrame:
    """Compute the role changes from applying the entries to the initial ``directors``, sequenced by ``step``.

    Directors omitted from a roster get ``today`` as their cessation date. Only directors referenced by an entry
    go through the fold, each seeded with an initial row; the rest are omitted by their business's first roster.
    """
    entries = materialize(entries)
    referenced_names = entries.selectExpr(
        "business_id", "explode(array(name, known_as)) AS name", "true AS is_named"
    ).distinct()
    directors = filter_by_keys(directors, entries.select("business_id")).join(
        referenced_names, ["business_id", "name"], "left"
    )
    directors = materialize(directors)
    events = union(
        entries, extend(directors.where("is_named"), position="id", appoints="true")
    )
    window = SlicedWindow(
        events,
        ["business_id"],
        ["effective_date", "filing_id", "key_length", "position"],
    )
    is_roster_start = "in_roster AND position = 0"
    events = materialize(
        window.scan(
            events, step=running_count(), rosters=running_count(is_roster_start)
        )
    )

    updates = materialize(_fold(_with_name_groups(events, window)))
    matched_events = events.drop("origin").join(
        updates.drop("omitted_from"), ["business_id", "step"]
    )
    rosters = events.where(is_roster_start).selectExpr(
        "business_id", "rosters AS omitted_from", "step", "effective_date", "filing_id"
    )
    unreferenced_directors = directors.where("is_named IS NULL").selectExpr(
        "business_id", "origin", "1L AS omitted_from"
    )
    omitted_directors = union(updates.drop("step"), unreferenced_directors).join(
        rosters, ["business_id", "omitted_from"]
    )
    return union(
        matched_events,
        extend(omitted_directors, cessation_date=F.lit(today).cast("timestamp")),
    )


def final_directors(batch: DataFrame, registry: Registry, today: date) -> DataFrame:
    """Return the name key, city and cessation date of each existing or newly appointed director after the batch."""
    address_cities = get_current_versions(registry.addresses_version).selectExpr(
        "id AS delivery_address_id", "city"
    )
    directors = get_initial_roles(registry, "director").join(
        address_cities, "delivery_address_id", "left"
    )
    directors = materialize(
        directors.select("id", "origin", "business_id", "name", "city")
    )
    entries = extend(extract_director_entries(batch), city="party.delivery.city").drop(
        "party"
    )
    return (
        union(
            extend(directors, step="0L"),
            compute_director_changes(entries, directors, today),
        )
        .groupBy("origin", "business_id")
        .agg(
            *named(
                last="max_by(struct(name, city), step) FILTER (WHERE name IS NOT NULL)",
                cessation_date="date(max(cessation_date))",
            )
        )
        .select("origin", "business_id", "last.*", "cessation_date")
    )


def _entries(exploded_entries: DataFrame, **columns: ColumnOrName) -> DataFrame:
    return exploded_entries.select(
        "business_id",
        "effective_date",
        "position",
        *named(
            filing_id="id",
            key_length="length(legal_filing)",
            role="'director'",
            name=officer_name_key("entry.officer"),
            party=to_party_struct("entry"),
            **columns,
        ),
    )


def _with_name_groups(events: DataFrame, window: SlicedWindow) -> DataFrame:
    """Add the ``name_group`` partition key: constant for a small board, one per connected component for a large one."""
    if not window.has_large_groups:
        return extend(events, name_group="0L")
    renames = events.where(window.in_large_group() & F.col("known_as").isNotNull())
    components = connected_components(
        renames.selectExpr(
            "xxhash64(business_id, name) AS a", "xxhash64(business_id, known_as) AS b"
        )
    )
    labelled_events = extend(events, node="xxhash64(business_id, name)").join(
        components, "node", "left"
    )
    return extend(
        labelled_events,
        name_group=F.when(
            window.in_large_group(), F.coalesce("component", "node")
        ).otherwise(0),
    )


def _fold(events: DataFrame) -> DataFrame:
    """Return each ``step`` that updates a director (``origin``), and the roster they are ``omitted_from``."""
    entries = extend(
        events,
        known_as="coalesce(known_as, name)",
        in_roster="in_roster IS TRUE",
        stays="cessation_date IS NULL",
    )
    # Pickle the module by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(board)
    return (
        entries.select(*board.DirectorEntry._fields)
        .repartition("business_id", "name_group")
        .sortWithinPartitions("business_id", "name_group", "step")
        .mapInArrow(
            board.fold_partition, from_arrow_schema(board.DIRECTOR_UPDATE_SCHEMA)
        )
    )
