"""Point-in-time snapshots of businesses at each filing, and integrity checks on the version tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import DELETE
from cartulary.functions.columns import first_matching_label, named, sorted_distinct
from cartulary.functions.dates import MAX_LONG
from cartulary.functions.documents import prefilter_by_keys
from cartulary.functions.names import NAME_COLUMNS, role_name_key
from cartulary.functions.strict_json import STRING
from cartulary.operators.ledger import applied
from cartulary.operators.parties import aggregate_roles_by_party
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.intervals import range_join
from cartulary.operators.primitives.ordered import (
    next_non_null,
    latest,
    previous_non_null,
    running_count,
    scan,
)
from cartulary.operators.primitives.versions import (
    as_of_join,
    history_ordering,
    build_as_of_window,
    spans,
)
from cartulary.operators.replay.structures import (
    build_resolution_register,
    build_share_structure_history,
    build_translation_history,
    with_shares_and_translations,
)
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry

VERSION_TABLES = ("businesses_version", "party_roles_version", "addresses_version")
SNAPSHOT_KEY = ["business_id", "transaction_id"]


def get_filing_snapshot_keys(filings: DataFrame) -> DataFrame:
    """Return the ``filing_id``, ``business_id`` and ``transaction_id`` of each applied filing."""
    return applied(filings).selectExpr("id AS filing_id", *SNAPSHOT_KEY)


def get_latest_snapshot_keys(filings: DataFrame) -> DataFrame:
    """Return the ``business_id`` and latest applied ``transaction_id`` of each business."""
    return (
        applied(filings)
        .groupBy("business_id")
        .agg(F.max("transaction_id").alias("transaction_id"))
    )


def offices_as_of(
    probes: DataFrame, registry: Registry, columns: Sequence[str]
) -> DataFrame:
    """Join each snapshot key in ``probes`` to its business's office addresses as of that transaction."""
    address_intervals = spans(
        registry.addresses_version,
        ["business_id", "office_type", "address_type", *columns],
    )
    return range_join(
        probes, address_intervals.dropna(subset="office_type"), *SNAPSHOT_KEY
    )


def roles_as_of(
    probes: DataFrame, registry: Registry, columns: Sequence[str] = ()
) -> DataFrame:
    """Join each snapshot key in ``probes`` to the roles active at that transaction, with their ``name`` key."""
    return range_join(
        probes,
        get_active_role_intervals(
            registry.party_roles_version, ["business_id", *columns]
        ),
        *SNAPSHOT_KEY,
    )


def get_active_role_intervals(roles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the intervals in which each role has no cessation date, with its party, ``name`` key and ``columns``."""
    role_intervals = spans(
        roles, ["party_id", "role", "cessation_date", *NAME_COLUMNS, *columns]
    )
    return role_intervals.where("cessation_date IS NULL").withColumn(
        "name", role_name_key()
    )


def with_party_addresses(parties: DataFrame, address_intervals: DataFrame) -> DataFrame:
    """Add ``delivery`` and ``mailing`` structs with each party's addresses as of the row's transaction.

    A delivery address without a postal code is set to null. A missing mailing address falls back to the
    delivery address.
    """
    parties = probes = materialize(parties)
    for address_type in ("delivery", "mailing"):
        join_key = f"{address_type}_address_id"
        changes = address_intervals.selectExpr(
            f"id AS {join_key}", "valid_from AS transaction_id"
        )
        ordering = build_as_of_window(probes, changes, join_key, "filing_id")
        parties = as_of_join(
            parties, address_intervals, join_key, address_type, ordering, "filing_id"
        )
    cleaned = extend(parties, delivery="IF(delivery.postal_code != '', delivery, NULL)")
    return extend(cleaned, mailing="coalesce(mailing, delivery)")


def business_as_of_filing(registry: Registry) -> DataFrame:
    """Return the business version as of each applied filing, with the nearest earlier and later versions."""
    versions = registry.businesses_version
    ordering = history_ordering(registry.filings, versions)
    version_intervals = spans(
        extend(versions, begun="transaction_id"),
        ["begun", "legal_name", "legal_type", "state", "last_ar_year"],
    )
    probes = as_of_join(
        get_filing_snapshot_keys(registry.filings),
        version_intervals,
        "business_id",
        "version",
        ordering,
        "filing_id",
    )

    # Duplicate each version so it sorts both before and after the filings in its transaction. The backward lookup
    # reads the later copy and the forward lookup the earlier one, so both skip same-transaction versions.
    neighbours = versions.where(f"operation_type != {DELETE}").selectExpr(
        "id AS business_id",
        "transaction_id",
        "struct(transaction_id, legal_name) AS neighbour",
        "explode(array(-1, 1)) AS side",
    )
    merged = ordering.scan(
        union(
            extend(probes, side="0", turn="filing_id"),
            extend(neighbours, turn=f"side * {MAX_LONG}"),
        ),
        before=previous_non_null("IF(side = 1, neighbour, NULL)"),
        after=next_non_null("IF(side = -1, neighbour, NULL)"),
    )
    return merged.where("side = 0").selectExpr(
        "filing_id",
        "business_id",
        "version.begun AS version_transaction_id",
        "version.legal_name",
        "version.legal_type",
        "version.state",
        "version.last_ar_year",
        "before.transaction_id AS before_transaction_id",
        "before.legal_name AS name_before",
        "after.transaction_id AS after_transaction_id",
        "after.legal_name AS name_after",
    )


def get_offices_as_of_filing(registry: Registry) -> DataFrame:
    """Return the business's office addresses as of each applied filing."""
    fields = ["street", "street_additional", "city", "region", "country", "postal_code"]
    offices = offices_as_of(
        get_filing_snapshot_keys(registry.filings), registry, fields
    )
    return offices.selectExpr(
        "filing_id", "id AS address_id", "office_type", "address_type", *fields
    )


def get_parties_as_of_filing(registry: Registry) -> DataFrame:
    """Return the business's active parties as of each applied filing, with their roles and addresses."""
    address_id_columns = ["delivery_address_id", "mailing_address_id"]
    roles, addresses = run_concurrently(
        registry.spark,
        partial(
            roles_as_of,
            get_filing_snapshot_keys(registry.filings),
            registry,
            address_id_columns,
        ),
        lambda: materialize(
            spans(registry.addresses_version, ["street", "postal_code"])
        ),
    )
    parties = aggregate_roles_by_party(
        roles, ["filing_id", "transaction_id"], ["name", *address_id_columns]
    )
    return with_party_addresses(parties, addresses).selectExpr(
        "filing_id",
        "party_id",
        "name",
        "roles",
        *(
            f"{address_type}.{field} AS {address_type}_{field}"
            for address_type in ("delivery", "mailing")
            for field in ("street", "postal_code")
        ),
    )


def get_shares_as_of(probes: DataFrame, filings: DataFrame) -> DataFrame:
    """Join each snapshot key in ``probes`` to the share classes as of that transaction, with their series nested."""
    common_fields = "name, max_shares, special_rights"
    share_classes = (
        _with_validity_interval(build_share_structure_history(filings))
        .groupBy(
            "business_id",
            "valid_from",
            "valid_to",
            F.col("filing_id").alias("listed_in"),
            "class_position",
        )
        .agg(
            *named(
                share_class=f"first(struct({common_fields}, par_value, currency)) FILTER (WHERE series_position < 0)",
                series=f"sort_array(collect_list(struct(series_position, {common_fields})) FILTER (WHERE series_position >= 0))",
            )
        )
    )
    return range_join(probes, share_classes, *SNAPSHOT_KEY).select(
        *probes.columns, "class_position", "share_class.*", "series"
    )


def get_names_and_resolutions_as_of(probes: DataFrame, filings: DataFrame) -> DataFrame:
    """Join each snapshot key in ``probes`` to the name translations and resolutions recorded up to that transaction.

    ``kind`` is ``translation``, ``former_translation`` or ``resolution``.
    """
    translations = extend(build_translation_history(filings), value="alias")
    resolutions = extend(
        build_resolution_register(filings),
        value="string(resolution_date)",
        is_resolution="true",
    )
    records = union(translations, resolutions).select(
        "business_id",
        "value",
        "is_resolution",
        "end_transaction_id",
        *named(
            recorded_by="filing_id",
            valid_from="transaction_id",
            valid_to=F.lit(MAX_LONG),
        ),
    )
    kind_conditions = {
        "resolution": "is_resolution",
        "former_translation": "end_transaction_id <= transaction_id",
    }
    kind = first_matching_label(kind_conditions, "translation").alias("kind")
    return range_join(probes, records, *SNAPSHOT_KEY).select(
        *probes.columns, kind, "value", "recorded_by"
    )


def company_snapshot(registry: Registry) -> DataFrame:
    """Return a full company snapshot as of each applied filing, as one nested row.

    Office and party arrays are built once per transaction that changes them, then forward-filled.
    """

    def build_office_changes() -> DataFrame:
        fields = ["office_type", "address_type", "street", "city"]
        office_intervals = spans(
            registry.addresses_version, ["business_id", *fields]
        ).dropna(subset="office_type")
        return _collect_at_change_points(office_intervals, "offices", fields)

    def build_party_changes() -> DataFrame:
        return _collect_at_change_points(
            get_active_role_intervals(registry.party_roles_version, ["business_id"]),
            "parties",
            ["role", "name"],
        )

    ordering, business_intervals, *changes = run_concurrently(
        registry.spark,
        partial(history_ordering, registry.filings, registry.businesses_version),
        partial(
            spans, registry.businesses_version, ["legal_name", "legal_type", "state"]
        ),
        partial(_extract_filed_changes, registry.filings),
        build_office_changes,
        build_party_changes,
    )
    versions = business_intervals.selectExpr(
        "id AS business_id", "valid_from AS transaction_id", "struct(*) AS version"
    )
    # Sort snapshot keys after all changes in their transaction, since several filings can share a transaction.
    snapshots = ordering.scan(
        union(
            versions,
            *changes,
            extend(get_filing_snapshot_keys(registry.filings), turn="filing_id"),
        ),
        "filing_id",
        special_resolutions=running_count("resolves"),
        **{
            name: latest(name)
            for name in (
                "version",
                "offices",
                "parties",
                "share_classes",
                "translations",
            )
        },
    )
    snapshots = extend(
        snapshots.where("turn IS NOT NULL"),
        version="IF(transaction_id < version.valid_to, version, NULL)",
    )
    return snapshots.select(
        "filing_id",
        "business_id",
        *(f"version.{name}" for name in ("legal_name", "legal_type", "state")),
        *named(
            offices="coalesce(offices, array())",
            parties="coalesce(parties, array())",
            share_classes="coalesce(share_classes, array())",
            translations=sorted_distinct("translations"),
        ),
        "special_resolutions",
    )


def audit_version_integrity(registry: Registry) -> DataFrame:
    """Return versions that do not end exactly where the next version starts, labelled with the ``problem``."""
    versions = union(
        *(
            registry.table(name).select(
                F.lit(name).alias("table_name"),
                "id",
                "transaction_id",
                "end_transaction_id",
            )
            for name in VERSION_TABLES
        )
    )
    problem_conditions = {
        "left_open": "end_transaction_id IS NULL AND next_transaction_id IS NOT NULL",
        "empty_interval": "end_transaction_id <= transaction_id",
        "dangling": "end_transaction_id IS NOT NULL AND next_transaction_id IS NULL",
        "gap": "end_transaction_id < next_transaction_id",
        "overlap": "end_transaction_id > next_transaction_id",
    }
    with_next_version = scan(
        versions,
        ["table_name", "id"],
        ["transaction_id"],
        next_transaction_id=next_non_null("transaction_id"),
    )
    return with_next_version.withColumn(
        "problem", first_matching_label(problem_conditions)
    ).dropna(subset="problem")


def _collect_at_change_points(
    intervals: DataFrame, output_column: str, fields: Sequence[str]
) -> DataFrame:
    """Collect a business's active intervals into an array at each transaction where one starts or ends."""
    intervals = materialize(
        intervals.dropna(subset="business_id").select(
            "id", "business_id", "valid_from", "valid_to", *fields
        )
    )
    change_points = intervals.selectExpr(
        "business_id", "explode(array(valid_from, valid_to)) AS transaction_id"
    )
    change_points = change_points.where(f"transaction_id < {MAX_LONG}").distinct()
    return (
        union(range_join(change_points, intervals, *SNAPSHOT_KEY), change_points)
        .groupBy(SNAPSHOT_KEY)
        .agg(_collect_sorted_structs(*fields).alias(output_column))
    )


def _extract_filed_changes(filings: DataFrame) -> DataFrame:
    """Extract any share classes, name translations and special resolution flag from each applied filing."""
    candidates = prefilter_by_keys(
        applied(filings), ["shareClasses", "nameTranslations", "specialResolution"]
    )
    changes = with_shares_and_translations(candidates, {"name": STRING}).select(
        *SNAPSHOT_KEY,
        *named(
            filing_id="id",
            share_classes="share_classes.name",
            translations="transform(translations.name, name -> upper(name))",
            resolves="bodies['specialResolution'] IS NOT NULL",
        ),
    )
    return materialize(changes)


def _with_validity_interval(history: DataFrame) -> DataFrame:
    return extend(
        history,
        valid_from="transaction_id",
        valid_to=f"coalesce(end_transaction_id, {MAX_LONG})",
    )


def _collect_sorted_structs(*fields: str) -> Column:
    """Aggregate ``fields`` into an array of structs sorted by id, skipping rows with a null id."""
    entry = F.when(
        F.col("id").isNotNull(), F.struct("id", F.struct(*fields).alias("item"))
    )
    return F.sort_array(F.collect_list(entry)).getField("item")
