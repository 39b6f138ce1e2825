"""Test the primitives against brute-force reference implementations, with and without splitting of skewed groups."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartulary.operators.primitives import frames, graph, intervals, ordered, versions
from cartulary.operators.primitives.ordered import (
    SlicedWindow,
    next_non_null,
    latest,
    previous_non_null,
    running_count,
    running_min,
)
from tests.support import to_multiset, values


def test_running_aggregates_match_brute_force(either_spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", None, f"k{row_id % 40}"]),
            rng.choice([None, *range(5)]),
            row_id,
            rng.choice([None] * 30 + [row_id]),
        )
        for row_id in range(900)
    ]
    result_df = ordered.scan(
        either_spark.createDataFrame(data, "key string, day int, id int, value int"),
        ["key"],
        ["day", "id"],
        number=running_count(),
        least=running_min("value"),
        last=latest("value"),
        before=previous_non_null("value"),
        after=next_non_null("value"),
    )
    expected = []
    for key in {row[0] for row in data}:
        group = sorted(
            (row for row in data if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        for index, row in enumerate(group):
            preceding, cumulative, following = (
                [r[3] for r in window_rows if r[3] is not None] or [None]
                for window_rows in (
                    group[:index],
                    group[: index + 1],
                    group[index + 1 :],
                )
            )
            expected.append(
                (
                    row[2],
                    index + 1,
                    min(cumulative),
                    cumulative[-1],
                    preceding[-1],
                    following[0],
                )
            )
    assert values(
        result_df, "id", "number", "least", "last", "before", "after"
    ) == sorted(expected)


def test_skewed_group_is_sliced_evenly_despite_sort_key_ties(spark):
    df = spark.range(3_000_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 10) AS key", "0 AS day", "id"
    )
    window = SlicedWindow(df, ["key"], ["day", "id"])
    slice_sizes = dict(
        values(
            df.groupBy(window.slice_number().alias("slice")).count(), "slice", "count"
        )
    )
    assert slice_sizes.pop(None) == 2_000_000
    assert max(slice_sizes.values()) < 2 * ordered.DEFAULT_SLICE_ROWS


def test_slice_count_is_capped_without_affecting_results(splitting_spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 4)
    df = splitting_spark.range(5000).selectExpr("id", "id < 0 AS key")
    window = SlicedWindow(df, ["key"], ["-id"])
    assert 1 < df.select(window.slice_number()).distinct().count() <= 5
    assert values(window.scan(df, number=running_count()), "id", "number") == [
        (i, 5000 - i) for i in range(5000)
    ]


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = ordered.with_global_row_number(
        session.range(5000), "number", ["-id"], above=2**40
    )
    assert result_df.rdd.getNumPartitions() > 1
    assert values(result_df, "id", "number") == [
        (i, 2**40 + 5000 - i) for i in range(5000)
    ]


def test_range_join_matches_points_to_containing_intervals(either_spark, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK_SIZE", 4)
    rng = random.Random(2)
    keys = [0] * 20 + [None, *range(1, 30)]
    points = [
        (point_id, rng.choice(keys), rng.choice([None, *range(60)]))
        for point_id in range(400)
    ]
    spans = [
        (
            span_id,
            rng.choice(keys),
            start := rng.randrange(60),
            start + rng.choice([-1, 0, 1, 3, 40]),
        )
        for span_id in range(150)
    ]
    result_df = intervals.range_join(
        either_spark.createDataFrame(points, "point int, key int, moment int"),
        either_spark.createDataFrame(
            spans, "span int, key int, valid_from int, valid_to int"
        ),
        "key",
        "moment",
    )
    expected = [
        (point_id, span_id)
        for point_id, key, timestamp in points
        for span_id, span_key, start, end in spans
        if key is not None
        and key == span_key
        and timestamp is not None
        and start <= timestamp < end
    ]
    assert values(result_df, "point", "span") == sorted(expected)


def test_find_previous_smaller_is_exact_for_uncorrelated_times_and_ids(
    either_spark, monkeypatch
):
    monkeypatch.setattr(intervals, "BLOCK_SIZE", 5)
    rng = random.Random(3)
    data = [
        (
            rng.choice([0, 0, 0, row_id % 9]),
            rng.choice([None, *range(90)]),
            row_id,
            rng.random() < 0.7,
        )
        for row_id in range(600)
    ]
    df = either_spark.createDataFrame(data, "key int, day int, id int, counts boolean")
    result_df = intervals.find_previous_smaller(
        df, df.where("counts"), "key", "day", "id"
    )
    candidates = [row for row in data if row[3] and row[1] is not None]
    expected = [
        (
            row_id,
            *max(
                (
                    (d, i)
                    for k, d, i, _ in candidates
                    if k == key and day is not None and d < day and i < row_id
                ),
                default=(None, None),
            ),
        )
        for key, day, row_id, _ in data
    ]
    assert values(result_df, "id", "found.time", "found.value") == expected


def test_as_of_join_matches_brute_force_on_overlapping_versions(either_spark):
    rng = random.Random(4)
    history = [
        (
            entity_id,
            start,
            rng.choice(
                [
                    None,
                    start - 1,
                    start,
                    *(start + duration for duration in (1, 1, 2, 3, 9, 30)),
                ]
            ),
            rng.choice([1, 1, 1, 2]),
        )
        for entity_id in range(12)
        for start in rng.sample(range(80), 35 if entity_id < 3 else 5)
    ]
    history_df = either_spark.createDataFrame(
        history,
        "id long, transaction_id long, end_transaction_id long, operation_type int",
    )
    lookups = [
        (entity_id, txn_id)
        for entity_id in (*range(13), None)
        for txn_id in (None, *range(-1, 115))
    ]
    spans_df = versions.spans(
        history_df.withColumn("begun", F.col("transaction_id")), ["begun"]
    )
    result_df = versions.as_of_join(
        either_spark.createDataFrame(lookups, "owner long, transaction_id long"),
        spans_df,
        "owner",
        "version",
    )

    def get_version_start(entity_id, txn_id):
        valid_versions = [
            v
            for v in history
            if v[0] == entity_id
            and txn_id is not None
            and v[1] <= txn_id
            and (v[2] is None or v[2] > txn_id)
        ]
        latest_version = max(valid_versions, key=lambda v: v[1], default=None)
        return latest_version[1] if latest_version and latest_version[3] != 2 else None

    expected = [
        {
            "owner": entity_id,
            "transaction_id": txn_id,
            "begun": get_version_start(entity_id, txn_id),
        }
        for entity_id, txn_id in lookups
    ]
    assert to_multiset(
        result_df.select("owner", "transaction_id", "version.begun")
    ) == to_multiset(expected)


def test_version_upserts_close_open_rows_and_chain_new_versions(spark):
    schema = "id long, transaction_id long, end_transaction_id long"
    existing_df = spark.createDataFrame(
        [(1, 1, 2), (1, 2, None), (1, 3, None), (2, 1, None)], schema
    )
    changes_df = spark.createDataFrame(
        [(1, 11), (1, 10), (3, 12)], "id long, transaction_id long"
    )
    assert values(
        versions.build_version_upserts(existing_df, changes_df), *existing_df.columns
    ) == [
        (1, 2, 10),
        (1, 3, 10),
        (1, 10, 11),
        (1, 11, None),
        (3, 12, None),
    ]


def test_terminal_nodes_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    result_df = graph.resolve_terminal_nodes(
        spark.createDataFrame(chain_edges + cyclic_edges, "node long, target long")
    )
    assert values(result_df, "node", "target", "depth") == [
        (n, 70, 70 - n) for n, _ in chain_edges
    ] + [(n, None, None) for n, _ in cyclic_edges]


def bfs_distances(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Return sorted (source, target, distance) tuples from a breadth-first search starting at every node."""
    adjacency, distances = defaultdict(set), []
    for source, target in edges:
        adjacency[source].add(target)
    for source in list(adjacency):
        visited, frontier, distance = set(), adjacency[source], 1
        while frontier:
            distances += [(source, target, distance) for target in frontier]
            visited |= frontier
            frontier, distance = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited, distance + 1
    return sorted(distances)


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(21)] + [
        (rng.randrange(15, 60), rng.randrange(15, 60)) for _ in range(55)
    ]
    result_df = graph.shortest_paths(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert values(result_df, "source", "target", "distance") == bfs_distances(edges)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)),
    ]
    min_reachable = {}
    for node, target, _ in bfs_distances(edges + [(b, a) for a, b in edges]):
        min_reachable[node] = min(min_reachable.get(node, node), target)
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert values(result_df, "node", "component") == sorted(
        (node, label) for node, label in min_reachable.items() if node != label
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_keys_are_broadcast_only_below_the_size_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    result_df = frames.filter_by_keys(
        spark.range(10),
        spark.createDataFrame([(3,), (3,), (None,), (7,), (99,)], "id long"),
    )
    result_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert values(result_df, "id") == [3, 7]


def test_null_and_duplicate_transaction_ids_are_sliced_evenly(splitting_spark):
    ledger_df = splitting_spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, NULL, 1L) AS business_id",
        "IF(id % 3 = 1, 7L, NULL) AS transaction_id",
    )
    window = versions.history_ordering(
        ledger_df, splitting_spark.sql("SELECT 1L AS id, 7L AS transaction_id")
    )
    slice_sizes_df = (
        ledger_df.withColumn("turn", F.col("id"))
        .groupBy("business_id", window.slice_number())
        .count()
    )
    assert max(values(slice_sizes_df, "count")) < 60
