"""Range and inequality joins whose cost scales with output size rather than quadratically with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.operators.primitives.frames import (
    filter_by_keys,
    extend,
    max_across_frames,
    union,
)
from cartulary.operators.primitives.ordered import (
    latest,
    running_count,
    running_min,
    scan,
)
from cartulary.session import materialize

# Up to this many intervals per key, a join and filter is cheaper than the extra shuffles of a block join.
INTERVALS_PER_KEY_SETTING = "spark.cartulary.spansPerKey"
DEFAULT_INTERVALS_PER_KEY = 1000

BLOCK_SIZE = 64


def range_join(
    points: DataFrame, intervals: DataFrame, key: str, point_col: str
) -> DataFrame:
    """Join each point to the intervals with the same key where ``valid_from <= point_col < valid_to``.

    Most keys have few intervals and use a plain join and filter. Skewed keys are joined by block.
    """
    points = points.dropna(subset=[key, point_col])
    intervals = materialize(
        intervals.where(f"{key} IS NOT NULL AND valid_from < valid_to")
    )
    skew_threshold = int(
        points.sparkSession.conf.get(
            INTERVALS_PER_KEY_SETTING, str(DEFAULT_INTERVALS_PER_KEY)
        )
    )
    skewed_keys = (
        intervals.groupBy(key).count().where(f"count > {skew_threshold}").select(key)
    )
    if skewed_keys.isEmpty():
        pairs = points.join(intervals, key)
    else:
        skewed_keys = materialize(skewed_keys)
        pairs = union(
            filter_by_keys(points, skewed_keys, "left_anti").join(
                filter_by_keys(intervals, skewed_keys, "left_anti"), key
            ),
            _range_join_by_block(
                filter_by_keys(points, skewed_keys),
                filter_by_keys(intervals, skewed_keys),
                key,
                point_col,
            ),
        )
    return pairs.where(f"valid_from <= {point_col} AND {point_col} < valid_to").drop(
        "valid_from", "valid_to"
    )


def find_previous_smaller(
    probes: DataFrame, candidates: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add ``found`` to each probe row: the last candidate with the same key, an earlier time and a smaller value.

    Candidates are ordered by time, then value. ``found`` is a struct of the two, or null if none matches.

    A single ordered scan resolves the probes whose immediately preceding candidate matches, and those
    with no possible match. Only the remaining probes search a range-minimum tree of the candidates.
    """
    common_cols = (key, f"{time} AS time", f"{value} AS value")
    events = union(
        probes.selectExpr(*common_cols, "false AS is_candidate", "struct(*) AS probe"),
        candidates.dropna(subset=time).selectExpr(*common_cols, "true AS is_candidate"),
    )
    ranked = scan(
        events,
        [key],
        ["time", "is_candidate", "value"],
        position=running_count("is_candidate"),
        neighbour=latest("IF(is_candidate, struct(time, value), NULL)"),
        lowest=running_min("IF(is_candidate, value, NULL)"),
    )
    needs_search = (
        "NOT is_candidate AND (lowest < value AND neighbour.value >= value) IS TRUE"
    )
    ranked = materialize(
        extend(
            ranked,
            searches=needs_search,
            found="IF(neighbour.value < value, neighbour, NULL)",
        )
    )
    resolved = ranked.where("NOT is_candidate AND NOT searches")
    if max_position := max_across_frames(ranked.where("searches").select("position")):
        resolved = union(
            resolved,
            _search_min_tree(
                ranked.where("searches"),
                ranked.where("is_candidate"),
                key,
                max_position,
            ),
        )
    return resolved.select("probe.*", "found")


def _range_join_by_block(
    points: DataFrame, intervals: DataFrame, key: str, point_col: str
) -> DataFrame:
    """Bucket each key's points into blocks by rank, and join each interval only to the blocks it overlaps."""
    events = union(
        points.selectExpr(key, f"{point_col} AS _at", "true AS _is_point"),
        intervals.selectExpr(
            key, "explode(array(valid_from, valid_to)) AS _at", "valid_from", "valid_to"
        ),
    )
    order_by = ["_at", "_is_point", "valid_from", "valid_to"]
    ranked = materialize(
        scan(
            materialize(events.distinct()),
            [key],
            order_by,
            _rank=running_count("_is_point"),
        )
    )
    point_blocks = ranked.where("_is_point").selectExpr(
        key, f"_at AS {point_col}", f"_rank DIV {BLOCK_SIZE} AS _block"
    )
    interval_blocks = (
        ranked.where("_is_point IS NULL")
        .groupBy(key, "valid_from", "valid_to")
        .agg(*named(first="min(_rank) + 1", last="max(_rank)"))
        .where("first <= last")
        .withColumn(
            "_block",
            F.expr(f"explode(sequence(first DIV {BLOCK_SIZE}, last DIV {BLOCK_SIZE}))"),
        )
        .drop("first", "last")
    )
    return points.join(point_blocks, [key, point_col]).join(
        intervals.join(interval_blocks, [key, "valid_from", "valid_to"]),
        [key, "_block"],
    )


def _search_min_tree(
    probes: DataFrame, candidates: DataFrame, key: str, max_position: int
) -> DataFrame:
    """Find the last candidate at or before each probe's position that has a smaller value.

    Each node holds up to ``BLOCK_SIZE`` children with the minimum value of each subtree. The search
    moves up the tree until a child to its left matches, then descends into that child.
    """
    levels = []
    children = candidates.select(key, "position", "time", "value")
    while not levels or BLOCK_SIZE ** len(levels) <= max_position:
        nodes = children.groupBy(key, *named(node=f"position DIV {BLOCK_SIZE}")).agg(
            *named(
                children="collect_list(struct(position, time, value))",
                time="min(time)",
                value="min(value)",
            )
        )
        levels.append(
            nodes.select(key, "node", "children", F.lit(len(levels)).alias("level"))
        )
        children = nodes.selectExpr(key, "node AS position", "time", "value")

    search_state = probes.selectExpr(
        key, "value", "position", "0 AS level", "probe", "found"
    )
    for nodes in [*levels, *reversed(levels[:-1])]:
        joined = extend(search_state, node=f"position DIV {BLOCK_SIZE}").join(
            nodes, [key, "node", "level"], "left"
        )
        joined = extend(
            joined,
            hit="array_max(filter(children, c -> c.position <= position AND c.value < value))",
        )
        search_state = extend(
            joined,
            found="IF(hit IS NULL, found, named_struct('time', hit.time, 'value', hit.value))",
            level="CASE WHEN children IS NULL THEN level WHEN hit IS NULL THEN level + 1 ELSE level - 1 END",
            position=f"""CASE WHEN children IS NULL THEN position WHEN hit IS NULL THEN node - 1
                              ELSE (hit.position + 1) * {BLOCK_SIZE} - 1 END""",
        ).select(*search_state.columns)
    return search_state
