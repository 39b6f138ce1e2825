"""Shuffle-free traversal of schemaless JSON, using one generator expression per nesting level."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cartulary.functions.strict_json import members
from cartulary.operators.primitives.frames import extend, union
from cartulary.session import materialize

# Typical nesting depths of filing documents and their array elements, so most traversals take one pass.
DOCUMENT_LEVELS, ELEMENT_LEVELS = 8, 3


def diff_variants(pairs: DataFrame, skipped_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per difference between the variants ``old`` and ``new``, rooted at ``path``.

    ``change`` is added, removed or changed, and the three input columns hold the location and values. An
    added or removed subtree is one row. Array elements are matched by ``id``; a new element without an
    id, and an empty old array, always count as added. Skipped keys are reported only when they are removed.
    """
    roots = extend(pairs, change="CAST(NULL AS string)")
    return _traverse(
        roots,
        partial(_compare_level, skipped_keys=skipped_keys),
        "change IS NOT NULL",
        DOCUMENT_LEVELS,
    )


def flatten_to_leaves(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Flatten the variant ``value`` to one row per scalar, with its ``path`` and canonical JSON ``leaf``.

    A null ``value`` yields no rows. Unless ``ordered``, paths omit array indices, so element order is ignored.
    """
    roots = extend(
        df.where("value IS NOT NULL"), path="''", leaf="CAST(NULL AS string)"
    )
    return _traverse(
        roots,
        partial(_flatten_level, ordered=ordered),
        "leaf IS NOT NULL",
        ELEMENT_LEVELS,
    ).drop("value")


def _traverse(
    df: DataFrame,
    expand_level: Callable[[DataFrame], DataFrame],
    stop_condition: str,
    levels_per_pass: int,
) -> DataFrame:
    """Expand ``levels_per_pass`` levels at a time until every row meets ``stop_condition``, with no depth limit."""
    results = []
    while not results or not df.isEmpty():
        for _ in range(levels_per_pass):
            df = expand_level(df)
        df = materialize(df)
        results.append(df.where(stop_condition))
        df = df.where(f"NOT ({stop_condition})")
    return union(*results)


def _array_elements_sql(variant: str) -> str:
    """Return SQL for the elements of a variant, or null if it is not an array."""
    return f"try_variant_get({variant}, '$', 'array<variant>')"


def _canonical_json_sql(variant: str) -> str:
    """Return SQL for canonical JSON text, with sorted keys and normalized numbers (1e2 becomes 100)."""
    as_decimal = f"try_cast({variant} AS decimal(38, 18))"
    is_exact_double = f"schema_of_variant({variant}) = 'DOUBLE' AND {as_decimal} = try_cast({variant} AS double)"
    return f"to_json(IF({is_exact_double}, {as_decimal}::variant, {variant}))"


def _element_ids_sql(elements: str) -> str:
    """Return SQL for the ``id`` of each element as JSON text, or null where it is missing."""
    json_ids = (
        f"transform({elements}, element -> to_json(try_variant_get(element, '$.id')))"
    )
    return f"""transform({json_ids}, id -> IF(id IN ('null', '""'), NULL, id))"""


def _diff_pair_sql(path: str, old: str, new: str, change: str = "NULL") -> str:
    return f"named_struct('path', {path}, 'old', {old}::variant, 'new', {new}::variant, 'change', {change}::string)"


def _compare_level(pairs: DataFrame, skipped_keys: Sequence[str]) -> DataFrame:
    """Classify each unresolved pair as a change, or expand it into its child pairs."""
    passthrough_cols = [
        name for name in pairs.columns if name not in ("path", "old", "new", "change")
    ]
    skipped_keys_sql = (
        "array(" + ", ".join(f"'{key}'" for key in skipped_keys) + ")::array<string>"
    )
    # Prune equal values early, unless they contain an array: its elements may have no id to match on.
    may_differ = "change IS NOT NULL OR exists(array(to_json(new)), text -> contains(text, '[') OR NOT text <=> to_json(old))"
    parsed = extend(
        pairs.where(may_differ),
        old_members=members("old"),
        new_members=members("new"),
        old_items=_array_elements_sql("old"),
        new_items=_array_elements_sql("new"),
    )
    parsed = extend(
        parsed,
        old_ids=_element_ids_sql("old_items"),
        new_ids=_element_ids_sql("new_items"),
    )
    member_path = "concat(path, '/', key)"
    element_path = "concat(path, '/', try_variant_get(item, '$.id', 'string'))"
    matching_old_item = (
        "get(old_items, int(array_position(old_ids, new_ids[place])) - 1)"
    )
    children_sql = f"""
        CASE WHEN change IS NOT NULL THEN array({_diff_pair_sql("path", "old", "new", "change")})
             WHEN old IS NULL OR is_variant_null(old) THEN
                 IF(is_variant_null(new), NULL, array({_diff_pair_sql("path", "old", "new", "'added'")}))
             WHEN old_members IS NOT NULL AND new_members IS NOT NULL THEN concat(
                 transform(array_except(map_keys(old_members), map_keys(new_members)),
                     key -> {_diff_pair_sql(member_path, "old_members[key]", "NULL", "'removed'")}),
                 transform(array_except(map_keys(new_members), {skipped_keys_sql}),
                     key -> {_diff_pair_sql(member_path, "old_members[key]", "new_members[key]")}))
             WHEN array_size(old_items) = 0 AND new_items IS NOT NULL THEN
                 array({_diff_pair_sql("path", "old", "new", "'added'")})
             WHEN old_items IS NOT NULL AND new_items IS NOT NULL THEN concat(
                 transform(new_items, (item, place) -> IF(array_contains(old_ids, new_ids[place]),
                     {_diff_pair_sql(element_path, matching_old_item, "item")}, {_diff_pair_sql("path", "NULL", "item", "'added'")})),
                 transform(filter(old_items, (item, place) -> array_position(new_ids, old_ids[place]) = 0),
                     item -> {_diff_pair_sql("path", "item", "NULL", "'removed'")}))
             WHEN {_canonical_json_sql("old")} != {_canonical_json_sql("new")} THEN array({_diff_pair_sql("path", "old", "new", "'changed'")})
        END"""
    return parsed.selectExpr(*passthrough_cols, f"inline({children_sql})")


def _flatten_level(nodes: DataFrame, ordered: bool) -> DataFrame:
    """Expand each object or array into its children, and convert each scalar to a leaf."""
    passthrough_cols = [
        name for name in nodes.columns if name not in ("path", "value", "leaf")
    ]
    path_segment = "'[' || place || ']'" if ordered else "'[]'"
    children_sql = f"""
        CASE WHEN fields IS NOT NULL THEN transform(map_entries(fields),
                 field -> named_struct('path', concat(path, '/', field.key), 'value', field.value, 'leaf', leaf))
             WHEN items IS NOT NULL THEN transform(items,
                 (item, place) -> named_struct('path', concat(path, {path_segment}), 'value', item, 'leaf', leaf))
             ELSE array(named_struct('path', path, 'value', value, 'leaf', coalesce(leaf, {_canonical_json_sql("value")})))
        END"""
    return extend(
        nodes, fields=members("value"), items=_array_elements_sql("value")
    ).selectExpr(*passthrough_cols, f"inline({children_sql})")
