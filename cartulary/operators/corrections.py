"""Diff corrections against their original filings and resolve correction chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.functions.documents import (
    ADDRESS_KEYS,
    CORRECTION_SCHEMA,
    explode_addresses,
    prefilter_by_keys,
    with_document,
)
from cartulary.functions.strict_json import (
    VARIANT,
    STRING,
    STRING_OR_INTEGER,
    MapSchema,
    MultiSchema,
    Shape,
    members,
    parse_json_columns,
)
from cartulary.operators.primitives.frames import filter_by_keys, extend, union
from cartulary.operators.primitives.graph import resolve_terminal_nodes
from cartulary.operators.primitives.json_tree import diff_variants, flatten_to_leaves
from cartulary.session import materialize

# Keys that hold submission metadata rather than filing content.
ENVELOPE_KEYS = ("header", "business", "correction")

# Each array element is parsed twice: once for its ID and once as the full value to compare.
_SERIES_COMPARISON_FIELDS = dict.fromkeys(
    ("name", "maxNumberOfShares", "hasRightsOrRestrictions"), VARIANT
)
_SERIES_SCHEMA = MultiSchema(
    {"known": {"id": STRING_OR_INTEGER}, "value": _SERIES_COMPARISON_FIELDS}
)
_SHARE_CLASS_SCHEMA = MultiSchema(
    {
        "known": {"id": STRING_OR_INTEGER, "series": [_SERIES_SCHEMA]},
        "value": MapSchema(VARIANT),
    }
)
_INCORPORATION_SCHEMA = {
    "offices": MapSchema(dict.fromkeys(ADDRESS_KEYS.values(), MapSchema(VARIANT))),
    "parties": [
        MultiSchema({"known": {"id": STRING_OR_INTEGER}, "value": MapSchema(VARIANT)})
    ],
    "shareStructure": {"shareClasses": [_SHARE_CLASS_SCHEMA]},
    "nameTranslations": [{"id": STRING_OR_INTEGER, "name": STRING}],
}


def diff_corrections(filings: DataFrame) -> DataFrame:
    """Recursively diff each correction's document against the document it corrects."""
    pairs = _pair_with_original_documents(filings, VARIANT).where(
        members("old").isNotNull()
    )
    diffs = diff_variants(extend(pairs, path="'/filing'"), ENVELOPE_KEYS)
    return diffs.selectExpr(
        "filing_id",
        "path",
        "change",
        *(
            f"IF(schema_of_variant({side}) = 'STRING', {side}::string, NULL) AS {side}_text"
            for side in ("old", "new")
        ),
        *(f"to_json({side}) AS {side}_json" for side in ("old", "new")),
    )


def find_corrected_items(filings: DataFrame) -> DataFrame:
    """Return the addresses, parties, share classes, series and translations changed by incorporation corrections.

    Missing, null, empty and false values are treated as equal, and array order is ignored.
    """
    candidates = prefilter_by_keys(filings, ["incorporationApplication"])
    pairs = _pair_with_original_documents(
        candidates, {"incorporationApplication": _INCORPORATION_SCHEMA}
    )
    pairs = extend(
        pairs, old="old.incorporationApplication", new="new.incorporationApplication"
    ).dropna()
    items = _explode_correctable_items(
        materialize(
            pairs.selectExpr(
                "filing_id", "stack(2, true, old, false, new) AS (is_old, body)"
            )
        )
    )

    # Compare a series only if its share class exists in both documents.
    current_classes = items.where("kind = 'share_class' AND NOT is_old").selectExpr(
        "filing_id", "item AS within"
    )
    comparable = union(
        items.where("within IS NULL"),
        items.join(current_classes, current_classes.columns),
    )
    key_cols = ["filing_id", "kind", "item"]
    item_pairs = comparable.groupBy(key_cols).agg(
        *named(
            old="any_value(value) FILTER (WHERE is_old)",
            new="any_value(value) FILTER (WHERE NOT is_old)",
        )
    )
    items = materialize(
        item_pairs.where("old IS NOT NULL AND NOT to_json(old) <=> to_json(new)")
    )

    unpivoted = items.where("new IS NOT NULL").selectExpr(
        *key_cols, "stack(2, true, old, false, new) AS (is_old, value)"
    )
    corrected = (
        flatten_to_leaves(unpivoted)
        .where("""leaf NOT IN ('null', '""', 'false')""")
        .groupBy(*key_cols, "path", "leaf")
        .agg(*named(one_sided="min(is_old) = max(is_old)"))
        .where("one_sided")
        .selectExpr(*key_cols, "'corrected' AS mark")
        .distinct()
    )
    return union(
        corrected,
        items.where("new IS NULL AND kind != 'address'").selectExpr(
            *key_cols, "'removed' AS mark"
        ),
    )


def resolve_correction_chains(filings: DataFrame) -> DataFrame:
    """Return the final correction in each corrected filing's chain, or null if the chain contains a cycle."""
    targets = filings.selectExpr("id AS target", "status")
    edges = filings.selectExpr("id AS node", "parent_filing_id AS target").join(
        targets, "target", "left_semi"
    )
    terminal_nodes = resolve_terminal_nodes(edges)
    resolved = terminal_nodes.join(targets, "target")
    return union(resolved, terminal_nodes.where("target IS NULL")).selectExpr(
        "node AS filing_id",
        "target AS final_filing_id",
        "status AS final_status",
        "depth",
        "target IS NULL AS in_cycle",
    )


def _pair_with_original_documents(filings: DataFrame, schema: Shape) -> DataFrame:
    """Return each correction's document as ``new`` and the original as ``old``, both parsed with ``schema``."""
    corrections = with_document(
        filings.where("filing_type = 'correction'"), {"correction": CORRECTION_SCHEMA}
    )
    corrections = materialize(
        corrections.selectExpr(
            "id AS filing_id",
            "doc.correction.correctedFilingId AS id",
            "filing_json AS new_json",
        )
    )
    pairs = corrections.join(
        filter_by_keys(filings.select("id", "filing_json"), corrections.select("id")),
        "id",
    )
    # Repartition to avoid skew: comparison is expensive, and many corrections can reference the same original.
    pairs = pairs.repartition("filing_id")
    parsed = parse_json_columns(
        parse_json_columns(pairs, "new_json", "filing", new=schema),
        "filing_json",
        "filing",
        old=schema,
    )
    return parsed.select("filing_id", "old", "new")


def _explode_correctable_items(bodies: DataFrame) -> DataFrame:
    """Return one row per body and correctable item, with its ``value``. For a series, ``within`` is its class ID."""

    def select_items(
        df: DataFrame, kind: str, item_expr: str, value_expr: str, **extra_cols: str
    ) -> DataFrame:
        item_cols = named(
            kind=F.lit(kind),
            item=item_expr,
            value=f"to_variant_object({value_expr})",
            **extra_cols,
        )
        return df.select("filing_id", "is_old", *item_cols)

    def explode_first_per_id(
        df: DataFrame, output_col: str, array_col: str
    ) -> DataFrame:
        is_first = f"array_position({array_col}.known.id, entry.known.id) = place + 1"
        return df.withColumn(
            output_col,
            F.expr(f"explode(filter({array_col}, (entry, place) -> {is_first}))"),
        )

    offices = bodies.selectExpr("*", "explode(body.offices) AS (office_type, office)")
    parties = explode_first_per_id(bodies, "party", "body.parties")
    classes = explode_first_per_id(bodies, "class", "body.shareStructure.shareClasses")
    series = explode_first_per_id(classes, "series", "class.known.series")
    return union(
        select_items(
            offices.select("*", explode_addresses("office")),
            "address",
            "office_type || '/' || address_key",
            "address",
        ),
        select_items(
            parties,
            "party",
            "party.known.id",
            "map_filter(party.value, (key, value) -> key != 'roles')",
        ),
        select_items(
            classes,
            "share_class",
            "class.known.id",
            "map_filter(class.value, (key, value) -> key != 'series')",
        ),
        select_items(
            series,
            "series",
            "class.known.id || '/' || series.known.id",
            "series.value",
            within="class.known.id",
        ),
        select_items(
            bodies,
            "translations",
            "'all'",
            "struct(transform(body.nameTranslations, pair -> to_json(pair)))",
        ),
    )
