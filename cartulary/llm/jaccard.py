"""An exact Jaccard self-join on word shingles, by adaptive multi-match prefixes.

With all sets in one order, rarest shingle first, two sets that overlap in ``t`` shingles have ``m`` of them
within the first ``size - t + m`` of each. So a prefix that is ``m - 1`` longer may demand ``m`` matches before a
pair is verified, and each set chooses the ``m`` that its estimated candidates make cheapest (Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012).
"""

from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import map_batches, stored
from cartulary.llm.shingles import get_set_members, find_shared_parts
from cartulary.llm.words import lengths_to_offsets
from cartulary.operators.primitives.graph import connected_components

# Verifying this many shingles costs about as much as shuffling and counting one match.
SHINGLES_PER_MATCH = 50

_PREFIX_SCHEMA = "matches long, centrality double, prefix array<struct<part long, position long, covered long>>"


class JaccardJoin:
    """Links the documents whose shingle sets have ``intersection / union >= threshold``.

    Words are parted by ASCII white space, with A to Z lower-cased. A set holds the distinct runs of ``width``
    words; a shorter text is one shingle, and a null text or one without words has an empty set, which links
    with nothing. ``max_matches`` limits how far a prefix is lengthened and changes no result.

    Equal sets are joined once, so copies and repeated rows cost nothing. Rows with a null id take part but
    never name a component that has another id. Other columns are ignored, and no rows give no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        max_matches: int = 4,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = fraction = Fraction(threshold).limit_denominator(10_000)
        self._members = get_set_members(docs, width)
        described = find_shared_parts(docs, self._members, width, fraction).select(
            "set_id", "size", "parts"
        )
        self._sets = stored(
            map_batches(
                described,
                lambda batches: (
                    _compute_prefixes(batch, fraction, max_matches) for batch in batches
                ),
                f"{described.schema.toNullable().toDDL()}, {_PREFIX_SCHEMA}",
            )
        )
        # A pair's first match lies within both unlengthened prefixes, so only those are indexed.
        entries = self._sets.selectExpr(
            "set_id", "size", "centrality", "inline(prefix)"
        ).drop("covered")
        above, below = fraction.as_integer_ratio()
        # The size of the largest partner that the rest of a set, from this part on, is enough for.
        reach = F.expr(f"(size - position) * {above + below} DIV {above} - size")
        indexed = entries.where(f"(size - position) * {below} >= size * {above}")
        self._index = indexed.withColumn("reach", reach).drop("position")

    def members(self) -> DataFrame:
        """One row per document: ``doc_id``, ``n_shingles`` and the ``set_id`` that it shares with its copies."""
        return self._members.selectExpr("doc_id", "size AS n_shingles", "set_id")

    def pairs(self) -> DataFrame:
        """Every link between different sets, once: the set ids ``a`` and ``b``, ``shared`` and ``jaccard``.

        A group of n near copies has up to n * n / 2 of them; ``components`` does not list them.
        """
        linked = self._verified(
            _candidates(
                _apply_size_filter(self._index), self._index, "x.set_id < y.set_id"
            )
        )
        return linked.drop("centrality")

    def link_counts(self) -> DataFrame:
        """One row per document: ``doc_id`` and ``n_links``, the other documents that it links with, copies included.

        This goes through all ``pairs``.
        """
        copies = stored(self._members.where("size > 0").groupBy("set_id").count())
        ends = (
            self.pairs()
            .selectExpr("stack(2, a, b, b, a) AS (linked, set_id)")
            .join(copies, "set_id")
        )
        totals = (
            ends.select("linked", "count")
            .union(copies.selectExpr("set_id", "count - 1"))
            .toDF("set_id", "n")
        )
        counted = self._members.join(
            stored(totals.groupBy("set_id").agg(F.sum("n").alias("n"))),
            "set_id",
            "left",
        )
        return counted.selectExpr("doc_id", "coalesce(n, 0) AS n_links")

    def components(self) -> DataFrame:
        """One row per document: ``doc_id``, ``n_shingles`` and the smallest id it reaches as ``component_id``."""
        names = stored(
            self._grouped.groupBy("component").agg(
                F.min("doc_id").alias("component_id")
            )
        )
        return self._grouped.join(names, "component").selectExpr(
            "doc_id", "size AS n_shingles", "component_id"
        )

    def duplicates(self) -> DataFrame:
        """The documents that link with another: ``doc_id``, ``row_key`` and whether that key is the one ``kept``.

        A component keeps its smallest id, a null one only if it has no other; the smaller key breaks a tie.
        """
        worded = self._grouped.where("size > 0")
        first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))[
            "row_key"
        ].alias("kept_key")
        groups = stored(
            worded.groupBy("component")
            .agg(first, F.count("*").alias("members"))
            .where("members > 1")
        )
        return worded.join(groups, "component").selectExpr(
            "doc_id", "row_key", "row_key = kept_key AS kept"
        )

    @cached_property
    def _grouped(self) -> DataFrame:
        """The documents, each with a ``component`` that it shares with all those that it reaches."""
        linked = connected_components(self._spanning_links()).toDF(
            "set_id", "component"
        )
        component = "IF(size = 0, row_key, coalesce(component, set_id)) AS component"
        return stored(
            self._members.join(linked, "set_id", "left").selectExpr(
                "doc_id", "row_key", "size", component
            )
        )

    def _spanning_links(self) -> DataFrame:
        """Links that connect what all links connect, without pairing up the members of a group.

        Each set is first tried against the most central holder of each part in its prefix, and gathers
        under the most central one that it links with. The full join then skips the pairs within a gathering,
        and those within the gathering of a part's own centre are not even enumerated.
        """
        centre = F.max(F.struct("centrality", "set_id", "size", "reach")).alias(
            "centre"
        )
        centres = stored(
            self._index.groupBy("part").agg(centre).select("part", "centre.*")
        )
        spokes = stored(
            self._verified(_candidates(self._index, centres, "x.set_id != y.set_id"))
        )
        hubs = spokes.groupBy(F.col("a").alias("set_id")).agg(
            F.max(F.struct("centrality", "b"))["b"].alias("hub")
        )
        gathered = stored(
            self._index.join(hubs, "set_id", "left").withColumn(
                "hub", F.coalesce("hub", "set_id")
            )
        )

        main_hub = F.max(F.struct("centrality", "set_id", "hub"))["hub"].alias(
            "main_hub"
        )
        strays = stored(_apply_size_filter(gathered, main_hub).where("hub != main_hub"))
        others = self._verified(
            _candidates(strays, gathered, "y.hub = x.main_hub OR x.hub < y.hub")
        )
        return spokes.unionByName(others).select("a", "b")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """The candidates that are similar enough, with the ``centrality`` of ``b``.

        Whole sets are compared only if the lengthened prefixes share as many shingles as the less
        demanding of the two asks for.
        """

        def in_common(parts: str, weight: str) -> str:
            left, right = (
                f"map_from_arrays({side}.{parts}.part, {side}.{parts}.{weight})"
                for side in "xy"
            )
            smaller = f"map_zip_with({left}, {right}, (part, own, other) -> least(nvl(own, 0), nvl(other, 0)))"
            return f"aggregate(map_values({smaller}), 0L, (so_far, count) -> so_far + count)"

        matched = f"{in_common('prefix', 'covered')} >= least(x.matches, y.matches)"
        both = candidates.join(
            self._sets.selectExpr("set_id AS a", "struct(*) AS x"), "a"
        )
        both = both.join(self._sets.selectExpr("set_id AS b", "struct(*) AS y"), "b")
        # As a generator the sum is computed once, instead of being copied into the filter.
        shared = f"explode(array(IF({matched}, {in_common('parts', 'weight')}, 0))) AS shared"
        measured = both.selectExpr(
            "a", "b", "y.centrality", "x.size + y.size AS total", shared
        )
        above, below = self._threshold.as_integer_ratio()
        similar = measured.where(f"shared * {below} >= (total - shared) * {above}")
        return similar.selectExpr(
            "a", "b", "centrality", "shared", "shared / (total - shared) AS jaccard"
        )


def _apply_size_filter(entries: DataFrame, *per_part: Column) -> DataFrame:
    """The index entries whose part has a holder of a size that suits them, with further aggregates of the part.

    Texts from one template all hold its part, yet most have too much of their own to link by it. They
    leave here, by two figures per part, instead of each meeting all the others.
    """
    limits = F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    described = entries.join(
        stored(entries.groupBy("part").agg(*limits, *per_part)), "part"
    )
    return described.where("reach >= smallest AND size <= furthest").drop(
        "smallest", "furthest"
    )


def _candidates(left: DataFrame, right: DataFrame, wanted: str) -> DataFrame:
    """The pairs of sets that meet on a part with enough of both sets left, from there on, to be similar."""
    meeting = F.expr(
        f"x.part = y.part AND ({wanted}) AND x.size <= y.reach AND y.size <= x.reach"
    )
    return (
        left.alias("x")
        .join(right.alias("y"), meeting)
        .selectExpr("x.set_id AS a", "y.set_id AS b")
        .distinct()
    )


def _compute_prefixes(
    sets: pa.RecordBatch, threshold: Fraction, max_matches: int
) -> list:
    """Add the ``matches`` that each set demands, and its ``prefix``: how much it covers of which parts, and where.

    A prefix meets as many entries of other sets as its shingles' frequencies add up to. Each entry costs
    a match, and at most one in ``m`` leads to a verification. ``centrality`` is the mean frequency of a set's
    shingles, which is highest for the text that a group of near copies was made from.
    """
    set_id = sets.column(0).to_numpy()
    size = sets.column(1).to_numpy()
    parts = sets.column(2)
    frequency, part, weight = (
        column.to_numpy() for column in parts.flatten().flatten()
    )
    counts = parts.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(size)), counts)
    before = lengths_to_offsets(weight)
    position = (size - before[lengths_to_offsets(counts)[1:]])[owner] + before[:-1]
    slack = size - -(-size * threshold.numerator // threshold.denominator)

    def covered(matches: np.ndarray | int) -> np.ndarray:
        return np.clip((slack + matches)[owner] - position, 0, weight)

    def cost(matches: int) -> np.ndarray:
        entries = np.bincount(owner, covered(matches) * (frequency - 1), len(size))
        return entries + entries / matches * size / SHINGLES_PER_MATCH

    cheapest = (
        np.argmin([cost(matches) for matches in range(1, max_matches + 1)], axis=0) + 1
    )
    matches = np.minimum(cheapest, size - slack)
    centrality = np.bincount(owner, weight * frequency, len(size)) / size
    inside = covered(matches) > 0
    entries = [column[inside] for column in (part, position, covered(matches))]
    bounds = lengths_to_offsets(np.bincount(owner[inside], minlength=len(size)))
    prefix = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(entries, ["part", "position", "covered"])
    )
    return [*sets.columns, matches, centrality, prefix]
