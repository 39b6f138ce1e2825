"""Reports as ordered text lines. Reading Spark's part files in name order preserves the line order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.operators.primitives.frames import union

NO_DATA = "No data"

_CSV_OPTIONS = {"escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


@dataclass(frozen=True)
class ReportSection:
    """A titled report table, defined by a SQL filter condition and the columns to select."""

    title: str
    condition: str
    columns: Sequence[str]


def build_sectioned_report(
    df: DataFrame, sections: Sequence[ReportSection], order_by: str
) -> DataFrame:
    """Build CSV lines for each section: a title, then a header and sorted rows, or ``NO_DATA`` if it is empty."""
    counts = df.agg(
        *(
            F.count_if(F.expr(section.condition)).alias(f"rows_{index}")
            for index, section in enumerate(sections)
        )
    )
    layout_structs, section_dfs = [], []
    for index, section in enumerate(sections):
        header = F.when(
            F.col(f"rows_{index}") > 0, ",".join(section.columns)
        ).otherwise(NO_DATA)
        layout_lines = {0: F.lit(section.title), 1: header, 3: F.lit("")}
        layout_structs += [
            F.struct(*named(number=F.lit(index), part=F.lit(part), value=line))
            for part, line in layout_lines.items()
        ]
        line = F.to_csv(F.struct(*section.columns), _CSV_OPTIONS)
        section_dfs.append(
            df.where(section.condition).select(
                *named(number=F.lit(index), part="2", place=order_by, value=line)
            )
        )
    return (
        union(counts.select(F.inline(F.array(*layout_structs))), *section_dfs)
        .orderBy("number", "part", "place")
        .select("value")
    )
