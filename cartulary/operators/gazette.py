"""Fixed-width notices about cooperatives for the official gazette."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import COOPERATIVE_TYPES
from cartulary.functions.columns import lookup, named, is_in
from cartulary.operators.primitives.frames import extend
from cartulary.operators.primitives.ordered import running_count, scan
from cartulary.session import materialize
from cartulary.sources.registry import Registry

# The feed in which each filing type is published.
NOTICE_TYPES = {
    "alteration": "CHANGEOFNAME",
    "changeOfName": "CHANGEOFNAME",
    "dissolved": "DISSOLUTION",
    "voluntaryLiquidation": "DISSOLUTION",
    "dissolution": "DISSOLUTION",
    "incorporationApplication": "INCORPORATION",
    "amalgamationApplication": "INCORPORATION",
    "restoration": "RESTORATION",
}
DISSOLUTION_CODES = {"dissolved": "1", "voluntaryLiquidation": "2", "dissolution": "3"}

# The record layout of each feed. rpad pads or truncates each field to its width.
NOTICE_LINE_FORMATS = {
    "CHANGEOFNAME": "concat(long_date, ';', number, ';', rpad(old_name, 52), '; to ;', rpad(new_name, 58))",
    "DISSOLUTION": "concat(short_date, ';', number, ';', rpad(legal_name, 150), ';', code, space(27))",
    "INCORPORATION": "concat(long_date, ';', number, ';', rpad(legal_name, 150), space(59))",
    "RESTORATION": "concat(short_date, ';', number, ';', rpad(legal_name, 112))",
}


def get_unsent_notices(registry: Registry) -> DataFrame:
    """Return cooperative filings not yet sent to the gazette. The legacy system publishes its own filings."""
    cooperatives = registry.businesses.where(is_in("legal_type", COOPERATIVE_TYPES))
    unsent = registry.filings.where(
        "sent_to_gazette_date IS NULL AND (source = 'NATIVE' OR gazette_queued)"
    )
    return (
        unsent.where(is_in("filing_type", NOTICE_TYPES))
        .select(
            *named(filing_id="id", kind=lookup(NOTICE_TYPES, "filing_type")),
            "filing_type",
            "business_id",
            "transaction_id",
            "effective_date",
        )
        .join(
            cooperatives.selectExpr(
                "id AS business_id", "identifier", "legal_name", "founding_date"
            ),
            "business_id",
        )
    )


def format_notice_lines(notices: DataFrame, businesses_version: DataFrame) -> DataFrame:
    """Format each notice as a line, numbered per feed. Notices missing a required field are dropped and stay unsent."""
    join_keys = ["business_id", "transaction_id"]
    new_names = businesses_version.selectExpr(
        "id AS business_id", "transaction_id", "legal_name AS new_name"
    )
    old_names = (
        businesses_version.selectExpr(
            "id AS business_id",
            "end_transaction_id AS transaction_id",
            "transaction_id AS begun",
            "legal_name",
        )
        .join(notices.where("kind = 'CHANGEOFNAME'"), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(F.max_by("legal_name", "begun").alias("old_name"))
    )
    name_changes = old_names.join(new_names, join_keys).where("old_name != new_name")
    with_date = extend(
        notices.join(name_changes, join_keys, "left"),
        dated="IF(kind = 'INCORPORATION', founding_date, effective_date)",
    )
    line_fields = extend(
        with_date,
        long_date="upper(date_format(dated, 'MMM dd, yyyy'))",
        short_date="date_format(dated, 'yyyyMMdd')",
        number="rpad(identifier, 10)",
        code=lookup(DISSOLUTION_CODES, "filing_type"),
    )
    line_expr = (
        "CASE kind "
        + " ".join(
            f"WHEN '{kind}' THEN {layout}"
            for kind, layout in NOTICE_LINE_FORMATS.items()
        )
        + " END"
    )
    lines = materialize(
        line_fields.selectExpr(
            "filing_id", "kind", "dated", f"{line_expr} AS line"
        ).dropna(subset="line")
    )
    numbered_lines = scan(
        lines, ["kind"], ["dated", "filing_id"], line_no=running_count()
    )
    return numbered_lines.select("filing_id", "kind", "line_no", "line")
