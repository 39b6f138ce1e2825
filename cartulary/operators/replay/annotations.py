"""Annotate the filing ledger with correction links, correction comments and orders."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import ORDER_FILING_TYPES
from cartulary.functions.columns import named, is_not_in, make_struct
from cartulary.functions.dates import to_local_date
from cartulary.functions.documents import (
    CORRECTION_SCHEMA,
    legal_filings,
    prefilter_by_keys,
    with_main_body,
)
from cartulary.functions.strict_json import STRING, TIMESTAMP
from cartulary.operators.primitives.frames import extend, union
from cartulary.session import materialize


def get_correction_links(
    batch: DataFrame, find_filings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Link each correction to its original filing and assign its new status. The latest one is the original's parent.

    Only a corrected incorporation can be applied automatically; other corrections require staff review.
    ``find_filings`` returns the ledger rows for a single-column DataFrame of ids.
    """
    parsed = legal_filings(
        batch,
        {**CORRECTION_SCHEMA, "comment": STRING},
        ["correction"],
        {"incorporationApplication": {}},
    )
    corrections = parsed.select(
        "effective_date",
        "submitter_id",
        *named(
            filing_id="id",
            original_id="body.correctedFilingId",
            incorporates="doc.incorporationApplication IS NOT NULL",
            corrected_on=to_local_date("filing_date"),
            comment="body.comment",
        ),
    )
    corrections = materialize(corrections)
    originals = find_filings(corrections.selectExpr("original_id AS id"))
    originals = originals.selectExpr(
        "id AS original_id", "coalesce(array_size(comments), 0) AS stored_comments"
    )
    corrections = materialize(corrections.join(originals, "original_id", "left"))
    summary_by_original = (
        corrections.where("stored_comments IS NOT NULL")
        .groupBy("original_id")
        .agg(
            *named(
                added="count(*)",
                parent_id="max(struct(effective_date, filing_id)).filing_id",
            )
        )
    )
    return corrections.join(summary_by_original, "original_id", "left").selectExpr(
        "filing_id",
        "original_id",
        "IF(added IS NULL, 'ERROR', IF(incorporates, 'COMPLETED', 'PENDING_CORRECTION')) AS new_status",
        "corrected_on",
        "comment",
        "filing_id <=> parent_id AS is_parent",
        "stored_comments + added AS original_comments",
        "submitter_id",
        "effective_date",
    )


def apply_correction_links(
    filings: DataFrame, links: DataFrame, now: datetime
) -> DataFrame:
    """Return the linked ledger rows with updated statuses and parents, and a comment added to both filings.

    Comments use the correction's effective date, so the result does not depend on which run applies it.
    """

    def build_comment(text_expr: str) -> Column:
        comment = make_struct(
            staff_id="submitter_id",
            comment=text_expr,
            created_at=F.coalesce("effective_date", F.lit(now)),
        )
        return F.when(F.expr("new_status != 'ERROR'"), comment)

    corrected_by_comment = build_comment(
        "concat_ws(' ', 'Corrected by filing', filing_id, 'on ' || corrected_on)"
    )
    correction_updates = links.select(
        "new_status", *named(id="filing_id", remark=build_comment("comment"))
    )
    original_updates = links.select(
        *named(
            id="original_id",
            new_parent="IF(is_parent, filing_id, NULL)",
            remark=corrected_by_comment,
        )
    )
    updates = (
        union(correction_updates, original_updates)
        .groupBy("id")
        .agg(
            *named(
                new_status="max(new_status)",
                new_parent="max(new_parent)",
                remarks="collect_list(remark)",
            )
        )
    )
    updated_filings = extend(
        filings.join(updates, "id"),
        status="coalesce(new_status, status)",
        parent_filing_id="coalesce(new_parent, parent_filing_id)",
        comments="concat(coalesce(comments, array()), sort_array(remarks))",
    )
    return updated_filings.select(*filings.columns)


def to_ledger_order_columns(orders: DataFrame) -> DataFrame:
    """Select the order columns to add to the ledger, keyed by ``id``."""
    return orders.selectExpr(
        "filing_id AS id",
        "file_number",
        "effect_of_order",
        "order_details",
        "order_date",
    )


def extract_court_orders(batch: DataFrame) -> DataFrame:
    """Extract standalone orders and court orders ``attached`` to the main body of other filings."""
    order_schema = {
        "fileNumber": STRING,
        "effectOfOrder": STRING,
        "orderDetails": STRING,
        "orderDate": TIMESTAMP,
    }
    is_attached = is_not_in("filing_type", ORDER_FILING_TYPES)
    parsed = extend(
        with_main_body(
            prefilter_by_keys(batch, ORDER_FILING_TYPES),
            {**order_schema, "courtOrder": order_schema},
        ),
        attached=is_attached,
        ruling=F.when(is_attached, F.col("body.courtOrder")).otherwise(
            F.col("body").dropFields("courtOrder")
        ),
    )
    return parsed.where("ruling IS NOT NULL").selectExpr(
        "id AS filing_id",
        "business_id",
        "attached",
        "ruling.fileNumber AS file_number",
        "ruling.effectOfOrder AS effect_of_order",
        "ruling.orderDetails AS order_details",
        "ruling.orderDate AS order_date",
    )
