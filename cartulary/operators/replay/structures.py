"""Replay applied filings to build share structures, name translations, resolutions and attached files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import filled, named
from cartulary.functions.documents import (
    COOPERATIVE_FILES_SCHEMA,
    SHARE_CLASS_SCHEMA,
    TRANSLATIONS_SCHEMA,
    prefilter_by_keys,
    with_bodies,
    with_document,
)
from cartulary.functions.names import join_non_empty
from cartulary.functions.strict_json import DATE, NON_EMPTY_STRING, STRING
from cartulary.operators.ledger import applied
from cartulary.operators.primitives.frames import extend
from cartulary.operators.primitives.ordered import (
    RunningAggregate,
    next_non_null,
    previous_non_null,
    running_count,
    scan,
)
from cartulary.session import materialize

# Legal filings that can replace shares and translations. If a filing has several, the first takes precedence.
SHARE_STRUCTURE_FILINGS = (
    "incorporationApplication",
    "transition",
    "conversion",
    "alteration",
)
LEDGER_ORDER = ("transaction_id", "id")

# A document without any of these keys adds nothing to the tables in this module.
RELEVANT_JSON_KEYS = (
    "shareStructure",
    "nameTranslations",
    "specialResolution",
    "FileKey",
)


def filter_relevant_filings(filings: DataFrame) -> DataFrame:
    """Filter to the filings that may affect any of the tables in this module."""
    return prefilter_by_keys(filings, RELEVANT_JSON_KEYS)


def with_shares_and_translations(
    filings: DataFrame, share_class_schema: dict
) -> DataFrame:
    """Add the ``share_classes`` and ``translations`` arrays, each null if the filing does not change it.

    An empty list of translations removes them all, but an empty list of classes changes nothing.
    """
    parsed = with_bodies(
        filings,
        {
            "shareStructure": {"shareClasses": [share_class_schema]},
            "nameTranslations": TRANSLATIONS_SCHEMA,
        },
    )
    bodies = (
        "array("
        + ", ".join(f"bodies['{key}']" for key in SHARE_STRUCTURE_FILINGS)
        + ")"
    )
    return extend(
        parsed,
        share_classes=f"get(filter({bodies}.shareStructure.shareClasses, classes -> array_size(classes) > 0), 0)",
        translations=f"get(array_compact({bodies}.nameTranslations), 0)",
    )


def build_share_structure_history(filings: DataFrame) -> DataFrame:
    """Build one row per share class (``series_position`` -1) and series, valid until the next filed structure."""
    snapshots = with_shares_and_translations(
        prefilter_by_keys(applied(filings), ["shareClasses"]), SHARE_CLASS_SCHEMA
    ).where("share_classes IS NOT NULL")
    snapshots = _accumulate_in_ledger_order(
        snapshots, ["share_classes"], end_transaction_id=next_non_null("transaction_id")
    )
    classes = snapshots.selectExpr(
        "*", "posexplode(share_classes) AS (class_position, class)"
    )
    exploded = extend(
        classes,
        series_position="explode(sequence(-1, coalesce(array_size(class.series), 0) - 1))",
    )
    class_fields = F.when(
        F.expr("series_position < 0"),
        F.col("class").dropFields("hasParValue", "parValue", "currency", "series"),
    )
    exploded = extend(
        exploded,
        own=class_fields.otherwise(F.expr("get(class.series, series_position)")),
    )
    return exploded.selectExpr(
        "id AS filing_id",
        "class_position",
        "series_position",
        "business_id",
        "transaction_id",
        "end_transaction_id",
        "own.name",
        "IF(own.hasMaximumShares, own.maxNumberOfShares, NULL) AS max_shares",
        "IF(series_position < 0 AND class.hasParValue, class.parValue, NULL) AS par_value",
        "IF(series_position < 0 AND class.hasParValue, class.currency, NULL) AS currency",
        "own.hasRightsOrRestrictions IS TRUE AS special_rights",
    )


def build_translation_history(filings: DataFrame) -> DataFrame:
    """Build one row per translated name and validity interval, recording whether it was renamed or deleted."""
    parsed = with_shares_and_translations(
        prefilter_by_keys(applied(filings), ["nameTranslations"]), {}
    ).where("translations IS NOT NULL")
    named_translations = "filter(translations, entry -> entry.name IS NOT NULL)"
    entries = f"transform({named_translations}, entry -> (entry.id, upper(entry.name) AS name))"
    snapshots = _accumulate_in_ledger_order(
        extend(parsed, entries=entries),
        ["entries"],
        before=previous_non_null("entries.name"),
        after=next_non_null("struct(transaction_id, entries)"),
    )
    is_id_retained = "arrays_overlap(filter(entries, entry -> entry.name = alias).id, after.entries.id)"
    boundaries = extend(
        snapshots, alias="explode(array_distinct(entries.name))"
    ).selectExpr(
        "id",
        "alias",
        "business_id",
        "transaction_id",
        "array_contains(before, alias) IS NOT TRUE AS begins",
        f"""IF(NOT array_contains(after.entries.name, alias),
               struct(after.transaction_id AS end_transaction_id, IF({is_id_retained}, 'renamed', 'deleted') AS ended_by),
               NULL) AS ending""",
    )
    boundaries = materialize(boundaries.where("begins OR ending IS NOT NULL"))
    intervals = scan(
        boundaries,
        ["business_id", "alias"],
        LEDGER_ORDER,
        later=next_non_null("ending"),
    ).where("begins")
    return extend(intervals, ending="coalesce(ending, later)").selectExpr(
        "id AS filing_id", "alias", "business_id", "transaction_id", "ending.*"
    )


def build_resolution_register(filings: DataFrame) -> DataFrame:
    """List special resolutions (``position`` -1) and share change resolutions, numbered per business."""
    schema = {
        "specialResolution": {
            "resolution": STRING,
            "resolutionDate": DATE,
            "signingDate": DATE,
            "signatory": {"givenName": STRING, "familyName": STRING},
        },
        "alteration": {"shareStructure": {"resolutionDates": [DATE]}},
    }
    parsed = with_document(
        prefilter_by_keys(applied(filings), ["specialResolution", "resolutionDates"]),
        schema,
    )
    parsed = extend(parsed, dates="doc.alteration.shareStructure.resolutionDates")
    exploded = extend(
        parsed, position="explode(sequence(-1, coalesce(array_size(dates), 0) - 1))"
    )
    exploded = extend(exploded, special="IF(position < 0, doc.specialResolution, NULL)")
    detail_exprs = {
        "resolution_date": "coalesce(special.resolutionDate, get(dates, position))",
        "signing_date": "special.signingDate",
        "signatory": filled(
            F.upper(
                join_non_empty(
                    "special.signatory.givenName", "special.signatory.familyName"
                )
            )
        ),
        "text_length": "length(special.resolution)",
    }
    resolutions = extend(
        exploded.where("position >= 0 OR special IS NOT NULL"), **detail_exprs
    )
    numbered = _accumulate_in_ledger_order(
        resolutions,
        ["position", *detail_exprs],
        "position",
        resolution_no=running_count(),
    )
    return numbered.selectExpr(
        "id AS filing_id",
        "position",
        "business_id",
        "transaction_id",
        "resolution_no",
        *detail_exprs,
    )


def extract_attached_files(filings: DataFrame) -> DataFrame:
    """The rules, memoranda and dissolution affidavits that cooperatives have filed."""
    schema = {
        "incorporationApplication": {"cooperative": COOPERATIVE_FILES_SCHEMA},
        "dissolution": {
            "affidavitFileKey": NON_EMPTY_STRING,
            "affidavitFileName": NON_EMPTY_STRING,
        },
    }
    candidate_filings = applied(filings).where(
        "filing_type IN ('incorporationApplication', 'dissolution')"
    )
    parsed = extend(
        with_document(candidate_filings, schema),
        founding="doc.incorporationApplication.cooperative",
    )
    unpivot_expr = """stack(3, 'coop_rules', founding.rulesFileKey, founding.rulesFileName,
                        'coop_memorandum', founding.memorandumFileKey, founding.memorandumFileName,
                        'affidavit', doc.dissolution.affidavitFileKey, doc.dissolution.affidavitFileName)"""
    attachments = parsed.selectExpr(
        "id AS filing_id",
        "business_id",
        "transaction_id",
        f"{unpivot_expr} AS (type, file_key, file_name)",
    )
    return attachments.dropna(subset="file_key").select(
        "*", *named(content_type="substring_index(file_name, '.', -1)")
    )


def _accumulate_in_ledger_order(
    parsed: DataFrame,
    columns: Sequence[str],
    *tie_breakers: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates per business, materializing ``columns`` first to avoid parsing twice."""
    projected = materialize(parsed.select("business_id", *LEDGER_ORDER, *columns))
    return scan(
        projected, ["business_id"], [*LEDGER_ORDER, *tie_breakers], **aggregates
    )
