"""Diff incorporation corrections for the legacy system and determine which need manual review.

A *subject* is a ``(part, item)`` key identifying one component of the incorporation: the name, the shares, one
office, one party or one translation. A correction rewrites only the subjects that differ from the original filing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import (
    ColumnOrName,
    lookup,
    named,
    array_or_empty,
    make_struct,
)
from cartulary.functions.documents import (
    ADDRESS_KEYS,
    OFFICER_NAMES_SCHEMA,
    with_document,
)
from cartulary.functions.names import legacy_name_key, officer_name_key
from cartulary.functions.strict_json import (
    VARIANT,
    NON_EMPTY_STRING,
    MapSchema,
    MultiSchema,
)
from cartulary.operators.legacy.codes import ALL_OFFICE_TYPES
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.json_tree import flatten_to_leaves
from cartulary.session import materialize

CORRECTION_KEY = ["corp_num", "event_id", "filing_id", "original_event_id"]

_COMPARISON_SCHEMA = {
    "nameRequest": {"legalName": VARIANT},
    "shareStructure": {"shareClasses": VARIANT},
    "offices": MapSchema(dict.fromkeys(ADDRESS_KEYS.values(), VARIANT)),
    "parties": [
        MultiSchema({"known": {"officer": OFFICER_NAMES_SCHEMA}, "value": VARIANT})
    ],
    "nameTranslations": [{"name": NON_EMPTY_STRING}],
}


def subject(part: str, item: ColumnOrName = "'all'") -> Column:
    """Build a subject struct with ``part`` and ``item`` fields."""
    return make_struct(part=F.lit(part), item=item)


def record_subject() -> Column:
    """Return the subject of a legacy record or detail row, or null if it has none."""
    return (
        F.when(F.expr("kind = 'name' AND type_cd IN ('CO', 'NB')"), subject("name"))
        .when(
            F.expr("kind = 'name' AND type_cd = 'TR'"),
            subject("translation", "text_value"),
        )
        .when(F.expr("kind IN ('share_class', 'share_series')"), subject("shares"))
        .when(
            F.expr("kind = 'office'"),
            subject("office", lookup(ALL_OFFICE_TYPES, "type_cd")),
        )
        .when(F.expr("kind = 'party'"), subject("party", legacy_name_key()))
    )


def find_corrected_subjects(documents: DataFrame) -> DataFrame:
    """Return one row per correction and ``subject`` that differs from the document flagged ``is_original``.

    Missing, null, empty and false values are treated as equal, numbers compare by value, and party ids are ignored.
    """
    parsed = with_document(documents, {"incorporationApplication": _COMPARISON_SCHEMA})
    bodies = parsed.selectExpr(
        *CORRECTION_KEY, "is_original", "doc.incorporationApplication AS body"
    ).dropna(subset="body")
    bodies = materialize(
        extend(bodies, sides="count(*) OVER (PARTITION BY event_id)").where("sides = 2")
    )

    def select_values(
        df: DataFrame, subject_col: Column, value: str, slot: str = "''"
    ) -> DataFrame:
        return df.select(
            *CORRECTION_KEY,
            "is_original",
            *named(subject=subject_col, slot=slot, value=value),
        )

    offices = bodies.selectExpr("*", "explode(body.offices) AS (office_type, office)")
    parties = bodies.selectExpr("*", "posexplode(body.parties) AS (position, entry)")
    parties = extend(parties, name=officer_name_key("entry.known.officer"))
    name_occurrence = "string(row_number() OVER (PARTITION BY event_id, is_original, name ORDER BY position))"
    translations = bodies.withColumn(
        "name", F.explode(F.array_compact(array_or_empty("body.nameTranslations.name")))
    )
    office_subject = subject("office", "office_type")
    subject_values = union(
        select_values(bodies, subject("name"), "body.nameRequest.legalName"),
        select_values(bodies, subject("shares"), "body.shareStructure.shareClasses"),
        *(
            select_values(offices, office_subject, f"office.{key}", f"'{key}'")
            for key in ADDRESS_KEYS.values()
        ),
        select_values(
            parties, subject("party", "name"), "entry.value", name_occurrence
        ),
        select_values(translations, subject("translation", "name"), "true::variant"),
    )
    return (
        flatten_to_leaves(subject_values, ordered=True)
        .where(
            """leaf NOT IN ('null', '""', 'false') AND NOT (subject.part = 'party' AND endswith(path, '/id'))"""
        )
        .groupBy(*CORRECTION_KEY, "subject", "slot", "path", "leaf")
        .agg(*named(one_sided="min(is_original) = max(is_original)"))
        .where("one_sided")
        .select(*CORRECTION_KEY, "subject")
        .distinct()
    )


def with_review_outcome(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Add each subject's ``ended`` flag and its correction's ``outcome``: ``manual`` if any subject has ended.

    A subject has ended if a record that the original filing created for it was closed before the correction,
    either in ``records`` or by an earlier ``written`` correction. Each iteration resolves at least the earliest
    pending correction of every corporation, plus any that do not depend on an earlier pending correction.
    """
    original_records = records.selectExpr(
        "corp_num", "start_event_id AS original_event_id", "subject", "closed_at"
    )
    original_records = original_records.groupBy(
        "corp_num", "original_event_id", "subject"
    ).agg(*named(closed_at="min(closed_at)", is_recorded="true"))
    df = subjects.join(
        original_records, ["corp_num", "original_event_id", "subject"], "left"
    )
    df = extend(df, outcome="string(NULL)")
    subject_window = "OVER (PARTITION BY corp_num, subject)"
    correction_window = "OVER (PARTITION BY event_id)"
    while True:
        first_written_event = (
            f"min(IF(outcome = 'written', event_id, NULL)) {subject_window}"
        )
        df = extend(
            df,
            ended=f"(is_recorded AND least(closed_at, {first_written_event}) < event_id) IS TRUE",
        )
        df = materialize(
            extend(
                df,
                outcome=f"coalesce(outcome, IF(bool_or(ended) {correction_window}, 'manual', NULL))",
            )
        )
        if df.where("outcome IS NULL").isEmpty():
            return df.select(*subjects.columns, "ended", "outcome")
        df = extend(
            df,
            waits=f"is_recorded AND min(IF(outcome IS NULL, event_id, NULL)) {subject_window} < event_id",
        )
        df = extend(
            df,
            outcome=f"coalesce(outcome, IF(bool_or(waits) {correction_window}, NULL, 'written'))",
        )
