"""Reconcile stored businesses against the filing ledger and the legacy system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import COMPANY_TYPES, COOPERATIVE_TYPES, DISSOLUTION_FILING_TYPES
from cartulary.functions.columns import (
    is_distinct_from,
    first_matching_label,
    named,
    is_in,
    make_struct,
)
from cartulary.functions.documents import ordered_legal_filing_keys, with_bodies
from cartulary.functions.names import (
    corporation_number,
    legacy_name_key,
    numbered_name,
    role_name_key,
    trim_and_upper,
)
from cartulary.functions.strict_json import NON_EMPTY_STRING
from cartulary.operators.ledger import applied
from cartulary.operators.legacy.records import get_current_state_and_names
from cartulary.operators.parties import get_current_role_holders
from cartulary.operators.primitives.frames import extend, union
from cartulary.sources.registry import Registry


def ledger_reconciliation(registry: Registry) -> DataFrame:
    """Return stored names, legal types and dissolution statuses that differ from a replay of the applied filings."""

    def build_comparison(
        field: str, ledger_value: Column | str, stored_value: str, update_col: str
    ) -> Column:
        return make_struct(
            field=F.lit(field),
            ledger_value=ledger_value,
            stored_value=stored_value,
            filing_id=f"{update_col}.id",
        )

    replayed_name = F.when(
        F.col("name").isNotNull(), F.coalesce("name.value", numbered_name("identifier"))
    )
    comparisons = F.array(
        build_comparison("legal_name", replayed_name, "legal_name", "name"),
        build_comparison("legal_type", "type.value", "legal_type", "type"),
        build_comparison(
            "dissolved",
            "coalesce(ended.value, 'false')",
            "string(dissolution_date IS NOT NULL)",
            "ended",
        ),
    )
    return (
        registry.businesses.withColumnRenamed("id", "business_id")
        .join(_get_latest_attribute_updates(registry.filings), "business_id", "left")
        .select("business_id", F.inline(comparisons))
        .where(
            F.col("ledger_value").isNotNull()
            & is_distinct_from("ledger_value", "stored_value")
        )
    )


def legacy_reconciliation(
    registry: Registry,
    legal_types: Sequence[str] = (*COOPERATIVE_TYPES, *COMPANY_TYPES),
) -> DataFrame:
    """Return businesses missing from either system, and mismatches in type, name, dissolution or directors."""
    records = registry.legacy_records
    corporations = registry.legacy_corporations
    businesses = extend(
        registry.businesses, business_id="id", corp_num=corporation_number("identifier")
    )
    registry_values = (
        businesses.where(is_in("legal_type", legal_types))
        .join(
            _aggregate_director_names(
                get_current_role_holders(registry, "director"),
                "business_id",
                role_name_key(),
            ),
            "business_id",
            "left",
        )
        .withColumn(
            "ours",
            _build_comparison_fields(
                "legal_type", "legal_name", "dissolution_date IS NOT NULL"
            ),
        )
    )
    active_directors = records.where(
        "kind = 'party' AND type_cd = 'DIR' AND end_event_id IS NULL"
    )
    legacy_values = (
        corporations.join(get_current_state_and_names(records), "corp_num", "left")
        .join(
            _aggregate_director_names(active_directors, "corp_num", legacy_name_key()),
            "corp_num",
            "left",
        )
        .select(
            "corp_num",
            _build_comparison_fields(
                "corp_type_cd", "corporate.text_value", "state.type_cd <=> 'HDV'"
            ).alias("theirs"),
        )
    )
    mismatched_fields = (
        "filter(map_keys(ours), fact -> NOT ours[fact] <=> theirs[fact])"
    )
    issues = extend(
        registry_values.join(legacy_values, "corp_num", "left"),
        corp_num="IF(theirs IS NULL, NULL, corp_num)",
        issue=f"explode(IF(theirs IS NULL, array('missing_in_legacy'), {mismatched_fields}))",
    )
    registry_corp_nums = businesses.select("corp_num").distinct()
    missing_in_registry = corporations.where(is_in("corp_type_cd", legal_types)).join(
        registry_corp_nums, "corp_num", "left_anti"
    )
    value_cols = named(registry_value="ours[issue]", legacy_value="theirs[issue]")
    return union(
        issues.select("business_id", "corp_num", "issue", *value_cols),
        missing_in_registry.selectExpr("corp_num", "'missing_in_registry' AS issue"),
    )


def _get_latest_attribute_updates(filings: DataFrame) -> DataFrame:
    """Return each business's latest update to ``name``, ``type`` and ``ended`` (dissolution status).

    A name update with a null value means the business uses its numbered name.
    """
    legal_type_schema = {"legalType": NON_EMPTY_STRING}
    parsed = with_bodies(
        applied(filings),
        {
            "nameRequest": {"legalName": NON_EMPTY_STRING, **legal_type_schema},
            "legalName": NON_EMPTY_STRING,
            "business": legal_type_schema,
        },
    )
    updates = extend(
        parsed.withColumn(
            "key", F.explode_outer(ordered_legal_filing_keys())
        ).withColumn("body", F.expr("bodies[key]")),
        name="coalesce(body.nameRequest.legalName, body.legalName)",
        may_be_numbered="""body.nameRequest IS NOT NULL
                           AND (key = 'alteration' OR (key = filing_type AND key = 'incorporationApplication'))""",
        type="""CASE WHEN key = 'alteration' THEN body.business.legalType
                     WHEN key = filing_type AND key IN ('incorporationApplication', 'registration')
                         THEN body.nameRequest.legalType END""",
        ended=first_matching_label(
            {
                "true": is_in("filing_type", DISSOLUTION_FILING_TYPES),
                "false": "filing_type = 'restoration'",
            }
        ),
    )
    update_conditions = {
        "name": "name IS NOT NULL OR may_be_numbered",
        "type": "type IS NOT NULL",
        "ended": "ended IS NOT NULL",
    }
    latest_update_exprs = {
        field: f"max(struct(transaction_id, id, length(key), key, {field} AS value)) FILTER (WHERE {condition})"
        for field, condition in update_conditions.items()
    }
    return (
        updates.where(" OR ".join(update_conditions.values()))
        .groupBy("business_id")
        .agg(*named(**latest_update_exprs))
    )


def _aggregate_director_names(
    directors: DataFrame, group_key: str, name_col: Column
) -> DataFrame:
    return directors.groupBy(group_key).agg(
        F.array_join(F.sort_array(F.collect_set(name_col)), "; ").alias("board")
    )


def _build_comparison_fields(
    legal_type_col: str, name_col: str, dissolved_expr: str
) -> Column:
    """Build a map from issue name to string value for the fields compared across both systems."""
    values = F.array(
        legal_type_col,
        trim_and_upper(name_col),
        F.expr(f"string({dissolved_expr})"),
        F.coalesce("board", F.lit("")),
    )
    return F.map_from_arrays(F.lit(["type", "name", "dissolved", "directors"]), values)
