"""Run all rule sets and produce one validation result per submission."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import FOUNDING_FILING_TYPES
from cartulary.functions.columns import first_matching_label, named, is_not_in
from cartulary.functions.documents import ordered_legal_filing_keys, with_bodies
from cartulary.functions.strict_json import NON_EMPTY_STRING, STRING
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.validation import amendments, formation, maintenance
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry

ValidationCheck = Callable[[DataFrame], DataFrame]


def find_all_violations(
    submissions: DataFrame, registry: Registry, now: datetime
) -> DataFrame:
    """Return the violations from every rule set, as ``filing_id``, ``legal_filing`` and ``rule``."""
    businesses = registry.businesses
    today = now.date()

    def make_rule_set(
        legal_filing: str, check: Callable, *args
    ) -> Callable[[], DataFrame]:
        return lambda: check(*args).withColumn("legal_filing", F.lit(legal_filing))

    def make_firm_rule_set(filing_type: str) -> Callable[[], DataFrame]:
        firm_submissions = submissions.where(F.col("filing_type") == filing_type)
        return make_rule_set(
            filing_type,
            formation.check_registrations,
            firm_submissions,
            registry,
            today,
        )

    rule_sets = (
        make_rule_set(
            "alteration",
            amendments.check_alterations,
            submissions,
            registry.name_requests,
        ),
        make_rule_set(
            "annualReport",
            maintenance.check_annual_reports,
            submissions,
            businesses,
            today,
        ),
        make_rule_set(
            "changeOfDirectors",
            maintenance.check_director_changes,
            submissions,
            registry,
            now,
        ),
        make_rule_set("changeOfName", maintenance.check_name_changes, submissions),
        make_rule_set(
            "correction", amendments.check_corrections, submissions, registry
        ),
        make_rule_set("dissolution", amendments.check_dissolutions, submissions),
        make_rule_set(
            "incorporationApplication", formation.check_incorporations, submissions, now
        ),
        make_rule_set(
            "specialResolution",
            maintenance.check_resolutions,
            submissions,
            businesses,
            today,
        ),
        make_firm_rule_set("registration"),
        make_firm_rule_set("changeOfRegistration"),
        partial(formation.check_share_structures, submissions, incorporated_as="BEN"),
        partial(maintenance.check_offices, submissions),
        partial(maintenance.check_orders, submissions, now),
    )

    # Run each rule set as a separate job, because Spark would re-plan a single large union after every stage.
    def run_rule_set(rule_set: Callable[[], DataFrame]) -> DataFrame:
        return materialize(rule_set().select("filing_id", "legal_filing", "rule"))

    return union(
        *run_concurrently(
            registry.spark, *(partial(run_rule_set, rule_set) for rule_set in rule_sets)
        )
    )


def validate_filings(
    submissions: DataFrame,
    registry: Registry,
    now: datetime,
    extra_checks: Sequence[ValidationCheck] = (),
) -> DataFrame:
    """Accept or quarantine each submission, reporting its first failing part and the rules that part violates.

    The ``document`` as a whole is checked first, then its legal filings in the order submitted. For a
    correction, only the correction and address change are checked. For a voluntary dissolution, only
    the dissolution and then a cooperative's special resolution are checked. Each extra check takes
    the submissions and returns rows with the same schema as ``find_all_violations``.
    """
    submissions = materialize(
        submissions.select("id", "business_id", "filing_type", "filing_json").hint(
            "rebalance"
        )
    )
    violations = (
        union(
            find_all_violations(submissions, registry, now),
            *(check(submissions) for check in extra_checks),
        )
        .groupBy("filing_id")
        .agg(F.collect_set(F.struct("legal_filing", "rule")).alias("broken"))
    )
    validated = extend(
        _get_parts_to_validate(submissions, registry.businesses).join(
            violations, "filing_id", "left"
        ),
        failed_part="IF(fault IS NULL, get(array_intersect(parts, broken.legal_filing), 0), 'document')",
    )
    failed_rules_sql = "IF(fault IS NULL, filter(broken, found -> found.legal_filing = failed_part).rule, array(fault))"
    return validated.selectExpr(
        "filing_id",
        "business_id",
        "filing_type",
        "IF(failed_part IS NULL, 'accepted', 'quarantined') AS outcome",
        "failed_part",
        f"sort_array(coalesce({failed_rules_sql}, array())) AS rules",
    )


def _get_parts_to_validate(submissions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each submission's document-level error (``fault``), if any, and its ``parts`` in validation order."""
    envelope_schema = {
        "header": {"name": NON_EMPTY_STRING},
        "business": {"legalType": STRING},
    }
    # Parsing loses key order, so read it from the raw JSON for the few submissions with multiple legal filings.
    submitted_keys = F.json_object_keys(F.get_json_object("filing_json", "$.filing"))
    parsed = (
        with_bodies(submissions, {"dissolutionType": STRING}, envelope_schema)
        .withColumn("keys", ordered_legal_filing_keys())
        .withColumn(
            "keys",
            F.when(
                F.size("keys") > 1, F.array_intersect(submitted_keys, "keys")
            ).otherwise(F.col("keys")),
        )
        .join(
            businesses.selectExpr("id AS business_id", "true AS has_business"),
            "business_id",
            "left",
        )
    )
    document_rules = {
        "unreadable": "bodies IS NULL",
        "type_missing": "doc.header.name IS NULL",
        "body_missing": "bodies[doc.header.name] IS NULL",
        "type_mismatch": "NOT doc.header.name <=> filing_type",
        "business_unknown": F.expr("has_business IS NULL")
        & is_not_in("doc.header.name", FOUNDING_FILING_TYPES),
    }
    parts_sql = """
        CASE WHEN bodies['correction'] IS NOT NULL THEN array('correction', 'changeOfAddress')
             WHEN bodies['dissolution'].dissolutionType = 'voluntary' THEN
                 IF(doc.business.legalType = 'CP', array('dissolution', 'specialResolution'), array('dissolution'))
             ELSE keys END"""
    return parsed.select(
        "business_id",
        "filing_type",
        *named(
            filing_id="id", fault=first_matching_label(document_rules), parts=parts_sql
        ),
    )
