"""Queries on the current state of the registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartulary.operators import businesses, compliance, industries, parties, standing
from cartulary.plans.defaults import NOW, TODAY, load_registry

ROSTER_DAYS = (date(TODAY.year - 2, 12, 31), date(TODAY.year - 1, 12, 31), TODAY)


def business_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's good standing status and next reporting window."""
    return standing.business_standing(load_registry(spark, folder).businesses, NOW)


def todo_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's outstanding tasks as of today."""
    return standing.todo_list(load_registry(spark, folder), TODAY)


def business_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per business."""
    return businesses.business_profile(load_registry(spark, folder), NOW)


def business_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's mailing and delivery address."""
    return businesses.business_addresses(load_registry(spark, folder))


def business_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Match organizations that hold party roles to their business records."""
    return businesses.match_organizations_to_businesses(load_registry(spark, folder))


def allowed_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filing types that users and staff may submit for each business."""
    return businesses.allowed_filings(load_registry(spark, folder).businesses)


def identifier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify and count the identifiers in use."""
    return businesses.identifier_audit(load_registry(spark, folder))


def firm_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return firms whose stored records are incomplete."""
    return compliance.firm_compliance(load_registry(spark, folder))


def party_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's active parties as of today and the last two year ends."""
    return parties.party_roster(load_registry(spark, folder), ROSTER_DAYS)


def firm_ownership_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and indirect owners of each firm."""
    return parties.resolve_firm_ownership_chains(load_registry(spark, folder))


def shared_director_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of businesses connected by shared directors."""
    return parties.find_shared_director_groups(load_registry(spark, folder))


def industry_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching industries for each business description that has no industry code."""
    registry = load_registry(spark, folder)
    return industries.search_industries(
        industries.get_uncoded_descriptions(registry.legacy_records),
        registry.industry_codes,
    )


def business_obligations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's governing act, standing, warnings and permitted filings."""
    return businesses.get_business_obligations(load_registry(spark, folder), NOW)
