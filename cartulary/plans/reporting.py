"""Query plans for publications, statistics and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartulary.jobs import publishing
from cartulary.operators import predictions, reports, standing
from cartulary.plans.defaults import TODAY, create_empty_store, load_registry

REPORT_FEE = "45.00"
FIRST_FULL_MONTH_START = date(2019, 4, 1)
ONE_YEAR_AGO = TODAY.replace(year=TODAY.year - 1)
TWO_YEARS_AGO = TODAY.replace(year=TODAY.year - 2)


def gazette_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Publish today's gazette notices."""
    return publishing.publish_gazette(create_empty_store(spark, folder), TODAY)


def daily_filings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report yesterday's incorporations and alterations."""
    return publishing.write_daily_report(create_empty_store(spark, folder), TODAY)


def monthly_coop_filings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report last month's completed filings per cooperative."""
    return publishing.write_cooperative_report(create_empty_store(spark, folder), TODAY)


def monthly_registry_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Report statistics on formations, dissolutions, board sizes and out-of-jurisdiction addresses."""
    return publishing.write_statistics_report(create_empty_store(spark, folder), TODAY)


def annual_report_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Queue today's annual report reminders for benefit companies."""
    return publishing.queue_reminders(
        create_empty_store(spark, folder), TODAY, REPORT_FEE
    )


def standing_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize business counts and standing at the start of each month."""
    return standing.standing_by_month(
        load_registry(spark, folder), FIRST_FULL_MONTH_START, TODAY.replace(day=1)
    )


def processing_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of the time filings wait before being applied."""
    return reports.compute_processing_time_percentiles(
        load_registry(spark, folder).filings
    )


def monthly_distinct_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct businesses and submitters that file each month."""
    return reports.estimate_monthly_distinct_filers(
        load_registry(spark, folder).filings
    )


def industry_code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest industry codes for legacy trade descriptions."""
    return predictions.suggest_industry_codes(load_registry(spark, folder))


def missed_report_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest missed-report risk predictions as of a year ago against actual outcomes."""
    return predictions.predict_missed_report_risk(
        load_registry(spark, folder), TWO_YEARS_AGO, ONE_YEAR_AGO
    )
