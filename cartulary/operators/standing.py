"""Annual-report deadlines, good standing and outstanding tasks for each business."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.codes import OPEN_STATUSES
from cartulary.functions import dates
from cartulary.functions.columns import all_matching_labels, holds, named, is_in
from cartulary.operators.compliance import get_firm_compliance_facts
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.ordered import SlicedWindow, running_count
from cartulary.operators.primitives.versions import with_business_as_of
from cartulary.sources.registry import Registry


def business_standing(businesses: DataFrame, now: datetime) -> DataFrame:
    """Compute the good-standing status and next report window of every business.

    The window end is capped at today, so it precedes the start until the window opens.
    """
    window_end = dates.report_window_end("ar_year")
    today = F.lit(now.date())
    return extend(
        businesses,
        ar_year=dates.next_report_year(),
        lapses_at=dates.good_standing_expiry(),
    ).select(
        *named(business_id="id", next_anniversary=dates.next_anniversary()),
        "lapses_at",
        holds(F.col("lapses_at") > F.lit(now)).alias("good_standing"),
        "ar_year",
        dates.report_window_start("ar_year").alias("window_start"),
        F.when(window_end > today, today).otherwise(window_end).alias("window_end"),
    )


def get_outstanding_reports(registry: Registry, today: date) -> DataFrame:
    """Return the annual reports whose window has opened and that have not been started.

    Reports are filed in order, so only the oldest is enabled, and only while no filing is open.
    """
    incomplete_filing_stats = (
        registry.filings.where("status != 'COMPLETED'")
        .groupBy("business_id")
        .agg(
            *named(
                started="count_if(filing_type = 'annualReport')",
                busy=F.bool_or(is_in("status", OPEN_STATUSES)),
            )
        )
    )
    businesses = registry.businesses.withColumnRenamed("id", "business_id").join(
        incomplete_filing_stats, "business_id", "left"
    )
    with_first_year = extend(
        businesses, first_year=dates.next_report_year() + F.expr("coalesce(started, 0)")
    )
    report_years = extend(
        with_first_year.where(f"first_year <= {today.year}"),
        ar_year=f"explode(sequence(int(greatest(first_year, 1)), {today.year}))",
    )
    return report_years.select(
        "business_id",
        "ar_year",
        *named(
            window_start=dates.report_window_start("ar_year"),
            enabled="ar_year = first_year AND busy IS NOT TRUE",
        ),
    ).where(F.col("window_start") <= F.lit(today))


def todo_list(registry: Registry, today: date) -> DataFrame:
    """List each business's tasks, numbered in order: record conversion, open filings, outstanding reports."""
    conversions = get_firm_compliance_facts(registry).where(
        "mailing_id IS NULL OR delivery_id IS NULL OR too_few_owners"
    )
    open_filings = registry.filings.where(is_in("status", OPEN_STATUSES)).selectExpr(
        "business_id",
        "2 AS stage",
        "'filing' AS kind",
        "id AS filing_id",
        "true AS enabled",
    )
    tasks = union(
        conversions.selectExpr(
            "business_id", "1 AS stage", "'conversion' AS kind", "true AS enabled"
        ),
        open_filings.join(
            registry.businesses.selectExpr("id AS business_id"),
            "business_id",
            "left_semi",
        ),
        extend(
            get_outstanding_reports(registry, today), stage="3", kind="'annual_report'"
        ),
    )
    task_window = SlicedWindow(open_filings, ["business_id"], ["stage", "filing_id"])
    return task_window.scan(tasks, "ar_year", task_no=running_count()).select(
        "business_id",
        "task_no",
        "kind",
        "filing_id",
        "ar_year",
        "window_start",
        "enabled",
    )


def get_report_reminders(businesses: DataFrame, today: date) -> DataFrame:
    """Return benefit companies whose report is ``due`` today, or ``overdue`` after a year or more without one."""
    years_reported = "IF(last_ar_year IS NULL, 0, least(greatest(last_ar_year, 1), 9999) - year(founding_date))"
    anniversary = F.expr(
        f"add_months(add_months(founding_date, 12 * {years_reported}), 12)"
    )
    last_report_or_founding_date = F.expr("date(coalesce(last_ar_date, founding_date))")
    reminder_conditions = {
        "due": anniversary == F.lit(today),
        "overdue": last_report_or_founding_date <= F.add_months(F.lit(today), -12),
    }
    return businesses.where("legal_type = 'BEN'").select(
        *named(
            business_id="id", kind=F.explode(all_matching_labels(reminder_conditions))
        ),
        "identifier",
        dates.next_report_year().alias("ar_year"),
    )


def standing_by_month(
    registry: Registry, first_month: date, last_month: date
) -> DataFrame:
    """Count total, dissolved and good-standing businesses by legal type, as known at each month start.

    The ledger is pre-aggregated to one row per business and month, which bounds the window partition size.
    """
    first_visible_month = F.greatest(
        F.expr("add_months(trunc(completion_date, 'MM'), 1)"), F.lit(first_month)
    )
    monthly_transactions = (
        registry.filings.dropna(
            subset=["business_id", "transaction_id", "completion_date"]
        )
        .where(first_visible_month <= F.lit(last_month))
        .groupBy("business_id", first_visible_month.alias("first_month"))
        .agg(F.max("transaction_id").alias("transaction_id"))
    )
    window_clause = "OVER (PARTITION BY business_id ORDER BY first_month)"
    monthly_transactions = extend(
        monthly_transactions,
        transaction_id=f"max(transaction_id) {window_clause}",
        last_month=F.coalesce(
            F.expr(f"add_months(lead(first_month) {window_clause}, -1)"),
            F.lit(last_month),
        ),
    )
    business_cols = ["legal_type", "founding_date", "dissolution_date", "last_ar_date"]
    monthly_snapshots = (
        with_business_as_of(
            monthly_transactions,
            registry.filings,
            registry.businesses_version,
            business_cols,
            "0L",
        )
        .where("version IS NOT NULL")
        .selectExpr(
            "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month_start",
            "version.*",
        )
    )
    in_good_standing = F.expr("dissolution_date IS NULL") & (
        dates.good_standing_expiry() > F.col("month_start")
    )
    return monthly_snapshots.groupBy(
        "month_start", *named(legal_type="coalesce(legal_type, 'unknown')")
    ).agg(
        *named(
            businesses="count(*)",
            dissolved="count(dissolution_date)",
            in_good_standing=F.count_if(in_good_standing),
        )
    )
