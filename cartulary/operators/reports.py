"""Aggregations for the daily and monthly reports and for service statistics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import HOME_REGION
from cartulary.functions.columns import first_matching_label, named, is_in
from cartulary.functions.dates import from_local_time, to_local_date, to_local_time
from cartulary.operators.parties import get_current_role_holders
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.ordered import running_count, scan
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.session import materialize
from cartulary.sources.registry import Registry

STATISTICS_YEARS = 9

# Percentile rank error is 1 / accuracy. An HLL sketch with 2 ** lgConfigK buckets is accurate to about 1 percent.
PERCENTILE_ACCURACY = 10_000
HLL_LG_CONFIG_K = 15


def build_daily_filings_report(registry: Registry, today: date) -> DataFrame:
    """List yesterday's incorporations and alterations, numbered per section, plus the benefit-company total."""
    section_conditions = {
        "incorporations": "filing_type = 'incorporationApplication'",
        "benefit_alterations": "filing_type = 'alteration' AND legal_type = 'BEN'",
        "company_alterations": "filing_type = 'alteration' AND legal_type = 'BC'",
    }
    daily_filings = (
        registry.filings.where(
            _in_local_date_range(
                "filing_date", F.lit(today - timedelta(days=1)), F.lit(today)
            )
        )
        .where("filing_type IN ('incorporationApplication', 'alteration')")
        .join(
            registry.businesses.selectExpr(
                "id AS business_id", "identifier", "legal_name", "legal_type"
            ),
            "business_id",
        )
        .join(
            registry.registry_users.selectExpr("id AS submitter_id", "username"),
            "submitter_id",
        )
        .select(
            *named(section=first_matching_label(section_conditions), filing_id="id"),
            "identifier",
            "legal_name",
            "username",
            "status",
            *named(
                filed_local=to_local_time("filing_date"),
                effective_local=to_local_time("effective_date"),
            ),
            "filing_date",
        )
    )
    daily_filings = materialize(daily_filings.dropna(subset="section"))
    numbered = scan(
        daily_filings,
        ["section"],
        ["filing_date", "filing_id"],
        line_no=running_count(),
    )
    total = registry.businesses.where("legal_type = 'BEN'").agg(
        *named(total="count(*)")
    )
    detail_rows = numbered.select(
        "section", "line_no", *daily_filings.drop("section", "filing_date").columns
    )
    return union(detail_rows, extend(total, section="'benefit_total'", line_no="1L"))


def build_monthly_coop_report(registry: Registry, today: date) -> DataFrame:
    """Summarise the filings completed per cooperative in the month that ended yesterday, plus a total row."""
    start_date = F.date_add(F.add_months(F.lit(today - timedelta(days=1)), -1), 1)
    cooperatives = registry.businesses.where("legal_type = 'CP'").selectExpr(
        "id AS business_id", "identifier", "legal_name"
    )
    completed = (
        registry.filings.where("status = 'COMPLETED'")
        .where(_in_local_date_range("completion_date", start_date, F.lit(today)))
        .join(cooperatives, "business_id")
    )
    sorted_types = (
        "sort_array(collect_list(struct(completion_date, id, filing_type))).filing_type"
    )
    detail_rows = completed.groupBy(
        F.lit(False).alias("is_total"), "identifier", "legal_name"
    ).agg(
        *named(
            filings="count(*)",
            filing_types=f"IF(count(filing_type) > 0, array_join({sorted_types}, ', '), NULL)",
        )
    )
    total = completed.agg(*named(filings="sum(1L)"))
    return union(detail_rows, extend(total, is_total="true", identifier="'SUM'"))


def compute_registry_statistics(
    registry: Registry, today: date, legal_types: Sequence[str] = ()
) -> DataFrame:
    """Count formations and dissolutions by year, boards by size, and director addresses outside the province."""
    businesses = registry.businesses
    directors = get_current_role_holders(registry, "director")
    if legal_types:
        businesses = businesses.where(is_in("legal_type", legal_types))
        directors = directors.join(
            businesses.selectExpr("id AS business_id"), "business_id", "left_semi"
        )

    lifecycle_events = businesses.selectExpr(
        "stack(2, 'formed', founding_date, 'dissolved', dissolution_date) AS (section, moment)"
    )
    yearly_counts = (
        lifecycle_events.where(
            to_local_date("moment") > F.add_months(F.lit(today), -12 * STATISTICS_YEARS)
        )
        .groupBy(
            "section", F.year(to_local_date("moment")).cast("string").alias("label")
        )
        .agg(*named(total="count(*)"))
    )
    size_buckets = {
        "1": "count_if(count = 1)",
        "2-3": "count_if(count IN (2, 3))",
        "4+": "count_if(count >= 4)",
    }
    board_sizes = (
        directors.groupBy("business_id")
        .count()
        .agg(*named(**size_buckets))
        .unpivot([], None, "label", "total")
    )
    out_of_province_ids = (
        get_current_versions(registry.addresses_version)
        .where(f"lower(region) != '{HOME_REGION.lower()}'")
        .select("id")
    )
    out_of_province_count = (
        get_current_versions(registry.party_roles_version)
        .where("role = 'director'")
        .join(businesses.selectExpr("id AS business_id"), "business_id", "left_semi")
        .selectExpr(
            "explode(array_distinct(array(delivery_address_id, mailing_address_id))) AS id"
        )
        .join(out_of_province_ids, "id", "left_semi")
        .agg(*named(total="count(*)"))
    )
    return union(
        yearly_counts,
        extend(board_sizes, section="'board_size'"),
        extend(out_of_province_count, section="'outside_addresses'", label="'all'"),
    )


def compute_processing_time_percentiles(filings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the seconds from paid and effective to applied, by filing type and year."""
    completed = filings.where("status = 'COMPLETED'").dropna(
        subset=["filing_type", "payment_completion_date", "completion_date"]
    )
    wait_seconds = "(unix_micros(completion_date) - unix_micros(greatest(payment_completion_date, effective_date))) / 1e6"
    return (
        extend(completed, wait=wait_seconds)
        .groupBy("filing_type", F.year("completion_date").alias("completion_year"))
        .agg(
            *named(
                filings="count(*)",
                over_one_hour="count_if(wait > 3600)",
                waits=F.percentile_approx(
                    "wait", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
                ),
            )
        )
        .selectExpr(
            "* EXCEPT (waits)", "waits[0] AS p50", "waits[1] AS p90", "waits[2] AS p99"
        )
    )


def estimate_monthly_distinct_filers(filings: DataFrame) -> DataFrame:
    """Estimate distinct businesses and submitters per local month, per year and overall.

    The ledger is scanned once to build monthly HyperLogLog sketches, which are merged for the longer periods.
    """
    monthly_sketches = (
        filings.where("status IN ('COMPLETED', 'PAID') AND filing_date IS NOT NULL")
        .groupBy(F.trunc(to_local_date("filing_date"), "MM").alias("month"))
        .agg(
            *named(
                filings="count(*)",
                businesses=F.hll_sketch_agg("business_id", HLL_LG_CONFIG_K),
                submitters=F.hll_sketch_agg("submitter_id", HLL_LG_CONFIG_K),
            )
        )
    )
    periods = extend(
        monthly_sketches,
        period="explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))",
    )
    return periods.groupBy("period").agg(
        *named(
            filings="sum(filings)",
            businesses="hll_sketch_estimate(hll_union_agg(businesses))",
            submitters="hll_sketch_estimate(hll_union_agg(submitters))",
        )
    )


def _in_local_date_range(
    timestamp_col: str, start_date: Column, end_date: Column
) -> Column:
    """Check that a timestamp is in the local date range [start, end), allowing Parquet predicate pushdown."""
    return (F.col(timestamp_col) >= from_local_time(start_date)) & (
        F.col(timestamp_col) < from_local_time(end_date)
    )
