"""Time zone conversions and statutory deadline calculations."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartulary.codes import LOCAL_TIMEZONE
from cartulary.functions.columns import ColumnOrName, column

MAX_LONG = 2**63 - 1


def to_local_time(instant: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(LOCAL_TIMEZONE), column(instant).cast("timestamp_ntz")
    )


def to_local_date(instant: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the local calendar date."""
    return to_local_time(instant).cast("date")


def from_local_time(wall_clock_time: ColumnOrName) -> Column:
    """Convert local wall-clock time to UTC, treating times in a DST gap or overlap as standard time.

    Spark resolves an ambiguous time as daylight time. Adding an hour before the conversion and
    subtracting it afterwards gives the standard-time result, which is the later of the two.
    """
    local_ts = column(wall_clock_time).cast("timestamp")
    one_hour = F.expr("INTERVAL 1 HOUR")
    return F.greatest(
        F.to_utc_timestamp(local_ts, LOCAL_TIMEZONE),
        F.to_utc_timestamp(local_ts + one_hour, LOCAL_TIMEZONE) - one_hour,
    )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal for comparison with legacy timestamps. A date is cast to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_iso_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with an offset, the format used in documents."""
    return F.date_format(column(instant), "yyyy-MM-dd'T'HH:mm:ssxxx")


def newest_first(instant: ColumnOrName) -> Column:
    """Return an ascending sort key that puts the latest timestamp first and nulls last."""
    return F.coalesce(-F.unix_micros(column(instant)), F.lit(MAX_LONG))


def add_months_with_rollover(instant: ColumnOrName, months: int) -> Column:
    """Add months, preserving the time of day. A nonexistent day rolls over to the first of the next month."""
    start = column(instant)
    clamped = F.timestamp_add("MONTH", F.lit(months), start)
    return F.timestamp_add(
        "DAY", (F.dayofmonth(clamped) < F.dayofmonth(start)).cast("int"), clamped
    )


def next_anniversary() -> Column:
    """Return the timestamp one year after a business's last annual report, falling back to its founding date."""
    return add_months_with_rollover("coalesce(last_ar_date, founding_date)", 12)


def good_standing_expiry() -> Column:
    """Return when a business's good standing expires: two months and a day after its next anniversary."""
    return F.timestamp_add(
        "DAY", F.lit(1), add_months_with_rollover(next_anniversary(), 2)
    )


def next_report_year() -> Column:
    """Return the year covered by a business's next annual report."""
    return F.expr("try_add(coalesce(last_ar_year, year(founding_date)), 1)")


def first_of_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year is outside the range 1-9999."""
    year = column(year)
    return F.make_date(F.when(year.between(1, 9999), year), column(month), F.lit(1))


def report_window_start(year: ColumnOrName) -> Column:
    """Return the start of a business's report window: January 1, or a benefit company's anniversary in ``year``."""
    anniversary = F.date_add(
        first_of_month(year, "month(founding_date)"), F.expr("day(founding_date) - 1")
    )
    return F.when(F.expr("legal_type = 'BEN'"), anniversary).otherwise(
        first_of_month(year, "1")
    )


def report_window_end(year: ColumnOrName) -> Column:
    """Return the latest valid date for a business's annual report for ``year``.

    Cooperatives have until the following April 30, which was extended to October 31 for 2020.
    Benefit companies have 60 days from their anniversary. All others have until the end of the year.
    """
    cooperative_months = F.when(column(year) == 2020, 10).otherwise(4)
    extra_months = F.when(F.expr("legal_type = 'CP'"), cooperative_months).otherwise(0)
    month_end = F.last_day(F.add_months(first_of_month(year, "12"), extra_months))
    return F.when(
        F.expr("legal_type = 'BEN'"), F.date_add(report_window_start(year), 60)
    ).otherwise(month_end)
