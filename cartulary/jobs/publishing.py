"""Jobs that write reports, gazette feeds and reminders. ``Store.folders(name)`` returns each output's location."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import is_in, make_struct
from cartulary.functions.messages import EMAIL_QUEUE, encode
from cartulary.operators import gazette, reports
from cartulary.operators.primitives.frames import extend, get_updated_rows
from cartulary.operators.standing import get_report_reminders
from cartulary.session import materialize
from cartulary.sources.report_files import ReportSection, build_sectioned_report
from cartulary.sources.store import Append, Replace, Store, Upsert


def publish_gazette(store: Store, today: date) -> DataFrame:
    """Queue new notices in ``gazette_outbox``, and publish the unsent ones as one dated feed per kind.

    The feeds and the notices' sent dates are committed atomically after all feeds are written, so no
    notice is lost or published twice. A second run on the same day appends to that day's feeds.
    """
    registry = store.registry()
    notices = materialize(gazette.get_unsent_notices(registry))
    outbox_rows = notices.selectExpr(
        "filing_id", "identifier", "timestamp(NULL) AS sent_to_gazette_date"
    )
    store.commit(
        {
            "gazette_outbox": Append(
                store.unseen("gazette_outbox", outbox_rows, ["filing_id"])
            )
        }
    )

    lines = materialize(
        gazette.format_notice_lines(notices, registry.businesses_version)
    )
    feeds = {
        format_feed_name(kind, today): Append(
            lines.where(F.col("kind") == kind)
            .orderBy("line_no")
            .selectExpr("line AS value"),
            "text",
        )
        for kind in gazette.NOTICE_LINE_FORMATS
    }
    sent_dates = lines.select(
        "filing_id", F.lit(today).cast("timestamp").alias("sent_to_gazette_date")
    )
    sent_filings = get_updated_rows(
        registry.filings,
        sent_dates.selectExpr(
            "filing_id AS id", "true AS gazette_queued", "sent_to_gazette_date"
        ),
    )
    store.commit(
        {
            **feeds,
            "gazette_outbox": Upsert(
                get_updated_rows(outbox_rows, sent_dates, "filing_id"), ["filing_id"]
            ),
            "filings": Upsert(sent_filings),
        }
    )
    return lines


def format_feed_name(kind: str, feed_date: date) -> str:
    """Return the gazette feed name for a notice kind and date."""
    return f"COOP_GAZETTE_{kind}_{feed_date:%Y%m%d}"


def write_daily_report(store: Store, today: date) -> DataFrame:
    """Write ``daily_filings_<yesterday>``: incorporations, alterations and the benefit-company total."""
    df = materialize(reports.build_daily_filings_report(store.registry(), today))
    yesterday = today - timedelta(days=1)
    columns = [
        "filing_id",
        "identifier",
        "legal_name",
        "username",
        "status",
        "filed_local",
        "effective_local",
    ]
    sections = [
        ReportSection(
            f"Incorporation applications filed on {yesterday}",
            "section = 'incorporations'",
            columns,
        ),
        ReportSection(
            f"Alterations of benefit companies filed on {yesterday}",
            "section = 'benefit_alterations'",
            columns,
        ),
        ReportSection(
            f"Alterations of limited companies filed on {yesterday}",
            "section = 'company_alterations'",
            columns,
        ),
        ReportSection(
            "Benefit companies on the register", "section = 'benefit_total'", ["total"]
        ),
    ]
    store.commit(
        {
            f"daily_filings_{yesterday}": Replace(
                build_sectioned_report(df, sections, "line_no"), "text"
            )
        }
    )
    return df


def write_cooperative_report(store: Store, today: date) -> DataFrame:
    """Write ``cooperative_filings_<last month>``: completed filings per cooperative, with the total last."""
    df = materialize(reports.build_monthly_coop_report(store.registry(), today))
    report = df.orderBy("is_total", "identifier", "legal_name").drop("is_total")
    store.commit(
        {f"cooperative_filings_{_format_previous_month(today)}": Replace(report, "csv")}
    )
    return df


def write_statistics_report(
    store: Store, today: date, legal_types: Sequence[str] = ()
) -> DataFrame:
    """Write ``registry_statistics_<last month>`` for the given legal types (all types by default)."""
    df = materialize(
        reports.compute_registry_statistics(store.registry(), today, legal_types)
    )
    sections = [
        ReportSection("Businesses formed", "section = 'formed'", ["year", "total"]),
        ReportSection(
            "Businesses dissolved", "section = 'dissolved'", ["year", "total"]
        ),
        ReportSection(
            "Businesses by board size", "section = 'board_size'", ["directors", "total"]
        ),
        ReportSection(
            "Director addresses outside the province",
            "section = 'outside_addresses'",
            ["total"],
        ),
    ]
    newest_year_first = (
        "struct(IF(section = 'board_size', NULL, -try_cast(label AS int)), label)"
    )
    report = build_sectioned_report(
        extend(df, year="label", directors="label"), sections, newest_year_first
    )
    store.commit(
        {
            f"registry_statistics_{_format_previous_month(today)}": Replace(
                report, "text"
            )
        }
    )
    return df


def queue_reminders(
    store: Store, today: date, fee: str, kinds: Sequence[str] = ("due", "overdue")
) -> DataFrame:
    """Queue an annual-report reminder per benefit company and kind, at most once a day."""
    reminders = get_report_reminders(store.read("businesses"), today).where(
        is_in("kind", kinds)
    )
    unsent = store.unseen(
        "sent_reminders",
        reminders.withColumn("sent_on", F.lit(today)),
        ["sent_on", "business_id", "kind"],
    )
    email = make_struct(
        businessId="business_id",
        type="'annualReport'",
        option="'reminder'",
        arFee=F.lit(fee),
        arYear="ar_year",
    )
    store.commit(
        {
            "sent_reminders": Append(unsent),
            EMAIL_QUEUE: Append(encode(unsent, email=email), "text"),
        }
    )
    return reminders


def _format_previous_month(today: date) -> str:
    return f"{today.replace(day=1) - timedelta(days=1):%Y-%m}"
