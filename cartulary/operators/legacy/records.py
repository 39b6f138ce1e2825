"""Current and point-in-time views of legacy corporations."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import HOME_REGION, CUTOVER_DATE
from cartulary.functions.columns import is_distinct_from, filled, lookup, named, is_in
from cartulary.functions.dates import MAX_LONG, from_local_time, timestamp_ntz_literal
from cartulary.functions.names import country_code, legacy_name_key
from cartulary.operators.legacy.codes import FILING_TYPES, ANNUAL_REPORT_CODES
from cartulary.operators.primitives.frames import extend, last_row_per_group
from cartulary.operators.primitives.intervals import range_join
from cartulary.operators.primitives.ordered import (
    SlicedWindow,
    latest,
    running_count,
    scan,
)
from cartulary.session import run_concurrently, materialize
from cartulary.sources.registry import Registry


def get_filing_events(legacy_events: DataFrame) -> DataFrame:
    """Return the events that have a filing type code."""
    return legacy_events.where("filing_type_cd IS NOT NULL")


def with_record_intervals(records: DataFrame) -> DataFrame:
    """Add each record's validity interval (``valid_from``, ``valid_to``), expressed in event IDs."""
    return extend(
        records,
        valid_from="start_event_id",
        valid_to=f"coalesce(end_event_id, {MAX_LONG})",
    )


def with_party_intervals(records: DataFrame) -> DataFrame:
    """Like ``with_record_intervals``, but always include the party's start event and any cessation event."""
    cessation_valid_to = (
        f"coalesce(try_add(end_event_id, int(cessation_dt IS NOT NULL)), {MAX_LONG})"
    )
    return extend(
        with_record_intervals(records),
        valid_to=f"greatest(try_add(start_event_id, 1), {cessation_valid_to})",
    )


def clean_address(address: str) -> dict[str, Column]:
    """Return the trimmed fields of a legacy address, shifting later lines up to fill empty ones."""
    line_1, line_2, line_3, city = (
        filled(f"{address}.{field}")
        for field in ("addr_line_1", "addr_line_2", "addr_line_3", "city")
    )
    lines = {
        "street": F.coalesce(line_1, line_2),
        "street_additional": F.coalesce(F.when(line_1.isNotNull(), line_2), line_3),
        "city": city,
    }
    trimmed = {
        name: F.trim(F.coalesce(line, F.lit(""))) for name, line in lines.items()
    }
    return {**trimmed, "country": country_code(f"{address}.country_typ_cd")}


def get_current_state_and_names(records: DataFrame) -> DataFrame:
    """Return each corporation's latest open ``state``, ``corporate`` name and ``assumed`` name records as structs."""
    latest_record = "max(struct(record_id, type_cd, text_value))"
    return (
        records.where("end_event_id IS NULL AND kind IN ('state', 'name')")
        .groupBy("corp_num")
        .agg(
            *named(
                state=f"{latest_record} FILTER (WHERE kind = 'state')",
                corporate=f"{latest_record} FILTER (WHERE kind = 'name' AND type_cd IN ('CO', 'NB'))",
                assumed=f"{latest_record} FILTER (WHERE kind = 'name' AND type_cd = 'AS')",
            )
        )
    )


def legacy_businesses(registry: Registry) -> DataFrame:
    """Return the current snapshot of every corporation that has an open state record, with timestamps in UTC."""
    activity = registry.legacy_events.groupBy("corp_num").agg(
        F.max(
            F.when(is_in("filing_type_cd", ANNUAL_REPORT_CODES), F.col("period_end_dt"))
        ).alias("last_report"),
        *named(
            last_event="max(event_timestmp) FILTER (WHERE event_type_cd IN ('FILE', 'CONVOTHER'))"
        ),
    )
    current_state = get_current_state_and_names(registry.legacy_records).where(
        "state IS NOT NULL"
    )
    return (
        registry.legacy_corporations.join(current_state, "corp_num")
        .join(activity, "corp_num", "left")
        .select(
            "corp_num",
            "corp_type_cd",
            *named(
                legal_name="coalesce(assumed, corporate).text_value",
                state="state.type_cd",
                founding_date=from_local_time("recognition_dts"),
                last_ar_date="coalesce(last_report, last_agm_date)",
                last_ledger_at=from_local_time("last_event"),
                jurisdiction=f"IF(corp_type_cd = 'XCP', jurisdiction, '{HOME_REGION}')",
            ),
        )
    )


def legacy_parties_at_event(registry: Registry) -> DataFrame:
    """Return the corporation's parties as of each filing event, grouped by name."""
    founding_dates = registry.legacy_corporations.selectExpr(
        "corp_num", "date(recognition_dts) AS founded"
    )
    parties = with_party_intervals(
        registry.legacy_records.where("kind = 'party'")
    ).join(founding_dates, "corp_num", "left")
    parties = parties.select(
        "corp_num",
        "valid_from",
        "valid_to",
        "type_cd",
        "end_event_id",
        *named(name=legacy_name_key(), appointed="coalesce(appointment_dt, founded)"),
    )
    events = get_filing_events(registry.legacy_events).select("event_id", "corp_num")
    return (
        range_join(events, parties, "corp_num", "event_id")
        .groupBy("event_id", "name", "corp_num")
        .agg(
            *named(
                roles="sort_array(collect_set(type_cd))",
                appointment_date="min(appointed)",
                ceased="bool_and(end_event_id <=> event_id)",
            )
        )
    )


def legacy_components(records: DataFrame) -> DataFrame:
    """Return a ``started`` row per office, name and share class, plus a ``ceased`` row per ended name translation."""
    is_ceased_translation = (
        "kind = 'name' AND type_cd = 'TR' AND end_event_id IS NOT NULL"
    )
    changes = extend(
        records.where("kind IN ('office', 'name', 'share_class')"),
        change=f"explode(IF({is_ceased_translation}, array('started', 'ceased'), array('started')))",
    )
    address_fields = clean_address("coalesce(delivery_addr, mailing_addr)")
    # The legacy flag indicates an unlimited number of shares, so 'N' means there is a maximum.
    share_fields = {
        "has_maximum": "shares.max_share_ind <=> 'N'",
        "max_shares": "shares.share_quantity",
        "has_par_value": "shares.par_value_ind <=> 'Y'",
    }
    return changes.select(
        "record_id",
        "change",
        "corp_num",
        *named(event_id="IF(change = 'started', start_event_id, end_event_id)"),
        "kind",
        "type_cd",
        *named(is_open="end_event_id IS NULL", name="text_value"),
        *(
            F.when(F.expr("kind = 'office'"), value).alias(name)
            for name, value in address_fields.items()
        ),
        *(
            F.expr(f"IF(kind = 'share_class', {value}, NULL) AS {name}")
            for name, value in share_fields.items()
        ),
    )


def get_report_source_events(legacy_events: DataFrame) -> DataFrame:
    """Return the IDs of the events that supply each annual report's offices and directors.

    Each is the latest change at or before the report's timestamp, falling back to the report's own event.
    """
    events = legacy_events.where(
        is_in("filing_type_cd", (*ANNUAL_REPORT_CODES, "OTADD", "OTCDR"))
    ).dropna(subset="corp_num")
    is_report = is_in("filing_type_cd", ANNUAL_REPORT_CODES)
    latest_changes = {
        name: latest(
            f"IF(filing_type_cd = '{code}' AND event_timestmp IS NOT NULL, event_id, NULL)"
        )
        for name, code in {
            "office_event_id": "OTADD",
            "director_event_id": "OTCDR",
        }.items()
    }
    reports = scan(
        events,
        ["corp_num"],
        ["event_timestmp", is_report, "event_id"],
        **latest_changes,
    ).where(is_report)
    return reports.selectExpr(
        "event_id",
        "corp_num",
        "event_timestmp",
        "year(period_end_dt) AS report_year",
        *(f"coalesce({name}, event_id) AS {name}" for name in latest_changes),
    )


def build_legacy_annual_reports(registry: Registry) -> DataFrame:
    """Return legacy annual reports with their offices and directors as of the time of filing."""
    reports = materialize(get_report_source_events(registry.legacy_events))
    records = with_record_intervals(registry.legacy_records)

    def collect_as_of(
        condition: str, value: Column, as_of_col: str, output_col: str
    ) -> DataFrame:
        intervals = records.where(condition).select(
            "corp_num", "valid_from", "valid_to", value.alias("value")
        )
        matched_records = range_join(
            reports.select("corp_num", as_of_col).distinct(),
            intervals,
            "corp_num",
            as_of_col,
        )
        return matched_records.groupBy(as_of_col).agg(
            F.sort_array(F.collect_list("value")).alias(output_col)
        )

    offices, directors = run_concurrently(
        registry.spark,
        partial(
            collect_as_of,
            "kind = 'office'",
            F.col("record_id"),
            "office_event_id",
            "offices",
        ),
        partial(
            collect_as_of,
            "kind = 'party' AND type_cd = 'DIR'",
            legacy_name_key(),
            "director_event_id",
            "directors",
        ),
    )
    latest_reports = last_row_per_group(
        reports, ["corp_num", "report_year"], ["event_timestmp", "event_id"]
    )
    return (
        reports.join(
            latest_reports.selectExpr("event_id", "true AS is_latest"),
            "event_id",
            "left",
        )
        .join(offices, "office_event_id", "left")
        .join(directors, "director_event_id", "left")
        .selectExpr(
            "event_id",
            "corp_num",
            "report_year",
            "is_latest IS NOT NULL AS is_latest",
            "office_event_id",
            "director_event_id",
            "coalesce(offices, array()) AS office_record_ids",
            "coalesce(directors, array()) AS directors",
        )
    )


def legacy_history(registry: Registry) -> DataFrame:
    """Return historical filings as numbered ledger entries.

    Cooperative filings on or after the cutover date are excluded because they are in the registry's own ledger.
    """
    events = get_filing_events(registry.legacy_events)
    historical_events = events.join(
        registry.legacy_corporations.select("corp_num", "corp_type_cd"), "corp_num"
    ).where(
        is_distinct_from("corp_type_cd", "'CP'")
        | (F.col("event_timestmp") < timestamp_ntz_literal(CUTOVER_DATE))
    )
    entries = SlicedWindow(events, ["corp_num"], ["event_timestmp", "event_id"]).scan(
        historical_events, entry_no=running_count()
    )
    return entries.select(
        "event_id",
        "corp_num",
        "entry_no",
        *named(
            filing_type=lookup(FILING_TYPES, "filing_type_cd"),
            filed_on="date(event_timestmp)",
            effective_on="date(effective_dt)",
            report_date="period_end_dt",
        ),
        "agm_date",
    )
