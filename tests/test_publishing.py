"""Tests for the files and messages written by the publishing jobs."""

import csv
from datetime import date

from cartulary.functions.messages import EMAIL_QUEUE
from cartulary.jobs import publishing
from cartulary.plans.defaults import TODAY
from tests.support import (
    at,
    completed,
    get_extract_dir,
    filing,
    read_lines,
    read_messages,
    stopped_at_commit,
    values,
)

FEED_WIDTHS = {
    "CHANGEOFNAME": 140,
    "DISSOLUTION": 199,
    "INCORPORATION": 233,
    "RESTORATION": 132,
}


def test_gazette_recovers_from_interruption_and_publishes_each_notice_once(store_on):
    store = store_on(get_extract_dir("sf0.01"))
    previously_sent_ids = set(
        values(store.read("filings").dropna(subset="sent_to_gazette_date"), "id")
    )
    with stopped_at_commit(2):
        publishing.publish_gazette(store, TODAY)
    published_df = publishing.publish_gazette(store, TODAY)
    assert publishing.publish_gazette(store, TODAY).isEmpty()

    for kind, width in FEED_WIDTHS.items():
        feed_lines = read_lines(store, publishing.format_feed_name(kind, TODAY))
        assert feed_lines == [
            line
            for _, line in values(
                published_df.where(f"kind = '{kind}'"), "line_no", "line"
            )
        ]
        assert {len(line) for line in feed_lines} <= {width}
    newly_sent_ids = (
        set(values(store.read("filings").dropna(subset="sent_to_gazette_date"), "id"))
        - previously_sent_ids
    )
    assert newly_sent_ids and sorted(newly_sent_ids) == values(
        published_df, "filing_id"
    )
    assert values(
        store.read("gazette_outbox").dropna(subset="sent_to_gazette_date"), "filing_id"
    ) == sorted(newly_sent_ids)


def test_incomplete_notice_stays_queued_and_empty_feeds_are_written(store_of):
    store = store_of(
        businesses=[{"id": 1, "legal_type": "CP", "identifier": "CP0000001"}],
        filings=[filing(1, 1, {"dissolution": {}}, source="NATIVE")],
    )
    assert publishing.publish_gazette(store, TODAY).isEmpty()
    assert values(
        store.read("gazette_outbox"), "filing_id", "sent_to_gazette_date"
    ) == [(1, None)]
    assert all(
        store.read(publishing.format_feed_name(kind, TODAY)).inputFiles()
        for kind in FEED_WIDTHS
    )


def test_daily_report_has_ordered_sections_and_is_overwritten_on_rerun(store_of):
    timestamps = [
        "2022-07-02T06:59",
        "2022-07-01T07:00",
        "2022-07-01T06:59",
        "2022-07-02T07:00",
    ]
    store = store_of(
        businesses=[
            {
                "id": 1,
                "legal_type": "BEN",
                "identifier": "BC0000001",
                "legal_name": 'A, "B"',
            }
        ],
        registry_users=[{"id": 1, "username": "clerk"}],
        filings=[
            filing(
                filing_id,
                1,
                {"alteration": {}},
                submitter_id=1,
                filing_date=at(timestamp),
                effective_date=None,
            )
            for filing_id, timestamp in enumerate(timestamps)
        ],
    )
    for _ in range(2):
        publishing.write_daily_report(store, TODAY)
    assert read_lines(store, "daily_filings_2022-07-01") == [
        "Incorporation applications filed on 2022-07-01",
        "No data",
        "",
        "Alterations of benefit companies filed on 2022-07-01",
        "filing_id,identifier,legal_name,username,status,filed_local,effective_local",
        '1,BC0000001,"A, ""B""",clerk,PAID,2022-07-01 00:00:00,',
        '0,BC0000001,"A, ""B""",clerk,PAID,2022-07-01 23:59:00,',
        "",
        "Alterations of limited companies filed on 2022-07-01",
        "No data",
        "",
        "Benefit companies on the register",
        "total",
        "1",
        "",
    ]


def test_cooperative_report_ends_with_total_row(store_of):
    store = store_of(
        businesses=[
            {"id": 1, "legal_type": "CP", "identifier": "ZZ1", "legal_name": "A"}
        ],
        filings=[
            completed(
                filing_id,
                1,
                {filing_type: {}},
                completion_date=at(f"2022-06-{20 - filing_id}"),
            )
            for filing_id, filing_type in enumerate(["annualReport", "changeOfName"])
        ],
    )
    publishing.write_cooperative_report(store, TODAY)
    assert list(csv.reader(read_lines(store, "cooperative_filings_2022-06"))) == [
        ["identifier", "legal_name", "filings", "filing_types"],
        ["ZZ1", "A", "2", "changeOfName, annualReport"],
        ["SUM", "", "2", ""],
    ]
    assert values(
        publishing.write_cooperative_report(store, date(2021, 1, 1)),
        "identifier",
        "filings",
    ) == [("SUM", None)]


def test_statistics_report_sorts_years_descending(store_of):
    types_and_founding_dates = [
        ("CP", "2020-06-01"),
        ("CP", "2022-01-01T07:59"),
        ("BEN", "2019-06-01"),
    ]
    store = store_of(
        businesses=[
            {
                "id": business_id,
                "legal_type": legal_type,
                "founding_date": at(founding_date),
            }
            for business_id, (legal_type, founding_date) in enumerate(
                types_and_founding_dates
            )
        ]
    )
    publishing.write_statistics_report(store, TODAY, ["CP"])
    assert "|".join(read_lines(store, "registry_statistics_2022-06")) == (
        "Businesses formed|year,total|2021,1|2020,1||Businesses dissolved|No data||"
        "Businesses by board size|directors,total|1,0|2-3,0|4+,0||Director addresses outside the province|total|0|"
    )


def test_reminder_is_queued_once_per_day(store_of):
    store = store_of(
        businesses=[{"id": 1, "legal_type": "BEN", "founding_date": at("2021-07-02")}]
    )
    for run_date, reminder_type, expected_count in (
        (TODAY, "due", 1),
        (TODAY, "due", 1),
        (TODAY, "overdue", 2),
        (date(2022, 7, 3), "overdue", 3),
    ):
        publishing.queue_reminders(store, run_date, "10.00", [reminder_type])
        assert len(read_messages(store, EMAIL_QUEUE)) == expected_count
    assert read_messages(store, EMAIL_QUEUE)[0]["email"] == {
        "businessId": 1,
        "type": "annualReport",
        "option": "reminder",
        "arFee": "10.00",
        "arYear": 2022,
    }
