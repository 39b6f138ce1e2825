"""Tests that backfills are idempotent and make only the changes they report."""

import json

import pytest

from cartulary.functions.messages import EMAIL_QUEUE, EVENT_QUEUE
from cartulary.jobs import backfills
from tests.support import (
    to_multiset,
    completed,
    get_extract_dir,
    read_messages,
    values,
    version,
)


@pytest.mark.parametrize(
    "job, table, columns",
    [
        (backfills.backfill_tax_ids, "businesses", ["tax_id"]),
        (backfills.backfill_states, "businesses", ["state"]),
        (backfills.backfill_report_years, "filings", ["meta_data"]),
        (backfills.backfill_alteration_metadata, "filings", ["meta_data"]),
        (backfills.backfill_provenance, "filings", ["source"]),
        (
            backfills.backfill_users,
            "registry_users",
            ["firstname", "lastname", "email"],
        ),
    ],
)
def test_backfill_updates_only_target_columns_and_is_idempotent(
    store_on, job, table, columns
):
    store = store_on(get_extract_dir("sf0.01"))
    original_df = store.read(table)

    def snapshot_outputs():
        return [
            to_multiset(store.read(name))
            for name in (table, "legacy_links", EMAIL_QUEUE, EVENT_QUEUE)
            if store.has(name)
        ]

    updated_count = job(store).count()
    after_first_run = snapshot_outputs()
    assert after_first_run[0] != to_multiset(original_df)
    assert to_multiset(store.read(table).drop(*columns)) == to_multiset(
        original_df.drop(*columns)
    )
    job(store)
    assert snapshot_outputs() == after_first_run
    if job is backfills.backfill_tax_ids:
        assert (
            len(read_messages(store, EMAIL_QUEUE))
            == len(read_messages(store, EVENT_QUEUE))
            == updated_count
        )


def test_report_year_backfill_preserves_existing_metadata(store_of):
    base_metadata = {
        "annualReport": {"annualReportDate": "2019-04-01", "other": None},
        "unknown": [1.5, {"é": ""}],
    }

    def make_annual_report(filing_id, source, metadata=base_metadata):
        return completed(
            filing_id,
            1,
            {"annualReport": {}},
            source=source,
            meta_data=json.dumps(metadata),
        )

    null_year_metadata = {
        "annualReport": {
            "annualReportDate": "2019-04-01",
            "annualReportFilingYear": None,
        }
    }
    store = store_of(
        filings=[
            make_annual_report(1, "LEGACY"),
            make_annual_report(2, "NATIVE"),
            make_annual_report(3, "NATIVE"),
            make_annual_report(4, None),
            make_annual_report(5, "LEGACY", null_year_metadata),
            make_annual_report(6, "LEGACY", {"annualReport": []}),
        ],
        businesses_version=[version(1, 2, last_ar_year=2020)],
    )
    updated_rows = values(
        backfills.backfill_report_years(store), "filing_id", "report_year", "meta_data"
    )
    assert [row[:2] for row in updated_rows] == [(1, 2019), (2, 2020)]
    for _, year, metadata_json in updated_rows:
        assert json.loads(metadata_json) == {
            **base_metadata,
            "annualReport": {
                **base_metadata["annualReport"],
                "annualReportFilingYear": year,
            },
        }
    assert values(store.read("yearless_reports"), "source", "count") == [
        (None, 1),
        ("NATIVE", 1),
    ]


def test_alteration_metadata_backfill_preserves_unrelated_keys(store_of):
    sections = {
        "business": {"legalType": "BC"},
        "alteration": {"business": {"legalType": "BEN"}},
    }
    stale_metadata = json.dumps(
        {"kept": 1, "alteration": {"kept": 2, "toLegalName": "WRONG"}}
    )
    store = store_of(
        filings=[
            completed(1, 1, sections, meta_data=stale_metadata),
            completed(2, 1, sections),
        ]
    )
    backfills.backfill_alteration_metadata(store)
    legal_types = {"fromLegalType": "BC", "toLegalType": "BEN"}
    assert [
        json.loads(metadata_json)
        for _, metadata_json in values(store.read("filings"), "id", "meta_data")
    ] == [
        {"kept": 1, "alteration": {"kept": 2, **legal_types}},
        {"alteration": legal_types},
    ]
