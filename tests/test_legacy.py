"""Tests for legacy system migration, synchronisation, write-back and rollback."""

import json
from datetime import date, datetime

import pytest

from cartulary import Registry
from cartulary.jobs import legacy, replay
from cartulary.operators.legacy.documents import build_legacy_filing_documents
from cartulary.operators.legacy.records import get_filing_events
from cartulary.plans.defaults import NOW, TODAY
from cartulary.sources.store import Upsert
from tests.support import (
    at,
    to_multiset,
    completed,
    office,
    party,
    rows,
    stopped_at_commit,
    values,
    version,
)

SAMPLE_ADDRESS = {
    "addr_line_1": "1 Test Way",
    "addr_line_2": " Unit 2 ",
    "addr_line_3": "Rear",
    "country_typ_cd": "Canada",
    "address_format_type": "OR",
}


def event(event_id, filing_type_code, corp="0000001", **columns):
    return {
        "event_id": event_id,
        "corp_num": corp,
        "event_type_cd": "FILE",
        "filing_type_cd": filing_type_code,
        "event_timestmp": datetime(2020, 1, event_id),
        **columns,
    }


def make_legacy_record(
    record_id, kind, type_code, start=1, end=None, corp="0000001", **columns
):
    return {
        "record_id": record_id,
        "corp_num": corp,
        "kind": kind,
        "type_cd": type_code,
        "start_event_id": start,
        "end_event_id": end,
        **columns,
    }


@pytest.fixture
def firms(store_of):
    return store_of(
        legacy_corporations=[
            {
                "corp_num": f"FM{number}",
                "corp_type_cd": "SP",
                "bn_15": "B",
                "recognition_dts": datetime(2020, 1, 1, 23),
            }
            for number in (1, 2)
        ],
        legacy_events=[event(1, "FRREG", "FM1"), event(2, "FRREG", "FM2")],
        legacy_records=[
            make_legacy_record(1, "name", "CO", corp="FM1", text_value="ASH WORKS"),
            make_legacy_record(
                2, "office", "FO", corp="FM1", mailing_addr=SAMPLE_ADDRESS
            ),
            make_legacy_record(
                3, "party", "FIO", corp="FM1", last_name=" Ash", text_value="stray"
            ),
            make_legacy_record(
                4, "party", "FBO", corp="FM1", last_name="stray", text_value="Elm Ltd."
            ),
            make_legacy_record(5, "party", "FCP", corp="FM1", text_value="Agents"),
            make_legacy_record(6, "party", "OFF", corp="FM1", last_name="Fir"),
            make_legacy_record(7, "party", "FIO", 9, corp="FM1", last_name="Later"),
            make_legacy_record(
                8,
                "description",
                None,
                corp="FM1",
                text_value="joinery [NAICS-N/A]",
                naics_code="12",
            ),
        ],
    )


@pytest.fixture
def company():
    return {
        "businesses": [{"id": 1, "identifier": "BC0000001", "legal_type": "BEN"}],
        "legacy_corporations": [{"corp_num": "0000001", "corp_type_cd": "BC"}],
        "legacy_events": [
            event(1, "ICORU"),
            event(2, "NOCDR"),
            event(3, "NOALA"),
            event(4, "OTXYZ"),
            event(5, "ANNBC", period_end_dt=date(2020, 1, 1)),
        ],
        "legacy_records": [
            make_legacy_record(1, "name", "CO", end=3, text_value="FIRST LTD."),
            make_legacy_record(2, "name", "CO", 3, text_value="SECOND LTD."),
            make_legacy_record(3, "state", "ACT"),
            make_legacy_record(4, "office", "RG", delivery_addr=SAMPLE_ADDRESS),
            make_legacy_record(
                5, "party", "DIR", end=2, last_name="Ash", cessation_dt=date(2020, 1, 2)
            ),
            make_legacy_record(6, "party", "OFF", last_name="ASH"),
            make_legacy_record(7, "party", "DIR", 2, last_name="Elm"),
            make_legacy_record(
                8,
                "share_class",
                None,
                text_value="A",
                shares={"max_share_ind": "N", "share_quantity": 5},
            ),
        ],
        "legacy_details": [
            make_legacy_record(
                None,
                "share_series",
                None,
                detail_id=1,
                class_record_id=8,
                text_value="A1",
            )
        ],
    }


def test_migration_documents_are_normalised_and_match_their_columns(firms):
    populated_firm, empty_firm = rows(
        legacy.write_migration_documents(firms).orderBy("corp_num")
    )
    assert [tuple(entry.values()) for entry in populated_firm["parties"]] == [
        ("Proprietor", "person", "ASH"),
        ("Proprietor", "organization", "ELM LTD."),
        ("Completing Party", "organization", "AGENTS"),
        (None, "person", "FIR"),
    ]
    assert (
        populated_firm["start_date"],
        populated_firm["street_additional"],
        populated_firm["address_format"],
    ) == (
        date(2020, 1, 1),
        "Unit 2 Rear",
        "FOR",
    )
    assert (
        empty_firm["parties"],
        empty_firm["street"],
        empty_firm["street_additional"],
    ) == ([], None, None)
    body = json.loads(populated_firm["document"])["filing"]["registration"]
    assert body["startDate"] == "2020-01-01"
    assert (
        body["offices"]["businessOffice"]["mailingAddress"]["streetAddressAdditional"]
        == "Unit 2 Rear"
    )
    assert body["parties"][0]["officer"] == {"partyType": "person", "lastName": "Ash"}
    assert values(firms.read("migration_documents"), "value") == sorted(
        [populated_firm["document"], empty_firm["document"]]
    )


def test_migration_loads_valid_firms_once_and_retries_failures(firms):
    with stopped_at_commit():
        legacy.migrate_firms(firms, NOW)
    assert values(legacy.migrate_firms(firms, NOW), "corp_num", "reason") == [
        ("FM1", None),
        ("FM2", "no_office"),
    ]
    assert values(legacy.migrate_firms(firms, NOW), "corp_num") == ["FM2"]
    assert values(
        firms.read("businesses"),
        "identifier",
        "legal_name",
        "tax_id",
        "naics_description",
    ) == [("FM1", "ASH WORKS", "B", "joinery (NAICS - 12)")]
    assert values(
        firms.read("filings"), "business_id", "status", "legacy_event_id"
    ) == [(1, "COMPLETED", 1)]
    assert values(firms.read("party_roles_version"), "role") == [
        "completing_party",
        "proprietor",
        "proprietor",
    ]
    assert values(firms.read("addresses_version"), "office_type", "country") == [
        ("businessOffice", "CA")
    ]
    assert values(firms.read("legacy_corporations"), "processed_status") == [
        "COMPLETED",
        "FAILED",
    ]
    assert values(firms.read("migration_quarantine"), "corp_num", "reason") == [
        ("FM2", "no_office")
    ]


def test_audit_assigns_status_to_every_firm(firms):
    legacy.audit_firms(firms, date(2020, 1, 1), TODAY)
    assert values(firms.read("audit_status"), "corp_num", "status") == [
        ("FM1", "FAILED"),
        ("FM2", "COMPLETED"),
    ]


def test_documents_reflect_corporation_state_as_of_each_event(registry_of, company):
    registry = registry_of(**company)
    documents_df = build_legacy_filing_documents(registry.legacy_events, registry)
    incorporation, director_change, alteration, unknown_filing, annual_report = (
        json.loads(document)["filing"]
        for _, document in values(documents_df, "event_id", "document")
    )
    assert incorporation["business"] == {
        "identifier": "BC0000001",
        "legalType": "ULC",
        "legalName": "FIRST LTD.",
    }
    assert incorporation["header"]["effectiveDate"] == "2020-01-01T08:00:00+00:00"
    body = incorporation["incorporationApplication"]
    assert [
        [role["roleType"] for role in entry["roles"]] for entry in body["parties"]
    ] == [["Director", "Officer"]]
    assert body["offices"] == {
        "registeredOffice": {
            "deliveryAddress": {
                "streetAddress": "1 Test Way",
                "streetAddressAdditional": "Unit 2",
                "addressCountry": "CA",
            }
        }
    }
    assert body["shareStructure"]["shareClasses"][0]["hasMaximumShares"] is True
    assert [
        series["name"] for series in body["shareStructure"]["shareClasses"][0]["series"]
    ] == ["A1"]
    assert [
        (entry["officer"]["lastName"], entry["actions"])
        for entry in director_change["changeOfDirectors"]["directors"]
    ] == [
        ("Ash", ["ceased"]),
        ("Elm", ["appointed"]),
    ]
    assert alteration["alteration"]["nameRequest"] == {
        "legalName": "SECOND LTD.",
        "legalType": "ULC",
    }
    assert unknown_filing["legacyFiling"] == {"legacyCode": "OTXYZ"}
    assert [
        entry["officer"]["lastName"]
        for entry in annual_report["annualReport"]["directors"]
    ] == ["Elm"]


def test_builds_document_for_every_filing_event_in_corrupted_extract(
    spark, damaged_folder
):
    registry = Registry.open(spark, damaged_folder)
    documents = values(
        build_legacy_filing_documents(
            get_filing_events(registry.legacy_events), registry
        ),
        "event_id",
        "document",
    )
    assert [event_id for event_id, _ in documents] == values(
        get_filing_events(registry.legacy_events), "event_id"
    )
    for event_id, document in documents:
        parsed = json.loads(document)["filing"]
        assert (
            parsed["header"]["legacyIds"] == [event_id]
            and parsed[parsed["header"]["name"]]
        )


def test_pull_resumes_from_watermark_after_failed_event_is_fixed(store_of, company):
    store = store_of(**company)
    assert values(legacy.pull_legacy_filings(store), "event_id", "outcome")[2:] == [
        (3, "loaded"),
        (4, "failed"),
        (5, "skipped"),
    ]
    assert store.mark(legacy.INBOUND_WATERMARK) == 3
    assert values(store.read("inbound_rejects"), "event_id") == [4, 5]

    store.commit(
        {
            "legacy_events": Upsert(
                store.read("legacy_events")
                .where("event_id = 4")
                .replace("OTXYZ", "NOCAD"),
                ["event_id"],
            )
        }
    )
    assert values(legacy.pull_legacy_filings(store), "event_id") == [4, 5]
    assert legacy.pull_legacy_filings(store).isEmpty()
    assert store.mark(legacy.INBOUND_WATERMARK) == 5
    assert values(store.read("filings"), "id", "legacy_event_id", "source") == [
        (event_id, event_id, "LEGACY") for event_id in range(1, 6)
    ]


def test_push_does_not_send_duplicates(sample_store):
    initial_event_count = sample_store.read("legacy_events").count()
    sent_keys = [
        key
        for _ in range(2)
        for key in values(
            legacy.push_filings(sample_store).where("outcome = 'sent'"),
            "filing_id",
            "legal_filing",
        )
    ]
    event_ids = values(sample_store.read("legacy_events"), "event_id")
    assert (
        0
        < len(sent_keys)
        == len(set(sent_keys))
        == len(set(event_ids)) - initial_event_count
    )


def test_write_back_versions_records_and_rollback_restores_them(store_of, company):
    renamed_director = {**party("Oak", prevLastName="elm"), "actions": ["nameChanged"]}
    ceased_director = {
        **party("Oak"),
        "actions": ["ceased"],
        "cessationDate": "2022-05-05",
    }
    filings = [
        completed(
            1,
            1,
            {
                "changeOfDirectors": {
                    "directors": [
                        renamed_director,
                        {**party("Yew"), "actions": ["appointed"]},
                    ]
                }
            },
        ),
        completed(
            2, 1, {"changeOfDirectors": {"directors": [ceased_director, party("Yew")]}}
        ),
        completed(
            3,
            1,
            {
                "alteration": {
                    "nameRequest": {},
                    "business": {"legalType": "BEN"},
                    "nameTranslations": [{"name": "un"}],
                }
            },
        ),
        completed(4, 1, {"alteration": {"nameTranslations": []}}),
        completed(5, 1, {"dissolution": {"dissolutionType": "voluntary"}}),
        completed(
            6,
            1,
            {
                "annualReport": {
                    "annualReportDate": "2021-01-01",
                    "offices": {"registeredOffice": office()},
                }
            },
        ),
    ]
    store = store_of(**company, filings=filings)
    snapshot = {
        table: to_multiset(store.read(table))
        for table in ("legacy_events", "legacy_records")
    }
    legacy.push_filings_with_records(store, TODAY)
    changed_df = store.read("legacy_records").where(
        "start_event_id > 5 OR end_event_id > 5"
    )
    actual = values(
        changed_df,
        "start_event_id",
        "coalesce(text_value, last_name, type_cd)",
        "end_event_id",
        "cessation_dt",
    )
    assert actual == [
        (1, "ACT", 10, None),
        (2, "Elm", 6, None),
        (3, "SECOND LTD.", 8, None),
        (6, "OAK", 7, date(2022, 5, 5)),
        (6, "YEW", None, None),
        (8, "0000001 B.C. LTD.", None, None),
        (8, "UN", 9, None),
        (10, "HDV", 11, None),
        (11, "ACT", None, None),
    ]
    assert values(
        store.read("legacy_corporations"), "corp_type_cd", "corp_frozen_type_cd"
    ) == [("BEN", "C")]

    assert legacy.roll_back_events(
        store, date(2022, 1, 1), TODAY, ["another"]
    ).isEmpty()
    assert values(
        legacy.roll_back_events(store, date(2022, 1, 1), TODAY),
        "events_deleted",
        "records_reopened",
    ) == [(6, 3)]
    assert {table: to_multiset(store.read(table)) for table in snapshot} == snapshot


def test_correction_is_written_per_item_unless_any_item_has_ended(store_of, company):
    original = {
        "nameRequest": {"legalName": "FIRST LTD."},
        "offices": {"registeredOffice": office()},
        "parties": [{**party("Ash", "Director"), "id": "1"}],
        "shareStructure": {
            "shareClasses": [{"name": "A", "parValue": 1, "currency": ""}]
        },
    }
    changes = [
        {
            "nameRequest": {"legalName": "FIXED LTD."},
            "offices": {"registeredOffice": office("2 Test Way")},
        },
        {
            "offices": {"registeredOffice": office("3 Test Way")},
            "nameTranslations": [{"name": "un"}],
        },
        {"offices": {"registeredOffice": office("4 Test Way")}},
        {
            "shareStructure": {"shareClasses": [{"name": "A", "parValue": 1.0}]},
            "parties": [party("Ash", "Director")],
        },
        {
            "shareStructure": {
                "shareClasses": [{"name": "B", "series": [{"name": "B1"}]}]
            }
        },
        {"parties": [*original["parties"], party("Oak", "Director")]},
        {"offices": {**original["offices"], "recordsOffice": {}}},
    ]
    filings = [
        completed(1, 1, {"incorporationApplication": original}, legacy_event_id=1)
    ] + [
        completed(
            filing_id,
            1,
            {
                "correction": {"correctedFilingId": 1},
                "incorporationApplication": original | change,
            },
        )
        for filing_id, change in enumerate(changes, 2)
    ]
    store = store_of(**company, filings=filings)
    for _ in range(2):
        legacy.push_filings_with_records(store, TODAY)
    assert values(
        store.read("correction_review"), "filing_id", "part", "item", "ended", "outcome"
    ) == [
        (2, "name", "all", True, "manual"),
        (2, "office", "registeredOffice", False, "manual"),
        (3, "office", "registeredOffice", False, "written"),
        (3, "translation", "un", False, "written"),
        (4, "office", "registeredOffice", True, "manual"),
        (6, "shares", "all", False, "written"),
        (7, "party", "OAK", False, "written"),
    ]
    assert values(store.read("manual_corrections"), "filing_id", "part") == [
        (2, "name"),
        (4, "office"),
    ]
    changed_df = store.read("legacy_records").where(
        "start_event_id > 5 OR end_event_id > 5"
    )
    label_expr = "coalesce(text_value, last_name, delivery_addr.addr_line_1)"
    assert values(changed_df, "start_event_id", label_expr, "end_event_id") == [
        (1, "1 Test Way", 9),
        (1, "A", 15),
        (9, "3 Test Way", None),
        (9, "UN", None),
        (15, "B", None),
        (17, "OAK", None),
    ]
    [new_class_id] = values(changed_df.where("text_value = 'B'"), "record_id")
    assert values(
        store.read("legacy_details"), "text_value", "class_record_id", "end_event_id"
    ) == [
        ("A1", 8, 15),
        ("B1", new_class_id, None),
    ]


def test_pushed_events_have_ledger_text_and_are_not_pulled_back(store_of):
    offices = {"offices": {"registeredOffice": office(), "recordsOffice": office()}}
    documents = [
        {
            "annualReport": {"annualReportDate": "2021-12-31"},
            "changeOfAddress": offices,
        },
        {
            "annualReport": {"annualGeneralMeetingDate": "2021-03-01"},
            "changeOfDirectors": {"directors": [{}]},
        },
        {"annualReport": {}, "changeOfDirectors": {"directors": []}},
        {
            "dissolution": {"dissolutionType": "voluntary"},
            "specialResolution": {"resolution": " So be it. "},
        },
    ]
    store = store_of(
        businesses=[{"id": 1, "identifier": "CP1", "legal_type": "CP"}],
        legacy_corporations=[{"corp_num": "CP1", "corp_type_cd": "CP"}],
        filings=[
            completed(filing_id, 1, parts)
            for filing_id, parts in enumerate(documents, 1)
        ],
    )
    legacy.push_filings(store)
    assert values(legacy.get_legacy_ledger_texts(store), "filing_id", "notation") == [
        (1, "ANNUAL REPORT - NO AGM HELD IN 2021"),
        (1, "Change to the Records Office. Change to the Registered Office."),
        (2, "ANNUAL REPORT - 2021-03-01"),
        (2, "Director change."),
        (4, " So be it. "),
        (4, "Change to the Custodial Office."),
    ]
    assert legacy.pull_legacy_filings(store).isEmpty()


def test_pulled_correction_is_linked_to_original_filing_and_applied(store_of, company):
    store = store_of(
        **{**company, "legacy_events": [event(1, "BEINC"), event(3, "CRBIN")]}
    )
    legacy.pull_legacy_filings(store)
    assert values(replay.replay_ledger(store, NOW), "outcome") == [
        "COMPLETED",
        "COMPLETED",
    ]
    assert values(store.read("filings"), "id", "parent_filing_id") == [
        (1, 2),
        (2, None),
    ]
    assert values(store.read("businesses"), "legal_name") == ["SECOND LTD."]


def test_legacy_businesses_returns_current_records(answer, company):
    foreign_corp = {
        "corp_num": "X",
        "corp_type_cd": "XCP",
        "jurisdiction": "AB",
        "last_agm_date": date(2001, 1, 1),
    }
    company["legacy_corporations"] += [
        {**foreign_corp, "recognition_dts": datetime(2021, 11, 7, 1, 30)},
        {"corp_num": "Y"},
    ]
    company["legacy_records"] += [
        make_legacy_record(9, "state", "HDV", corp="X"),
        make_legacy_record(10, "name", "AS", corp="X", text_value="ASSUMED"),
        make_legacy_record(11, "name", "CO", corp="X", text_value="CORPORATE"),
        make_legacy_record(12, "state", "ACT", end=2, corp="Y"),
    ]
    assert answer("legacy_businesses", **company) == [
        (
            "0000001",
            "BC",
            "SECOND LTD.",
            "ACT",
            None,
            date(2020, 1, 1),
            at("2020-01-05T08:00"),
            "BC",
        ),
        (
            "X",
            "XCP",
            "ASSUMED",
            "HDV",
            at("2021-11-07T09:30"),
            date(2001, 1, 1),
            None,
            "AB",
        ),
    ]


def test_legacy_parties_as_of_each_event(answer, company):
    company["legacy_events"] = company["legacy_events"][:3]
    company["legacy_records"] += [
        make_legacy_record(
            9, "party", "DIR", end=2, last_name="Fir", cessation_dt=date(2020, 1, 2)
        ),
        make_legacy_record(10, "party", "DIR", end=2, last_name="Oak"),
    ]
    assert answer(
        "legacy_parties_at_event", "event_id", "name", "roles", "ceased", **company
    ) == [
        (1, "ASH", ["DIR", "OFF"], False),
        (1, "FIR", ["DIR"], False),
        (1, "OAK", ["DIR"], False),
        (2, "ASH", ["DIR", "OFF"], False),
        (2, "ELM", ["DIR"], False),
        (2, "FIR", ["DIR"], True),
        (3, "ASH", ["OFF"], False),
        (3, "ELM", ["DIR"], False),
    ]


def test_legacy_components_lists_started_and_ceased_records(answer):
    records = [
        make_legacy_record(
            1, "office", "RG", mailing_addr={**SAMPLE_ADDRESS, "addr_line_1": ""}
        ),
        make_legacy_record(2, "name", "TR", end=4, text_value="NOM"),
        make_legacy_record(3, "name", "CO", end=4),
        make_legacy_record(
            4,
            "share_class",
            None,
            shares={"max_share_ind": "N", "share_quantity": 5, "par_value_ind": "N"},
        ),
        make_legacy_record(5, "party", "DIR"),
    ]
    summary_expr = "concat_ws('|', name, street, street_additional, city, country, has_maximum, max_shares, has_par_value)"
    assert answer(
        "legacy_components",
        "record_id",
        "change",
        "event_id",
        "is_open",
        summary_expr,
        legacy_records=records,
    ) == [
        (1, "started", 1, True, "Unit 2|Rear||CA"),
        (2, "ceased", 4, False, "NOM"),
        (2, "started", 1, False, "NOM"),
        (3, "started", 1, False, ""),
        (4, "started", 1, True, "true|5|false"),
    ]


def test_legacy_history_of_cooperative_ends_at_cutover(answer):
    events = [
        event(1, "OTANN", "CP1", event_timestmp=datetime(2019, 3, 8)),
        event(2, "OTVDS", "CP1", event_timestmp=datetime(2019, 3, 7, 23)),
        event(3, "OTXYZ"),
        event(4, "NOALA", event_timestmp=None),
        event(5, None),
        event(6, "ANNBC", "unknown"),
    ]
    corporations = [
        {"corp_num": "CP1", "corp_type_cd": "CP"},
        {"corp_num": "0000001", "corp_type_cd": "BC"},
    ]
    columns = "event_id", "entry_no", "filing_type", "filed_on"
    assert answer(
        "legacy_history",
        *columns,
        legacy_events=events,
        legacy_corporations=corporations,
    ) == [
        (2, 1, "voluntaryDissolution", date(2019, 3, 7)),
        (3, 2, None, date(2020, 1, 3)),
        (4, 1, "alteration", None),
    ]


def test_reconciliation_reports_mismatches_and_missing_records(answer, company):
    company["businesses"] = [
        {
            "id": 1,
            "identifier": "BC0000001",
            "legal_type": "BC",
            "legal_name": " second ltd.",
        },
        {
            "id": 2,
            "identifier": "0000001",
            "legal_type": "BEN",
            "dissolution_date": at("2020-01-01"),
        },
        {"id": 3, "identifier": "CP1", "legal_type": "CP"},
        {"id": 4, "identifier": "FM1", "legal_type": "SP"},
    ]
    company["legacy_corporations"] += [
        {"corp_num": "2", "corp_type_cd": "ULC"},
        {"corp_num": "FM2", "corp_type_cd": "SP"},
    ]
    directors = [version(1, 1, business_id=1, role="director", last_name="elm")]
    assert answer(
        "legacy_reconciliation", party_roles_version=directors, **company
    ) == [
        (None, "2", "missing_in_registry", None, None),
        (2, "0000001", "directors", "", "ELM"),
        (2, "0000001", "dissolved", "true", "false"),
        (2, "0000001", "name", None, "SECOND LTD."),
        (2, "0000001", "type", "BEN", "BC"),
        (3, None, "missing_in_legacy", None, None),
    ]
