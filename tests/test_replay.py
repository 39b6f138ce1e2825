"""Tests for replaying pending filings: table output, idempotency, and incremental vs. single-batch equivalence."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartulary import Store
from cartulary.functions.names import role_name_key
from cartulary.jobs import replay
from cartulary.operators import history
from cartulary.operators.parties import get_current_role_holders
from cartulary.operators.primitives.versions import get_current_versions
from cartulary.plans.defaults import NOW
from tests.support import (
    at,
    to_multiset,
    completed,
    get_extract_dir,
    filing,
    office,
    party,
    rows,
    stopped_at_commit,
    values,
    version,
)

COMPANY = {
    "id": 1,
    "identifier": "BC0000001",
    "legal_name": "OLD LTD.",
    "legal_type": "BC",
    "state": "ACTIVE",
    "founding_date": at("2019-05-01"),
}
SHARE_STRUCTURE = {
    "shareClasses": [{"name": "Class A", "series": [{"name": "Series 1"}]}]
}


def make_incorporation(legal_type: str, **overrides) -> dict:
    parties = [party("Ash", "Director", "Completing Party"), party("Elm", "Director")]
    return {
        "incorporationApplication": {
            "nameRequest": {"legalType": legal_type},
            "offices": {"registeredOffice": office()},
            "parties": parties,
            **overrides,
        }
    }


def test_apply_filings_writes_versions_statuses_and_metadata(store_of):
    store = store_of(
        businesses=[COMPANY],
        businesses_version=[version(1, 5, legal_name="OLD LTD.")],
        filings=[
            filing(
                3,
                1,
                {"changeOfName": {"legalName": "NEW LTD."}},
                effective_date=at("2022-01-01"),
            ),
            filing(
                2,
                1,
                {"alteration": {"nameRequest": {}, "business": {"legalType": "BEN"}}},
            ),
            filing(4, 1, {"restoration": {}}),
            filing(5, 1, {"dissolution": {}}, effective_date=at("2023-01-01")),
        ],
    )
    with stopped_at_commit():
        replay.apply_filings(store, NOW)
    assert values(store.read("filings"), "status") == ["PAID"] * 4

    assert values(
        replay.apply_filings(store, NOW), "legal_name", "legal_type", "applied"
    ) == [("0000001 B.C. LTD.", "BEN", 2)]
    assert values(
        store.read("businesses_version"),
        "transaction_id",
        "end_transaction_id",
        "legal_name",
    ) == [
        (5, 6, "OLD LTD."),
        (6, 7, "NEW LTD."),
        (7, None, "0000001 B.C. LTD."),
    ]
    assert values(
        store.read("filings"), "id", "status", "transaction_id", "completion_date"
    ) == [
        (2, "COMPLETED", 7, NOW),
        (3, "COMPLETED", 6, NOW),
        (4, "PAID", None, None),
        (5, "PAID", None, None),
    ]
    [metadata_json] = values(store.read("filings").where("id = 2"), "meta_data")
    assert json.loads(metadata_json)["alteration"] == {
        "fromLegalName": "NEW LTD.",
        "toLegalName": "0000001 B.C. LTD.",
        "fromLegalType": "BC",
        "toLegalType": "BEN",
    }
    assert values(store.read("set_aside_filings"), "filing_id", "reason") == [
        (4, "no_legal_filing")
    ]


def test_incremental_batches_match_single_batch_and_are_idempotent(store_on):
    batch_store, incremental_store = (
        store_on(get_extract_dir("sf0.001")) for _ in range(2)
    )
    replay.apply_filings(batch_store, NOW)
    applied = [
        sum(values(replay.apply_filings(incremental_store, now), "applied"))
        for now in (at("2022-06-25"), NOW, NOW)
    ]
    assert applied[0] > 0 and applied[1] > 0 and applied[2] == 0
    for table in ("businesses", "businesses_version", "filings"):
        assert to_multiset(
            incremental_store.read(table).drop("completion_date")
        ) == to_multiset(batch_store.read(table).drop("completion_date"))


def test_create_businesses_writes_related_records_with_unique_ids(store_of):
    files = {"rulesFileKey": "key", "rulesFileName": "rules.pdf"}
    store = store_of(
        businesses=[COMPANY],
        filings=[
            filing(1, None, make_incorporation("BEN", shareStructure=SHARE_STRUCTURE)),
            filing(2, None, make_incorporation("CP", cooperative=files)),
            filing(3, None, make_incorporation("BC"), effective_date=at("2022-08-01")),
        ],
    )
    assert values(replay.create_businesses(store, NOW), "identifier") == [
        "BC0000002",
        "CP1002395",
    ]
    assert values(store.read("filings"), "id", "business_id") == [
        (1, 2),
        (2, 3),
        (3, None),
    ]
    roles_df = store.read("party_roles_version").where("transaction_id = 1")
    assert values(roles_df, "last_name", "role", "business_id", "filing_id") == [
        ("ASH", "completing_party", None, 1),
        ("ASH", "director", 2, None),
        ("ELM", "director", 2, None),
    ]
    assert len(set(values(roles_df, "party_id"))) == 2
    assert values(
        store.read("addresses_version").where("business_id = 2"),
        "office_type",
        "address_type",
    ) == [
        ("registeredOffice", "delivery"),
        ("registeredOffice", "mailing"),
    ]
    assert values(store.read("share_series_version"), "business_id", "name") == [
        (2, "Series 1")
    ]
    assert values(
        store.read("filing_documents"), "business_id", "type", "content_type"
    ) == [(3, "coop_rules", "pdf")]

    assert values(
        replay.create_businesses(store, at("2022-09-01")), "filing_id", "identifier"
    ) == [(3, "BC0000003")]
    for table in ("businesses", "party_roles_version", "addresses_version"):
        ids = values(store.read(table), "id")
        assert len(ids) == len(set(ids))


@pytest.mark.parametrize(
    "job, table",
    [
        (replay.extend_business_history, "businesses_version"),
        (replay.apply_office_changes, "addresses_version"),
        (replay.apply_director_changes, "party_roles_version"),
        (replay.apply_firm_party_changes, "party_roles_version"),
        (replay.apply_corrections, "filings"),
        (replay.apply_court_orders, "filings"),
    ],
)
def test_job_is_idempotent(sample_store, job, table):
    assert not job(sample_store, NOW).isEmpty()
    first_run_rows = to_multiset(sample_store.read(table))
    job(sample_store, NOW)
    assert to_multiset(sample_store.read(table)) == first_run_rows


def test_corrections_link_and_comment_on_both_filings(store_of):
    corrections = [
        filing(
            filing_id,
            1,
            {"correction": {"correctedFilingId": target_id, "comment": "typo"}},
        )
        for filing_id, target_id in ((2, 1), (3, 1), (4, 99))
    ]
    store = store_of(
        filings=[completed(1, comments=[{"comment": "earlier"}]), *corrections]
    )
    replay.apply_corrections(store, NOW)
    assert values(
        store.read("filings"), "id", "status", "parent_filing_id", "comments.comment"
    ) == [
        (
            1,
            "COMPLETED",
            3,
            [
                "earlier",
                "Corrected by filing 2 on 2022-06-01",
                "Corrected by filing 3 on 2022-06-01",
            ],
        ),
        (2, "PENDING_CORRECTION", None, ["typo"]),
        (3, "PENDING_CORRECTION", None, ["typo"]),
        (4, "ERROR", None, []),
    ]


def test_full_replay_records_version_history_for_each_filing(store_of):
    renamed_director = {**party("Oak", prevLastName="Ash"), "actions": ["nameChanged"]}
    conversion = {
        "business": {"identifier": "BC0000777"},
        "conversion": {
            "nameRequest": {"legalType": "BEN"},
            "parties": [party("Yew", "Director")],
        },
    }
    store = store_of(
        businesses=[COMPANY],
        businesses_version=[version(1, 1, legal_name="OLD LTD.")],
        party_roles_version=[
            version(1, 1, business_id=1, party_id=1, role="director", last_name="ASH")
        ],
        addresses_version=[
            version(
                address_id,
                1,
                business_id=1,
                office_type="recordsOffice",
                address_type="mailing",
                street="old",
            )
            for address_id in (1, 2)
        ],
        filings=[
            filing(
                1,
                1,
                {
                    "changeOfDirectors": {"directors": [renamed_director]},
                    "changeOfAddress": {"offices": {"recordsOffice": office("moved")}},
                },
            ),
            filing(
                2,
                1,
                {
                    "transition": {
                        "offices": {"registeredOffice": office("new")},
                        "parties": [party("Elm", "Director")],
                        "shareStructure": SHARE_STRUCTURE,
                        "nameTranslations": [{"name": "vieux"}],
                    }
                },
            ),
            filing(
                3,
                1,
                {
                    "dissolution": {
                        "parties": [party("Fir", "Custodian")],
                        "courtOrder": {"fileNumber": "12345"},
                    },
                    "specialResolution": {},
                },
            ),
            filing(4, 1, {"correction": {"correctedFilingId": 1}}),
            filing(5, 1, {"correction": {"correctedFilingId": 99}}),
            filing(6, 99, {"annualReport": {}}),
            filing(7, None, conversion),
            filing(8, None, conversion),
        ],
    )
    outcomes = dict(values(replay.replay_ledger(store, NOW), "filing_id", "outcome"))
    assert outcomes == {
        **dict.fromkeys((1, 2, 3, 7), "COMPLETED"),
        4: "PENDING_CORRECTION",
        5: "ERROR",
        **dict.fromkeys((6, 8), "nothing_to_apply_to"),
    }
    snapshots_df = history.company_snapshot(store.registry()).where(
        "filing_id NOT IN (4, 5)"
    )
    actual = values(
        snapshots_df,
        "filing_id",
        "state",
        "sort_array(offices.street)",
        "parties.name",
        "share_classes",
        "translations",
    )
    assert actual == [
        (1, "ACTIVE", ["moved", "moved", "old"], ["OAK"], [], []),
        (2, "ACTIVE", ["new", "new"], ["ELM"], ["Class A"], ["VIEUX"]),
        (3, "HISTORICAL", ["new", "new"], ["ELM", "FIR"], ["Class A"], ["VIEUX"]),
        (7, "ACTIVE", [], ["YEW"], [], []),
    ]
    assert values(store.read("businesses"), "identifier") == ["BC0000001", "BC0000777"]
    assert values(
        store.read("filings").where("id IN (1, 3, 5)"),
        "id",
        "status",
        "parent_filing_id",
        "file_number",
    ) == [
        (1, "COMPLETED", 4, None),
        (3, "COMPLETED", None, "12345"),
        (5, "ERROR", None, None),
    ]
    assert history.audit_version_integrity(store.registry()).isEmpty()


def get_normalized_state(store: Store) -> dict:
    """Return comparable table contents, with transaction IDs mapped to filing IDs and surrogate keys dropped."""
    filing_id_by_txn = dict(
        values(
            store.read("filings").dropna(subset="transaction_id"),
            "transaction_id",
            "id",
        )
    )
    surrogate_keys = {
        "party_roles_version": [
            "id",
            "party_id",
            "delivery_address_id",
            "mailing_address_id",
        ]
    }
    surrogate_keys["addresses_version"] = ["id"]

    def normalize_row(row: dict) -> dict:
        mapped_ids = {
            name: filing_id_by_txn.get(value, value)
            for name, value in row.items()
            if name.endswith("transaction_id")
        }
        return dict(sorted((row | mapped_ids).items()))

    return {
        table: to_multiset(
            [
                normalize_row(row)
                for row in rows(store.read(table).drop(*surrogate_keys.get(table, [])))
            ]
        )
        for table in ("businesses", "filings", *replay.TRANSACTION_TABLES)
    }


def test_individual_jobs_match_full_replay_in_any_order(store_of):
    corrected_application = make_incorporation(
        "BC", nameRequest={"legalName": "FIXED LTD."}, shareStructure=SHARE_STRUCTURE
    )
    appointment = {"directors": [{**party("Oak"), "actions": ["appointed"]}]}
    tables = {
        "businesses": [
            COMPANY,
            {**COMPANY, "id": 2, "identifier": "FM0000001", "legal_type": "GP"},
        ],
        "businesses_version": [
            version(business_id, 1, legal_name="OLD LTD.") for business_id in (1, 2)
        ],
        "party_roles_version": [
            version(1, 1, business_id=1, party_id=1, role="director", last_name="ASH"),
            version(2, 1, business_id=2, party_id=2, role="partner", last_name="YEW"),
        ],
        "filings": [
            completed(1, 1, make_incorporation("BC")),
            filing(2, None, make_incorporation("BEN")),
            filing(
                3, 1, {"correction": {"correctedFilingId": 1}, **corrected_application}
            ),
            filing(
                4,
                1,
                {
                    "changeOfDirectors": appointment,
                    "changeOfAddress": {"offices": {"recordsOffice": office()}},
                },
            ),
            filing(
                5,
                2,
                {
                    "changeOfRegistration": {
                        "parties": [party("Fir", "Partner")],
                        "courtOrder": {},
                    }
                },
            ),
        ],
    }
    child_table_jobs = [
        replay.apply_director_changes,
        replay.apply_office_changes,
        replay.apply_firm_party_changes,
    ]
    job_sequences = [
        [replay.replay_ledger],
        [
            replay.apply_filings,
            *child_table_jobs,
            replay.apply_corrections,
            replay.create_businesses,
        ],
        [
            replay.apply_corrections,
            replay.create_businesses,
            replay.apply_firm_party_changes,
            replay.apply_filings,
        ],
        [
            replay.extend_business_history,
            *child_table_jobs,
            replay.create_businesses,
            replay.apply_corrections,
        ],
    ]

    def run_jobs(store: Store, jobs: list) -> dict:
        for job in jobs:
            job(store, NOW)
        return get_normalized_state(store)

    stores = [store_of(**tables) for _ in job_sequences]
    with ThreadPoolExecutor(len(job_sequences)) as pool:
        expected, *actual_states = pool.map(run_jobs, stores, job_sequences)
    assert values(
        get_current_role_holders(stores[0].registry(), "director").where(
            "business_id = 1"
        ),
        "last_name",
    ) == ["ASH", "ELM", "OAK"]
    assert values(stores[0].read("businesses"), "legal_name") == [
        "0000002 B.C. LTD.",
        "FIXED LTD.",
        "OLD LTD.",
    ]
    for state in actual_states:
        for table in expected:
            assert state[table] == expected[table], table


def test_record_effects_captures_changes_per_filing(store_of):
    def make_naics_change(code: str) -> dict:
        return {
            "changeOfRegistration": {
                "business": {
                    "naics": {"naicsCode": code, "naicsDescription": f"Trade {code}"}
                }
            }
        }

    name_request = {"legalType": "BEN", "nrNumber": "NR 1", "legalName": "CHOSEN LTD."}
    store = store_of(
        businesses=[{**COMPANY, "naics_code": "1"}],
        filings=[
            filing(
                1,
                None,
                {
                    "business": {"identifier": "T1", "kept": 1},
                    **make_incorporation("BEN", nameRequest=name_request),
                },
            ),
            filing(
                2,
                None,
                {"business": {"identifier": "BC0777777"}, **make_incorporation("BC")},
                source="LEGACY",
            ),
            filing(
                3,
                1,
                {
                    "changeOfName": {"legalName": "NEW"},
                    "annualReport": {"annualReportDate": "2020-06-01"},
                },
            ),
            filing(4, 1, {"alteration": {}, "annualReport": {}}),
            *(
                filing(filing_id, 1, make_naics_change(code))
                for filing_id, code in ((5, "2"), (6, "2"))
            ),
            filing(7, 1, {"dissolution": {"dissolutionType": "voluntary"}}),
        ],
    )
    effects = rows(
        replay.record_effects(store, NOW)
        .orderBy("filing_id")
        .drop("filing_id", "legal_filings")
    )
    assert [
        {name: value for name, value in row.items() if value} for row in effects
    ] == [
        {
            "identifier": "BC0777778",
            "nr_number": "NR 1",
            "requested_name": "CHOSEN LTD.",
        },
        {"identifier": "BC0777777"},
        {"from_name": "OLD LTD.", "to_name": "NEW", "report_year": 2020},
        {"from_type": "BC", "to_type": "BC"},
        {"from_naics_code": "1", "to_naics_code": "2"},
        {},
        {"dissolution_type": "voluntary"},
    ]
    assert values(store.read("businesses"), "identifier", "naics_description") == [
        ("BC0000001", "Trade 2"),
        ("BC0777777", None),
        ("BC0777778", None),
    ]
    [filing_json] = values(store.read("filings").where("id = 1"), "filing_json")
    assigned_fields = {
        "identifier": "BC0777778",
        "legalType": "BEN",
        "foundingDate": "2022-06-01T12:00:00+00:00",
    }
    assert json.loads(filing_json)["filing"]["business"] == {
        "kept": 1,
        **assigned_fields,
    }


@pytest.fixture(scope="module")
def stores(splitting_spark, tmp_path_factory):
    """Return a fully replayed store and an unmodified baseline store built from the same extract."""
    replayed, baseline = (
        Store(
            splitting_spark,
            str(tmp_path_factory.mktemp("store")),
            get_extract_dir("sf0.01"),
        )
        for _ in range(2)
    )
    replay.replay_ledger(replayed, NOW)
    return replayed, baseline


def test_full_replay_adds_no_version_integrity_violations(stores):
    after, before = (
        to_multiset(
            history.audit_version_integrity(store.registry()).select(
                "table_name", "id", "transaction_id"
            )
        )
        for store in stores
    )
    assert after <= before


def test_full_replay_keeps_keys_unique_and_links_roles_to_addresses(stores):
    replayed, baseline = stores
    for table in history.VERSION_TABLES:
        assert (
            replayed.read(table)
            .groupBy("id", "transaction_id")
            .count()
            .where("count > 1")
            .isEmpty()
        )
    assert values(replayed.read("filings"), "id") == values(
        baseline.read("filings"), "id"
    )
    after, before = (
        set(values(store.read("party_roles_version"), "mailing_address_id"))
        for store in stores
    )
    assert (
        set()
        < after - before
        <= set(values(get_current_versions(replayed.read("addresses_version")), "id"))
    )


def test_full_replay_matches_single_table_jobs(stores, store_on):
    replayed = stores[0]
    baseline = store_on(get_extract_dir("sf0.01"))
    restatements_df = baseline.read("filings").where(
        "status = 'PAID' AND filing_type IN ('transition', 'correction')"
    )
    comparable_ids_df = (
        baseline.read("businesses")
        .selectExpr("id AS business_id")
        .join(restatements_df, "business_id", "left_anti")
    )

    def collect_comparable(df, *columns):
        return to_multiset(
            df.join(comparable_ids_df, "business_id").select("business_id", *columns)
        )

    def collect_role_holders(*roles):
        return collect_comparable(
            get_current_role_holders(replayed.registry(), *roles).withColumn(
                "name", role_name_key()
            ),
            "name",
        )

    assert collect_role_holders("director") == collect_comparable(
        replay.apply_director_changes(baseline, NOW).where("cessation_date IS NULL"),
        "name",
    )
    assert collect_role_holders("proprietor", "partner") == collect_comparable(
        replay.apply_firm_party_changes(baseline, NOW).where("ceased_by IS NULL"),
        "name",
    )
    address_columns = ("office_type", "address_type", "street", "country")
    assert collect_comparable(
        replay.apply_office_changes(baseline, NOW), *address_columns
    ) <= collect_comparable(
        get_current_versions(replayed.read("addresses_version")), *address_columns
    )


def test_full_replay_is_idempotent(stores):
    replayed, _ = stores
    tables = ("businesses", "filings", "share_classes_version", *history.VERSION_TABLES)
    before = {table: to_multiset(replayed.read(table)) for table in tables}
    assert (
        replay.replay_ledger(replayed, NOW)
        .where("transaction_id IS NOT NULL")
        .isEmpty()
    )
    assert {table: to_multiset(replayed.read(table)) for table in tables} == before
