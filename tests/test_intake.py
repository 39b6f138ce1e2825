"""Tests for filing intake, validation, permission checks and release."""

from cartulary import Registry
from cartulary.functions.messages import FILER_QUEUE
from cartulary.jobs import intake, replay
from cartulary.operators.ledger import get_unapplied_filings
from cartulary.operators.submissions import find_forbidden_submissions
from cartulary.operators.validation.verdicts import validate_filings
from cartulary.plans import sql
from cartulary.plans.defaults import NOW
from tests.support import (
    at,
    completed,
    filing,
    read_messages,
    office,
    party,
    rows,
    query_extract,
    stopped_at_commit,
    values,
    write_extract,
)

BUSINESSES = [
    {"id": 1, "legal_type": "CP", "state": "ACTIVE"},
    {"id": 2, "legal_type": "BEN", "state": "HISTORICAL"},
]
FOREIGN_OFFICES = {"offices": {"registeredOffice": office(addressCountry="FR")}}


def test_intake_routes_every_submission_and_is_idempotent(store_of):
    store = store_of(
        businesses=BUSINESSES,
        filings=[
            filing(1, 1, {"annualReport": {}}),
            filing(2, 2, {"annualReport": {}}),
            filing(3, filing_json="{"),
            completed(4),
        ],
    )
    for _ in range(2):
        intake.take_in_filings(store)
        assert values(store.read("intake_ledger"), "id", "outcome") == [
            (1, "to_validate")
        ]
        assert values(
            store.read("intake_quarantine"), "id", "outcome", "left(filing_json, 2)"
        ) == [
            (2, "inactive", '{"'),
            (3, "unreadable", "{"),
        ]


def test_filing_is_released_once_when_effective(store_of):
    store = store_of(
        filings=[
            filing(1),
            filing(2, effective_date=at("2022-07-02T19:00:01")),
            filing(3, effective_date=None),
            filing(4, status="DRAFT"),
        ]
    )
    for now, expected_ids in ((NOW, [1]), (NOW, [1]), (at("2022-07-02T20:00"), [1, 2])):
        intake.release_due_filings(store, now)
        assert [
            message["filing"]["id"] for message in read_messages(store, FILER_QUEUE)
        ] == expected_ids


def test_validation_reports_first_failing_part(store_of):
    cooperative = {"business": {"legalType": "CP"}}
    dissolution = {
        "dissolutionType": "voluntary",
        "dissolutionStatementType": "197NoAssetsNoLiabilities",
        "affidavitFileKey": "key",
        "affidavitFileName": "affidavit.pdf",
        "parties": [party("Ash", "Custodian")],
    }
    cases = [
        (
            filing(
                1, 1, {"changeOfAddress": {"offices": {"registeredOffice": office()}}}
            ),
            None,
            [],
        ),
        (
            filing(2, 1, {"changeOfAddress": FOREIGN_OFFICES, "annualReport": {}}),
            "changeOfAddress",
            ["country"],
        ),
        (
            filing(3, 1, {"annualReport": {}, "changeOfAddress": FOREIGN_OFFICES}),
            "annualReport",
            ["date_missing"],
        ),
        (
            filing(4, 1, {"correction": {"correctedFilingId": 99}, "annualReport": {}}),
            None,
            [],
        ),
        (
            filing(
                5,
                1,
                {
                    "correction": {"correctedFilingId": 99},
                    "changeOfAddress": FOREIGN_OFFICES,
                },
            ),
            "changeOfAddress",
            ["country"],
        ),
        (
            filing(
                6,
                1,
                {
                    "correction": {"correctedFilingId": 98},
                    "changeOfAddress": FOREIGN_OFFICES,
                },
            ),
            "correction",
            ["target_invalid"],
        ),
        (
            filing(7, 1, {**cooperative, "dissolution": dissolution}),
            "dissolution",
            ["resolution"],
        ),
        (filing(8, 1, {"dissolution": dissolution, "specialResolution": {}}), None, []),
        (filing(9, 1, {"changeOfName": {}}), "changeOfName", ["name_missing"]),
        (filing(10, 1, filing_json="[]"), "document", ["unreadable"]),
        (filing(11, 1), "document", ["type_missing"]),
        (
            filing(12, 1, {"header": {"name": "annualReport"}}),
            "document",
            ["body_missing"],
        ),
        (
            filing(13, 7, {"changeOfName": {"legalName": "A"}}),
            "document",
            ["business_unknown"],
        ),
        (
            filing(14, 1, {"incorporationApplication": {}}, filing_type=None),
            "document",
            ["type_mismatch"],
        ),
    ]
    store = store_of(
        businesses=BUSINESSES, filings=[completed(99), *(row for row, _, _ in cases)]
    )
    assert values(
        intake.validate_submissions(store, NOW), "filing_id", "failed_part", "rules"
    ) == [(row["id"], failed_part, rules) for row, failed_part, rules in cases]
    assert values(store.read("accepted_filings"), "filing_id") == [1, 4, 8]
    assert store.read("invalid_filings").count() == len(cases) - 3


def test_validation_results_match_individual_and_custom_checks(spark, damaged_folder):
    violations = {
        (row["filing_id"], row["rule"])
        for name in sql.names()
        if name.startswith("check_")
        for row in query_extract(damaged_folder, sql.load_query_sql(name)).to_pylist()
    }
    registry = Registry.open(spark, damaged_folder)

    def reject_transitions(submissions_df):
        return submissions_df.selectExpr(
            "id AS filing_id", "'transition' AS legal_filing", "'closed' AS rule"
        )

    results = rows(
        validate_filings(
            get_unapplied_filings(registry.filings), registry, NOW, [reject_transitions]
        )
    )
    assert sorted(result["filing_id"] for result in results) == values(
        get_unapplied_filings(registry.filings), "id"
    )
    assert any(result["rules"] == ["closed"] for result in results)
    for result in results:
        assert (result["outcome"] == "accepted") == (not result["rules"])
        if result["failed_part"] not in ("document", "changeOfName", "transition"):
            assert {
                (result["filing_id"], rule) for rule in result["rules"]
            } <= violations


def test_permissions_depend_on_submitter_role_business_state_and_type(registry_of):
    restoration = {"restoration": {"type": "fullRestoration"}}
    registry = registry_of(
        businesses=[
            *BUSINESSES,
            {"id": 3, "legal_type": "CP", "state": "ACTIVE", "admin_freeze": True},
        ],
        filings=[
            filing(1, 1, {"annualReport": {}}),
            filing(2, 1, {"alteration": {}}),
            filing(3, 1, {"courtOrder": {}}),
            filing(4, 1, {"courtOrder": {}}, submitter_roles="edit,staff"),
            filing(5, 2, restoration, submitter_roles="staff"),
            filing(6, 2, restoration),
            filing(7, 3, {"annualReport": {}}),
            filing(8, 1),
        ],
    )
    forbidden_df = find_forbidden_submissions(registry.filings, registry.businesses)
    assert dict(values(forbidden_df, "filing_id", "reason")) == {
        **dict.fromkeys((2, 3, 6, 8), "not_allowed"),
        7: "frozen",
    }


def make_name_change_filing(
    filing_id, business_id=1, name="NEW", source=None, **columns
):
    header = {
        "name": "changeOfName",
        "date": "2019-01-01" if source else "2022-06-01",
        "source": source,
    }
    return filing(
        filing_id,
        business_id,
        {"header": header, "changeOfName": {"legalName": name}},
        **columns
    )


EPOCH_FILING = completed(50, status="EPOCH", filing_date=at("2019-04-01"))


def test_rejected_and_pre_epoch_filings_are_never_applied(store_of, new_folder):
    store = store_of(
        businesses=BUSINESSES,
        filings=[
            EPOCH_FILING,
            make_name_change_filing(1),
            make_name_change_filing(2, 2),
        ],
    )
    incoming_filings = [
        make_name_change_filing(3, name="EARLY", source="LEGACY", legacy_event_id=1),
        make_name_change_filing(4, name=""),
        make_name_change_filing(1),
    ]
    intake.take_in_filings(store, write_extract(new_folder(), filings=incoming_filings))
    intake.validate_submissions(store, NOW)
    intake.release_due_filings(store, NOW)
    assert read_messages(store, FILER_QUEUE) == [{"filing": {"id": 1}}]
    assert values(replay.replay_ledger(store, NOW), "filing_id") == [1]
    assert values(
        store.read("filings").where("id < 50"), "id", "status", "transaction_id"
    ) == [
        (1, "COMPLETED", 51),
        (2, "PAID", None),
        (3, "COMPLETED", 50),
        (4, "PAID", None),
    ]
    assert values(store.read("businesses_version"), "legal_name") == ["NEW"]


def test_settlement_assigns_one_outcome_per_submission_and_is_idempotent(store_of):
    unnamed_incorporation = {
        "incorporationApplication": {
            "parties": [party("Ash", "Completing Party", "Incorporator", "Director")]
        }
    }
    cases = [
        (make_name_change_filing(1), ("applied", None, None, True, "NEW")),
        (make_name_change_filing(2, 2), ("rejected", "inactive", None, False, None)),
        (
            make_name_change_filing(3, name="", status="DRAFT"),
            ("draft", None, None, False, "NEW"),
        ),
        (
            make_name_change_filing(4, name=""),
            ("invalid", "changeOfName", None, False, "NEW"),
        ),
        (
            make_name_change_filing(5, name="LOST", source="LEGACY"),
            ("unlinked", None, None, False, "NEW"),
        ),
        (
            make_name_change_filing(
                6, name="EARLY", source="LEGACY", legacy_event_id=1
            ),
            ("pre_epoch", None, 50, True, "NEW"),
        ),
        (
            make_name_change_filing(7, name="LATER", effective_date=at("2023-01-01")),
            ("waiting", None, None, False, "NEW"),
        ),
        (
            filing(8, None, unnamed_incorporation),
            ("set_aside", None, None, False, None),
        ),
    ]
    store = store_of(
        businesses=BUSINESSES, filings=[EPOCH_FILING, *(row for row, _ in cases)]
    )
    with stopped_at_commit():
        intake.settle_submissions(store, NOW)
    settled_df = intake.settle_submissions(store, NOW)
    assert values(settled_df, *settled_df.columns[:6]) == [
        (row["id"], *expected) for row, expected in cases
    ]
    assert (
        values(
            intake.settle_submissions(store, NOW).where("has_transaction"), "filing_id"
        )
        == []
    )
    assert values(store.read("settlement_quarantine"), "filing_id") == [2, 4, 5]
    assert values(replay.replay_ledger(store, NOW), "filing_id", "outcome") == [
        (8, "nothing_to_apply_to")
    ]


def test_share_rules_apply_only_to_benefit_company_incorporations(registry_of):
    body = {
        "parties": [party("Ash", "Completing Party", "Incorporator", "Director")],
        "shareStructure": {"shareClasses": [{"name": "A", "hasMaximumShares": True}]},
    }
    documents = [
        {"business": {"legalType": legal_type}, "incorporationApplication": body}
        for legal_type in ("BC", "BEN")
    ]
    registry = registry_of(
        filings=[
            filing(filing_id, None, parts) for filing_id, parts in enumerate(documents)
        ]
    )
    results_df = validate_filings(registry.filings, registry, NOW)
    assert values(results_df, "filing_id", "rules") == [
        (0, []),
        (1, ["maximum_missing"]),
    ]
