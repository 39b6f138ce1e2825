"""Tests for the business views, checked against hand-written expected results."""

from datetime import date

from tests.support import at, completed, filing, version

SAMPLE_ADDRESS = {
    "street": "1 Test Way",
    "city": "Testville",
    "region": "BC",
    "country": "CA",
    "postal_code": "W0W 0W0",
}


def role(
    number: int, kind: str = "director", business: int | None = 1, **overrides
) -> dict:
    return version(
        number,
        1,
        **{
            "business_id": business,
            "party_id": number,
            "role": kind,
            "last_name": "Ash",
            **overrides,
        },
    )


def test_business_standing(answer):
    businesses = [
        {"id": 1, "legal_type": "BC", "founding_date": at("2021-05-01T19:00")},
        {
            "id": 2,
            "legal_type": "CP",
            "last_ar_date": at("2021-05-01T19:01"),
            "last_ar_year": 2020,
        },
        {"id": 3, "legal_type": "CP", "founding_date": at("2019-12-31")},
        {"id": 4, "legal_type": "BEN", "founding_date": at("2020-02-29")},
        {"id": 5},
    ]
    assert answer("business_standing", businesses=businesses) == [
        (
            1,
            at("2022-05-01T19:00"),
            at("2022-07-02T19:00"),
            False,
            2022,
            date(2022, 1, 1),
            date(2022, 7, 2),
        ),
        (
            2,
            at("2022-05-01T19:01"),
            at("2022-07-02T19:01"),
            True,
            2021,
            date(2021, 1, 1),
            date(2022, 4, 30),
        ),
        (
            3,
            at("2020-12-31"),
            at("2021-03-02"),
            False,
            2020,
            date(2020, 1, 1),
            date(2021, 10, 31),
        ),
        (
            4,
            at("2021-03-01"),
            at("2021-05-02"),
            False,
            2021,
            date(2021, 3, 1),
            date(2021, 4, 30),
        ),
        (5, None, None, False, None, None, None),
    ]


def test_standing_by_month(answer):
    founding_fields = {"founding_date": at("2021-02-28")}
    actual = answer(
        "standing_by_month",
        businesses_version=[
            version(1, 1, 2, legal_type="BC", **founding_fields),
            version(1, 2, dissolution_date=at("2022-06-01"), **founding_fields),
        ],
        filings=[
            completed(1, completion_date=at("2022-03-01")),
            completed(2, completion_date=at("2022-06-30")),
        ],
    )
    assert actual == [
        (date(2022, 4, 1), "BC", 1, 0, 1),
        (date(2022, 5, 1), "BC", 1, 0, 0),
        (date(2022, 6, 1), "BC", 1, 0, 0),
        (date(2022, 7, 1), "unknown", 1, 1, 0),
    ]


def test_identifier_audit(answer):
    identifiers = [
        "BC0000001",
        "BC0000001",
        "CP0000000",
        "XCP1234567",
        "FM12",
        " FM1234567",
        "",
        None,
    ]
    actual = answer(
        "identifier_audit",
        businesses=[
            {"id": business_id, "identifier": identifier}
            for business_id, identifier in enumerate(identifiers)
        ],
        filings=[filing(1, temp_reg="T123456789"), filing(2, temp_reg="TRUST123456")],
        party_roles_version=[
            role(1, identifier="NR 1"),
            role(2, identifier="gone", end_transaction_id=2),
        ],
    )
    assert actual == [
        ("business", "", 1, False, False, False),
        ("business", " FM1234567", 1, False, False, False),
        ("business", "BC0000001", 2, True, False, False),
        ("business", "CP0000000", 1, False, False, True),
        ("business", "FM12", 1, False, False, True),
        ("business", "XCP1234567", 1, True, False, False),
        ("filing", "T123456789", 1, False, True, False),
        ("filing", "TRUST123456", 1, False, False, True),
        ("party", "NR 1", 1, True, False, False),
    ]


def test_business_addresses_use_only_highest_priority_office(answer):
    address_specs = [
        (1, "registeredOffice", "mailing"),
        (1, "registeredOffice", "mailing"),
        (1, "businessOffice", "delivery"),
        (2, "businessOffice", "delivery"),
        (2, None, "mailing"),
        (3, None, "mailing"),
        (4, "recordsOffice", "mailing"),
    ]
    addresses = [
        version(
            address_id,
            1,
            business_id=business_id,
            office_type=office_type,
            address_type=address_type,
            street=str(address_id),
        )
        for address_id, (business_id, office_type, address_type) in enumerate(
            address_specs
        )
    ]
    columns = (
        "business_id",
        "address_source",
        "mailing_street",
        "delivery_street",
        "office_types",
    )
    businesses = [{"id": business_id} for business_id in (1, 2, 3, 4)]
    assert answer(
        "business_addresses",
        *columns,
        businesses=businesses,
        addresses_version=addresses,
    ) == [
        (1, "registeredOffice", "1", None, ["businessOffice", "registeredOffice"]),
        (2, "businessOffice", None, "3", ["businessOffice"]),
        (3, "business", "5", None, []),
        (4, None, None, None, ["recordsOffice"]),
    ]


def test_party_roster(answer):
    appointment_fields = {
        "appointment_date": at("2021-12-31T23:00"),
        "delivery_address_id": 1,
    }
    roles = [
        role(1, **appointment_fields, cessation_date=at("2022-07-02T23:00")),
        role(2, "custodian", party_id=1, last_name="Elm", **appointment_fields),
        role(3),
    ]
    tables = {
        "businesses": [{"id": 1, "legal_type": "CP"}],
        "addresses_version": [version(1, 1, street="home")],
    }
    assert answer("party_roster", party_roles_version=roles, **tables) == [
        (date(2021, 12, 31), 1, 1, "ASH", ["custodian", "director"], "home", None),
        (date(2022, 7, 2), 1, 1, "ELM", ["custodian"], "home", "home"),
    ]


def test_business_profile(answer):
    elements = [
        {"label": label, "description": label[0]}
        for label in ("All examples", "Exclusion(s)")
    ]
    industry = {
        "id": 1,
        "code": "01",
        "code_level": 5,
        "edition_year": 2022,
        "edition_version": 1,
    }
    active_fields = {
        "identifier": "BC1",
        "legal_name": "A",
        "state": "ACTIVE",
        "last_coa_date": at("2022-01-01T07:00"),
    }
    actual = answer(
        "business_profile",
        businesses=[
            {
                "id": 1,
                **active_fields,
                "founding_date": at("2021-05-01T19:01"),
                "naics_code": "01",
            },
            {
                "id": 2,
                **active_fields,
                "founding_date": at("2021-05-01T19:00"),
                "naics_code": "02",
                "admin_freeze": True,
            },
        ],
        industry_codes=[{**industry, "class_title": "Joinery", "elements": elements}],
        registry_users=[{"id": 7, "username": "ash"}],
        party_roles_version=[
            role(1),
            role(2, cessation_date=at("2022-01-01")),
            role(3, "custodian"),
        ],
        filings=[
            completed(1),
            completed(2, submitter_id=7),
            filing(3, status="ERROR"),
            filing(4),
        ],
    )
    assert actual == [
        (
            1,
            "BC1",
            "A",
            True,
            2022,
            date(2021, 12, 31),
            None,
            2,
            "ash",
            "Joinery",
            ["A"],
            1,
            1,
            True,
        ),
        (
            2,
            "BC1",
            "A",
            False,
            2022,
            date(2021, 12, 31),
            None,
            None,
            None,
            None,
            [],
            0,
            0,
            False,
        ),
    ]


def test_firm_compliance(answer):
    def make_office_address(number, business, kind, **fields):
        return version(
            number,
            1,
            business_id=business,
            office_type="businessOffice",
            address_type=kind,
            **fields,
        )

    expected = {
        2: "no_office too_few_owners no_completing_party",
        3: "office_delivery_absent office_mailing_city owner_identifier owner_mailing_absent completing_name "
        + " ".join(f"completing_mailing_{field}" for field in SAMPLE_ADDRESS),
        4: "no_office too_few_owners owner_name no_completing_party",
    }
    actual = answer(
        "firm_compliance",
        businesses=[
            {"id": n, "legal_type": legal_type}
            for n, legal_type in enumerate(("BC", "SP", "SP", "SP", "GP"))
        ],
        addresses_version=[
            make_office_address(1, 1, "mailing", **SAMPLE_ADDRESS),
            make_office_address(2, 1, "delivery", **SAMPLE_ADDRESS),
            make_office_address(3, 3, "mailing", **SAMPLE_ADDRESS | {"city": ""}),
            version(4, 1),
        ],
        party_roles_version=[
            role(
                1, "proprietor", mailing_address_id=1, cessation_date=at("2022-01-01")
            ),
            role(2, "completing_party", None, filing_id=1, mailing_address_id=1),
            role(3, "proprietor", 3, party_type="organization"),
            role(
                4,
                "completing_party",
                None,
                filing_id=3,
                mailing_address_id=4,
                last_name=" ",
            ),
            role(5, "partner", 4, mailing_address_id=1, last_name=None),
        ],
        filings=[
            completed(1, 1, filing_type="conversion"),
            completed(2, 1, filing_type="registration"),
            completed(3, 3, filing_type="registration"),
        ],
    )
    assert actual == [
        (business_id, warning)
        for business_id, warnings in expected.items()
        for warning in sorted(warnings.split())
    ]


def test_monthly_registry_statistics(answer):
    director_business_ids = [1, 2, 2, 2, 3, 3, 3, 3]
    actual = answer(
        "monthly_registry_statistics",
        businesses=[
            {
                "id": 1,
                "founding_date": at("2013-07-03T06:59"),
                "dissolution_date": at("2020-01-01T07:59"),
            },
            {
                "id": 2,
                "founding_date": at("2013-07-03T07:00"),
                "dissolution_date": at("2019-06-01"),
            },
        ],
        addresses_version=[
            version(address_id, 1, region=region)
            for address_id, region in enumerate(("bC", None, "", "AB"))
        ],
        party_roles_version=[
            *(
                role(role_id, business=business_id)
                for role_id, business_id in enumerate(director_business_ids)
            ),
            role(
                10,
                delivery_address_id=0,
                mailing_address_id=1,
                cessation_date=at("2020-01-01"),
            ),
            role(
                11,
                delivery_address_id=2,
                mailing_address_id=3,
                cessation_date=at("2020-01-01"),
            ),
            role(
                12,
                delivery_address_id=3,
                mailing_address_id=3,
                cessation_date=at("2020-01-01"),
            ),
            role(13, business=3, delivery_address_id=3),
        ],
    )
    assert actual == [
        *(("board_size", label, 1) for label in ("1", "2-3", "4+")),
        ("dissolved", "2019", 2),
        ("formed", "2013", 1),
        ("outside_addresses", "all", 3),
    ]


def test_ledger_reconciliation(answer):
    stored_fields = {
        "identifier": "BC0000001",
        "legal_name": "LAST",
        "legal_type": "BEN",
    }
    filings = [
        completed(
            1, 1, {"incorporationApplication": {"nameRequest": {"legalType": "BC"}}}
        ),
        completed(
            2, 2, {"alteration": {"nameRequest": {}, "business": {"legalType": "BEN"}}}
        ),
        completed(
            3,
            2,
            {
                "dissolution": {"legalName": "FIRST"},
                "changeOfName": {"legalName": "LAST"},
            },
        ),
        completed(4, 3, filing_type="dissolved"),
        completed(5, 3, filing_type="restoration"),
        filing(6, 3, {"changeOfName": {"legalName": "NOT YET"}}),
    ]
    businesses = [
        *({"id": business_id, **stored_fields} for business_id in (1, 2, 3)),
        {"id": 4, "dissolution_date": at("2020-01-01")},
    ]
    assert answer("ledger_reconciliation", businesses=businesses, filings=filings) == [
        (1, "legal_name", "0000001 B.C. LTD.", "LAST", 1),
        (1, "legal_type", "BC", "BEN", 1),
        (2, "dissolved", "true", "false", 3),
        (4, "dissolved", "false", "true", None),
    ]


def test_business_state_backfill(answer):
    filings = [
        filing(1, 1, filing_type="voluntaryDissolution", status="DRAFT"),
        filing(2, 2, filing_type="dissolution"),
        filing(3, 3, {"dissolution": {"dissolutionType": "administrative"}}),
        filing(4, 4, {"dissolution": {"dissolutionType": "involuntary"}}),
    ]
    businesses = [
        {"id": 0},
        *({"id": n, "dissolution_date": at("2020-01-01")} for n in (1, 2, 3, 4)),
        {"id": 5, "state": ""},
    ]
    actual = answer(
        "business_state_backfill",
        "business_id",
        "new_state",
        businesses=businesses,
        filings=filings,
    )
    assert actual == list(
        enumerate(["ACTIVE", "HISTORICAL", "HISTORICAL", "HISTORICAL", None])
    )


def test_user_backfill(answer):
    users = [
        {
            "id": 1,
            "username": "a",
            "firstname": "Ann",
            "email": "a@x.test",
            "creation_date": at("2020-01-01"),
        },
        {"id": 2, "username": "a", "lastname": "Old"},
        {
            "id": 3,
            "username": "a",
            "firstname": "",
            "email": "b@x.test",
            "creation_date": at("2020-01-01"),
        },
        {"id": 4, "username": "A"},
        {"id": 5, "username": ""},
    ]
    assert answer("user_backfill", registry_users=users) == [
        (1, "a", "Ann", None, "a@x.test", False, False),
        (2, "a", None, "Old", None, False, False),
        (3, "a", "Ann", None, "a@x.test", True, True),
        (4, "A", None, None, None, False, True),
        (5, "", None, None, None, False, False),
    ]


def test_provenance_backfill(answer):
    filings = [
        filing(1, 1, {"header": {"legacyIds": [7, "8", 3, 7]}}, legacy_event_id=5),
        filing(2, filing_type="epoch"),
        filing(3),
        filing(4, source="NATIVE", legacy_event_id=5),
    ]
    assert answer(
        "provenance_backfill", filings=filings, legacy_events=[{"event_id": 5}]
    ) == [
        (1, [3, 5, 7], "LEGACY", 2),
        (2, [], "LEGACY", 0),
        (3, [], "NATIVE", 0),
    ]
