"""Test the filing views against hand-written expected results."""

from datetime import datetime

from tests.support import (
    at,
    completed,
    filing,
    make_filing_metadata,
    office,
    party,
    version,
)


def test_filing_headers(answer):
    comments = [
        {"comment": text, "created_at": at(f"2020-01-0{day}")}
        for text, day in (("b", 2), ("a", 1), (None, 3))
    ]
    filings = [
        completed(1, parent_filing_id=3, comments=comments),
        completed(2, parent_filing_id=4, deletion_locked=True),
        completed(3, filing_type="correction", legacy_event_id=1),
        completed(4, filing_type="correction", status="PENDING_CORRECTION"),
        completed(5, filing_type="epoch", parent_filing_id=3),
        filing(6, payment_completion_date=at("2022-01-01")),
        filing(7, source="LEGACY"),
        filing(8, payment_id="7", parent_filing_id=1),
        filing(9, payment_id=""),
    ]
    assert answer("filing_headers", filings=filings) == [
        (1, "CORRECTED", False, True, False, [8], ["a", "b"]),
        (2, "COMPLETED", True, False, True, [], []),
        (3, "COMPLETED", True, False, False, [1, 5], []),
        (4, "PENDING_CORRECTION", False, False, False, [2], []),
        (5, "EPOCH", False, True, False, [], []),
        (6, "PAID", False, False, False, [], []),
        (7, "PAID", False, False, False, [], []),
        (8, "PENDING", True, False, False, [], []),
        (9, "DRAFT", False, False, False, [], []),
    ]


def test_legal_filings_are_ordered_by_key_length_then_alphabetically(answer):
    sections = {
        "changeOfAddress": {},
        "changeOfName": {},
        "annualReport": {},
        "restoration": {},
        "alteration": "text",
    }
    assert answer(
        "legal_filing_index",
        "position",
        "legal_filing",
        "is_main",
        filings=[filing(1, 1, sections)],
    ) == [
        (0, "annualReport", False),
        (1, "changeOfName", False),
        (2, "changeOfAddress", True),
    ]


def test_effective_dates(answer):
    header = {
        "effectiveDate": "2022-06-02T00:00:00Z",
        "futureEffectiveDate": "2022-06-09T00:00:00Z",
    }
    paid_at = at("2022-06-03")
    filings = [
        filing(
            1,
            None,
            {"header": header, "registration": {}},
            payment_completion_date=paid_at,
        ),
        filing(
            2,
            1,
            {"header": header, "changeOfAddress": {}},
            payment_completion_date=paid_at,
        ),
        filing(
            3,
            2,
            {"header": header, "changeOfAddress": {}},
            filing_date=at("2022-03-13T08:00"),
        ),
        filing(4, 2, {"annualReport": {}}, effective_date=None),
    ]
    businesses = [{"id": 1, "legal_type": "CP"}, {"id": 2, "legal_type": "BEN"}]
    assert answer("effective_dates", filings=filings, businesses=businesses) == [
        (1, at("2022-06-09"), at("2022-06-09"), True),
        (2, at("2022-06-02"), paid_at, False),
        (3, at("2022-03-14T07:00"), at("2022-03-14T07:00"), False),
        (4, at("2022-06-01T12:00"), at("2022-06-01T12:00"), False),
    ]


def test_fee_lines(answer):
    def make_director_change(action):
        return {"changeOfDirectors": {"directors": [{"actions": [action]}]}}

    flags = {"header": {"priority": True, "waiveFees": True}}
    cases = [
        (
            "CP",
            {
                **flags,
                "annualReport": {},
                "changeOfAddress": {},
                **make_director_change("ceased"),
            },
            "OTANN!- OTADD- OTCDR-",
        ),
        (
            "BEN",
            {
                "annualReport": {},
                "changeOfAddress": {},
                **make_director_change("appointed"),
            },
            "BCANN BCADD BCCDR",
        ),
        ("CP", {**flags, **make_director_change("nameChanged")}, "OTFDR!-"),
        ("BEN", make_director_change("addressChanged"), "BCFDR"),
        (
            "CP",
            {
                "dissolution": {},
                "specialResolution": {},
                "affidavit": {},
                "alteration": {},
            },
            "DIS_VOL SPRLN AFDVT",
        ),
        (
            "BEN",
            {"alteration": {}, "transition": {}, "specialResolution": {}},
            "ALTER TRANS",
        ),
        ("BEN", {"changeOfAddress": {}, "correction": {}}, "CRCTN"),
        (
            "SP",
            {"conversion": {}, "changeOfRegistration": {}, "annualReport": {}},
            "FMCONV FMCHANGE",
        ),
        ("SP", {**flags, "courtOrder": {}, "dissolution": {}}, "NOFEE"),
        (
            "SP",
            {
                **flags,
                "incorporationApplication": {"nameRequest": {"legalType": "ULC"}},
            },
            "BCINC",
        ),
        (
            "SP",
            {"incorporationApplication": {"nameRequest": {"legalType": "CP"}}},
            "OTINC",
        ),
        (
            "CP",
            {**flags, "registration": {"nameRequest": {"legalType": "GP"}}},
            "FRREG!-",
        ),
    ]
    actual = answer(
        "fee_lines",
        "filing_id",
        "fee_code || IF(priority, '!', '') || IF(waive_fees, '-', '')",
        businesses=[
            {"id": case_id, "legal_type": case[0]} for case_id, case in enumerate(cases)
        ],
        filings=[
            filing(case_id, case_id, case[1]) for case_id, case in enumerate(cases)
        ],
    )
    assert actual == [
        (case_id, code)
        for case_id, case in enumerate(cases)
        for code in sorted(case[2].split())
    ]


def test_filing_outputs(answer):
    def make_filing_fields(*filing_types, **metadata):
        return {
            "filing_type": filing_types[0],
            "meta_data": make_filing_metadata(legalFilings=filing_types, **metadata),
        }

    incorporation = "incorporationApplication"
    name_change = {"toLegalName": "NEW"}
    cases = [
        (
            "CP",
            make_filing_fields(incorporation),
            f"{incorporation} certificate certifiedRules certifiedMemorandum",
        ),
        (
            "BC",
            make_filing_fields(incorporation),
            f"{incorporation} certificate noticeOfArticles",
        ),
        ("BC", make_filing_fields("changeOfAddress"), "changeOfAddress"),
        (
            "BEN",
            make_filing_fields("changeOfDirectors"),
            "changeOfDirectors noticeOfArticles",
        ),
        (
            "BEN",
            make_filing_fields("alteration", alteration=name_change),
            "alteration noticeOfArticles certificateOfNameChange",
        ),
        (
            "CP",
            make_filing_fields("specialResolution", "changeOfName"),
            "specialResolution certificateOfNameChange",
        ),
        (
            "CP",
            make_filing_fields("dissolution"),
            "dissolution certificateOfDissolution affidavit",
        ),
        (
            "GP",
            make_filing_fields("changeOfRegistration"),
            "changeOfRegistration amendedRegistrationStatement",
        ),
        (
            "BEN",
            make_filing_fields("correction", incorporation),
            f"correction {incorporation} noticeOfArticles",
        ),
        (
            "BEN",
            make_filing_fields("correction", incorporation, correction=name_change),
            f"correction {incorporation} noticeOfArticles certificate",
        ),
        (
            "BC",
            {
                **make_filing_fields("alteration"),
                "status": "PAID",
                "payment_completion_date": at("2022-01-01"),
            },
            "alteration receipt",
        ),
        ("SP", {**make_filing_fields("registration"), "status": "PAID"}, ""),
        (
            "BC",
            {
                **make_filing_fields("alteration"),
                "status": "PENDING",
                "payment_completion_date": at("2022-01-01"),
            },
            "",
        ),
        ("BC", {**make_filing_fields("alteration"), "paper_only": True}, ""),
        ("SP", make_filing_fields("conversion"), ""),
    ]
    actual = answer(
        "filing_outputs",
        businesses=[
            {"id": case_id, "legal_type": case[0] if case_id else "XCP"}
            for case_id, case in enumerate(cases)
        ],
        businesses_version=[version(0, 0, legal_type="CP")],
        filings=[
            completed(case_id, case_id, **case[1]) for case_id, case in enumerate(cases)
        ],
    )
    assert actual == [
        (case_id, name)
        for case_id, case in enumerate(cases)
        for name in sorted(case[2].split())
    ]


def test_filing_display_names(answer):
    report_metadata = make_filing_metadata(
        annualReport={"annualReportFilingYear": 2021}
    )
    cases = [
        (
            completed(1, filing_type="incorporationApplication"),
            "BC Benefit Company Incorporation Application",
        ),
        (
            completed(2, filing_type="incorporationApplication"),
            "Incorporation Application",
        ),
        (
            completed(
                3,
                filing_type="annualReport",
                meta_data=report_metadata,
                parent_filing_id=4,
            ),
            "Annual Report (2021) - Corrected",
        ),
        (
            completed(
                4,
                filing_type="correction",
                meta_data=make_filing_metadata(legalFilings=[]),
            ),
            "Correction - Annual Report (2021)",
        ),
        (
            filing(5, filing_type="changeOfName", parent_filing_id=4),
            "Legal Name Change",
        ),
        (
            filing(6, 2, filing_type="registration"),
            "BC General Partnership Registration",
        ),
        (
            filing(7, 2, filing_type="changeOfRegistration"),
            "Change of Partnership Registration",
        ),
        (filing(8, 2, filing_type="conversion"), "Record Conversion"),
        (filing(9, 2, filing_type="registrarsOrder"), "Registrar's Order"),
    ]
    actual = answer(
        "filing_display_names",
        "filing_id",
        "display_name",
        businesses=[{"id": 1, "legal_type": "BC"}, {"id": 2, "legal_type": "GP"}],
        businesses_version=[version(1, 1, 2, legal_type="BEN")],
        filings=[
            *(row for row, _ in cases),
            filing(10, None, filing_type="registration"),
            filing(11),
        ],
    )
    assert actual == [(row["id"], name) for row, name in cases]


def test_registrar_at_filing(answer):
    effective_dates = [
        "1969-12-31",
        "2012-05-31T23:59",
        "2012-06-01",
        "2012-07-13",
        "2022-06-01",
    ]
    filings = [
        completed(filing_id, effective_date=at(day))
        for filing_id, day in enumerate(effective_dates)
    ]
    filings += [
        completed(
            10 + corrected_id, 1, {"correction": {"correctedFilingId": corrected_id}}
        )
        for corrected_id in (2, 4, 9)
    ]
    assert answer("registrar_at_filing", filings=[*filings, filing(5)]) == [
        (0, None, None),
        *((term, term, None) for term in (1, 2, 3, 4)),
        (12, 2, 4),
        (14, 4, None),
        (19, 4, None),
    ]


def test_stuck_filings(answer):
    filings = [
        filing(
            1,
            payment_completion_date=at("2022-07-02T17:59:59.5"),
            filing_type="alteration",
        ),
        filing(2, payment_completion_date=at("2022-07-02T18:00")),
        filing(
            3,
            None,
            temp_reg="T1",
            payment_completion_date=at("2022-07-02T17:00"),
            effective_date=at("2022-08-01"),
        ),
        filing(4),
        completed(5, payment_completion_date=at("2022-01-01")),
    ]
    assert answer(
        "stuck_filings", filings=filings, businesses=[{"id": 1, "identifier": "BC1"}]
    ) == [
        (1, "BC1", "alteration", 3600, False),
        (3, "T1", None, 7200, True),
    ]


def test_latest_filings(answer):
    filings = [
        completed(1, 1, {"alteration": {}}, filing_date=at("2021-12-31")),
        filing(2, 1, {"alteration": {}}, status="DRAFT"),
        completed(
            3,
            1,
            {"annualReport": {}, "changeOfAddress": {}},
            filing_date=at("2022-01-01"),
        ),
        completed(4, 1, {"annualReport": {}}, filing_date=at("2022-01-01")),
        completed(5, 1, {"dissolution": {}}, filing_date=None),
        completed(6, 0, filing_json='{"filing": {"\\u0061lteration": {}}}'),
    ]
    assert answer("latest_filings", filings=filings) == [
        (0, "alteration", None, 6, 0, 0),
        (1, "alteration", None, 1, 1, 0),
        (1, "annualReport", 4, 4, 0, 2),
        (1, "changeOfAddress", None, 4, 0, 0),
    ]


def test_comment_feed(answer):
    users = [
        {"firstname": " Ann", "lastname": "Ash "},
        *({"username": name} for name in ("idir/bo", "cy@idir", "bcsc/d")),
    ]
    comments = [
        {
            "staff_id": n,
            "comment": " " * n,
            "created_at": at(f"202{n}-01-01") if n else None,
        }
        for n in range(4)
    ]
    actual = answer(
        "comment_feed",
        "entry_no",
        "target",
        "position",
        "author",
        "is_empty",
        registry_users=[{"id": user_id, **user} for user_id, user in enumerate(users)],
        businesses=[{"id": 1, "comments": comments[:3]}],
        filings=[filing(1, comments=comments[2:])],
    )
    assert actual == [
        (1, "filing", 1, None, False),
        (2, "business", 2, "cy", False),
        (3, "filing", 0, "cy", False),
        (4, "business", 1, "bo", False),
        (5, "business", 0, "Ann Ash", True),
    ]


def make_name_request_section(nr_number: str, filing_type: str = "alteration") -> dict:
    return {filing_type: {"nameRequest": {"nrNumber": nr_number}}}


def test_name_request_status(answer):
    def make_name_request(nr_number, state, request_type, consent_flag=None):
        names = [
            {"name": name, "state": name}
            for name in ("REJECTED", "CONDITION", "APPROVED")
        ]
        fields = {
            "nr_number": nr_number,
            "state": state,
            "request_type_cd": request_type,
            "consent_flag": consent_flag,
        }
        return {**fields, "names": names, "expiration_date": at("2022-05-01")}

    requests = [
        make_name_request("1", "APPROVED", "UL"),
        make_name_request("2", "CONDITIONAL", "FR", "R"),
        make_name_request("3", "CONDITIONAL", "BECV", "Y"),
        make_name_request("4", "EXPIRED", "?"),
    ]
    filings = [
        filing(1, 1, make_name_request_section("1")),
        filing(
            2,
            1,
            make_name_request_section("2"),
            status="DRAFT",
            effective_date=at("2022-05-01"),
        ),
    ]
    assert answer("name_request_status", name_requests=requests, filings=filings) == [
        ("1", True, "APPROVED", ["ULC:AML", "ULC:NEW"], at("2022-06-02T12:00"), False),
        ("2", True, "CONDITION", ["GP:NEW", "SP:NEW"], at("2022-05-01"), True),
        ("3", False, "CONDITION", ["BEN:CNV"], at("2022-05-01"), False),
        ("4", False, None, [], at("2022-05-01"), False),
    ]


def test_consumed_name_requests(answer):
    filings = [
        completed(1, 1, make_name_request_section("A")),
        completed(
            2,
            1,
            {"correction": {"correctedFilingId": 1}, **make_name_request_section("A")},
        ),
        completed(
            3,
            1,
            {"correction": {"correctedFilingId": 1}, **make_name_request_section("B")},
        ),
        completed(4, 1, make_name_request_section("C", "changeOfName")),
        completed(5, 1, make_name_request_section("A", "transition")),
        filing(6, 1, make_name_request_section("A")),
    ]
    requests = [
        {"nr_number": "A", "state": "CONSUMED"},
        {"nr_number": "B", "state": "APPROVED"},
    ]
    assert answer(
        "consumed_name_requests", filings=filings, name_requests=requests
    ) == [
        (1, "alteration", "A", 1, "CONSUMED", False),
        (3, "alteration", "B", 1, "APPROVED", True),
        (4, "changeOfName", "C", 1, None, False),
    ]


def test_filed_parties_are_normalised_and_matched(answer):
    parties = [
        party(" ash ", "Completing Party", "Clerk", partyType="person", middleName="b"),
        party("Elm", "Director", partyType="organization", organizationName="Elm Ltd."),
        party(" ", "Incorporator", partyType="person"),
    ]
    role_fields = {
        "middle_initial": "B",
        "last_name": "Ash",
        "cessation_date": at("2020-01-01"),
    }
    roles = [
        version(
            role_id,
            1,
            business_id=1 if role_id else 2,
            party_id=9 - role_id,
            **role_fields,
        )
        for role_id in range(3)
    ]
    filings = [filing(1, 1, {"transition": {"parties": parties}})]
    assert answer(
        "resolve_filed_parties", filings=filings, party_roles_version=roles
    ) == [
        (1, 0, 0, "B ASH", "completing_party", "filing", False, 8),
        (1, 0, 1, "B ASH", None, "business", False, 8),
        (1, 1, 0, "ELM LTD.", "director", "business", True, None),
        (1, 2, 0, "", "incorporator", "filing", True, None),
    ]


def test_business_as_of_filing(answer):
    history = [
        version(1, 2, 4, legal_name="A"),
        version(1, 5, 7, 1, legal_name="B"),
        version(1, 7, None, 2),
    ]
    actual = answer(
        "business_as_of_filing",
        "filing_id",
        "name_before",
        "legal_name",
        "name_after",
        businesses_version=history,
        filings=[completed(filing_id) for filing_id in (1, 2, 4, 5, 7)],
    )
    assert actual == [
        (1, None, None, "A"),
        (2, None, "A", "B"),
        (4, "A", None, "B"),
        (5, "A", "B", None),
        (7, "B", None, None),
    ]


def test_shares_as_of_filing(answer):
    def make_share_alteration(*names):
        share_classes = [
            {"name": name, "series": [{"name": name * 2}]} for name in names
        ]
        return {"alteration": {"shareStructure": {"shareClasses": share_classes}}}

    filings = [
        completed(1),
        completed(2, 1, make_share_alteration("A", "B")),
        completed(3, 1, make_share_alteration()),
        completed(4, 1, make_share_alteration("C")),
    ]
    assert answer(
        "shares_as_of_filing",
        "filing_id",
        "name",
        "series.name AS series",
        filings=filings,
    ) == [
        *((filing_id, name, [name * 2]) for filing_id in (2, 3) for name in "AB"),
        (4, "C", ["CC"]),
    ]


def test_registration_changes(answer):
    parties = [
        party("Ash", "Partner", id=1),
        party("Oak", "Partner", id=2),
        party("Yew", "Partner", id="3"),
    ]
    body = {
        "nameRequest": {"legalName": "NEW"},
        "business": {"naics": {"naicsCode": "1"}},
        "offices": {"businessOffice": office(addressCountry="US")},
        "parties": [*parties, party("Fir", "Completing Party")],
    }
    address_fields = {
        "street": "1 Test Way",
        "street_additional": "",
        "city": "Testville",
        "region": "BC",
        "postal_code": "W0W 0W0",
    }
    actual = answer(
        "registration_changes",
        businesses_version=[version(1, 1, legal_name="OLD", naics_code="1")],
        addresses_version=[
            version(
                1,
                1,
                business_id=1,
                office_type="businessOffice",
                address_type="mailing",
                **address_fields,
            )
        ],
        party_roles_version=[
            version(n, 1, business_id=1, party_id=n, role="partner", last_name="ASH")
            for n in (1, 2, 3)
        ],
        filings=[
            completed(
                1, 1, {"changeOfRegistration": body}, effective_date=at("2020-01-01")
            ),
            completed(2, 1, {"changeOfRegistration": body}),
            completed(
                3,
                1,
                {"changeOfRegistration": {"business": {"naics": {"naicsCode": "2"}}}},
            ),
        ],
    )
    assert actual == [
        (2, 1, True, False, False, True, 1, 1, 1),
        (3, 1, False, True, False, False, 0, 0, 0),
    ]


def test_business_timeline(answer):
    alteration = {
        "fromLegalName": "A",
        "toLegalName": "B",
        "fromLegalType": "BC",
        "toLegalType": "BEN",
    }
    filings = [
        completed(
            1,
            filing_type="alteration",
            meta_data=make_filing_metadata(alteration=alteration),
        ),
        completed(
            2,
            filing_type="specialResolution",
            meta_data=make_filing_metadata(changeOfName={"fromLegalName": "B"}),
        ),
        completed(3, filing_type="dissolution"),
        completed(
            4, filing_type="amalgamationApplication", effective_date=at("2020-01-01")
        ),
        completed(
            5,
            filing_type="alteration",
            meta_data=make_filing_metadata(
                alteration={"fromLegalType": "BC", "toLegalType": "BC"}
            ),
        ),
        filing(6, filing_type="dissolution"),
    ]
    custodians = [version(1, 1, business_id=1, role="custodian", last_name="Ash")]
    filed_at = datetime(2022, 6, 1, 5)
    assert answer(
        "business_timeline", filings=filings, party_roles_version=custodians
    ) == [
        (1, "name", 1, 3, filed_at, "A", "B", []),
        (1, "type", 1, 4, filed_at, "BC", "BEN", []),
        (2, "name", 1, 2, filed_at, "B", None, []),
        (3, "state", 1, 1, filed_at, None, "dissolution", ["ASH"]),
        (4, "amalgamation", 1, 5, filed_at, None, None, []),
    ]
