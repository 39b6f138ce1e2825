"""Table-driven tests for each validation rule, covering valid, invalid and boundary cases."""

import pytest

from cartulary.plans import validation
from tests.support import (
    address,
    at,
    completed,
    filing,
    office,
    party,
    values,
    write_extract,
)

NAME_REQUESTS = [
    {
        "nr_number": "GOOD",
        "state": "APPROVED",
        "request_type_cd": "BEC",
        "names": [{"name": "A", "state": "APPROVED"}],
    },
    {
        "nr_number": "NEW",
        "state": "APPROVED",
        "request_type_cd": "CR",
        "names": [{"name": "A", "state": "APPROVED"}],
    },
    {
        "nr_number": "WAITS",
        "state": "CONDITIONAL",
        "consent_flag": "Y",
        "request_type_cd": "CCR",
        "names": [{"name": "A", "state": "CONDITION"}],
    },
]


@pytest.fixture
def expect(spark, new_folder):
    """Return a helper that runs a check on one filing per case and asserts the reported violations.

    Each case is (space-separated expected violations, document sections, optional filing overrides).
    """

    def assert_violations(
        check,
        cases: list[tuple],
        violation_expr: str = "rule",
        existing_filings: tuple = (),
        **tables
    ) -> None:
        rows = [
            filing(filing_id, parts=case[1], **dict(*case[2:]))
            for filing_id, case in enumerate(cases)
        ]
        actual = values(
            check(
                spark,
                write_extract(
                    new_folder(), filings=[*rows, *existing_filings], **tables
                ),
            ),
            "filing_id",
            violation_expr,
        )
        assert actual == [
            (filing_id, rule)
            for filing_id, case in enumerate(cases)
            for rule in sorted(case[0].split())
        ]

    return assert_violations


def test_annual_reports(expect):
    def make_report(report_date, agm_date=None, filing_date="2022-06-01"):
        return {
            "header": {"date": filing_date},
            "annualReport": {
                "annualReportDate": report_date,
                "annualGeneralMeetingDate": agm_date,
            },
        }

    businesses = [
        {"id": 1, "legal_type": "BC", "last_ar_year": 2020},
        {"id": 2, "legal_type": "CP", "last_ar_year": 2020},
        {"id": 3, "legal_type": "CP", "founding_date": at("2019-05-01")},
        {"id": 4, "legal_type": "BEN", "founding_date": at("2020-02-29T12:00")},
        {"id": 5, "legal_type": "BC"},
    ]
    cases = [
        ("", make_report("2021-01-01")),
        ("", make_report("2021-12-31", filing_date=None)),
        ("date_missing", make_report("2021-02-29")),
        ("date_future", make_report("2022-07-03")),
        ("before_window", make_report("2020-12-31")),
        ("after_window", make_report("2022-01-01")),
        ("", make_report("2022-04-30", "2022-04-30"), {"business": 2}),
        ("after_window", make_report("2022-05-01"), {"business": 2}),
        (
            "submission_date_missing",
            make_report("2021-06-01", filing_date=None),
            {"business": 2},
        ),
        ("agm_missing", make_report("2022-01-01"), {"business": 2}),
        ("", make_report("2021-10-31"), {"business": 3}),
        ("after_window", make_report("2021-11-01"), {"business": 3}),
        ("before_window", make_report("2021-02-28"), {"business": 4}),
        ("", make_report("2021-04-30"), {"business": 4}),
        ("after_window", make_report("2021-05-01"), {"business": 4}),
        ("", make_report("2022-07-02"), {"business": 5}),
        ("", make_report(None), {"business": 9}),
        ("", make_report(None), {"transaction_id": 1}),
    ]
    expect(validation.check_annual_reports, cases, businesses=businesses)


def test_offices(expect):
    def make_offices(filing_type, office_type="businessOffice", **fields):
        return {filing_type: {"offices": {office_type: office(**fields)}}}

    cases = [
        ("", make_offices("changeOfAddress", addressCountry=" canada ")),
        ("region/m region/d", make_offices("changeOfAddress", addressRegion="bc")),
        (
            "country/m country/d",
            make_offices(
                "incorporationApplication", "recordsOffice", addressCountry="US"
            ),
        ),
        (
            "region/d country/d",
            make_offices("registration", addressRegion=None, addressCountry=""),
        ),
        ("region/d", make_offices("changeOfRegistration", addressRegion="AB")),
        ("", make_offices("registration", "recordsOffice", addressRegion="AB")),
        ("", make_offices("annualReport", addressRegion="AB")),
        ("", {"changeOfAddress": {"offices": {"recordsOffice": {}}}}),
    ]
    expect(validation.check_offices, cases, "rule || '/' || left(address_key, 1)")


def test_director_changes(expect):
    def make_change(effective_date, **director):
        return {
            "header": {"effectiveDate": effective_date},
            "changeOfDirectors": {"directors": [party("Ash"), director]},
        }

    cases = [
        (
            "",
            make_change(
                "2022-07-02T19:00:00Z", mailingAddress=address(addressCountry="France")
            ),
        ),
        ("effective_future@header", make_change("2022-07-02T19:00:01Z")),
        ("effective_missing@header", make_change("2022-06-01")),
        (
            "country@directors/1/deliveryAddress",
            make_change("2022-06-01T00:00:00Z", deliveryAddress={}),
        ),
        ("", make_change("2021-05-31T07:00:00Z")),
        ("before_last_change@header", make_change("2021-05-31T06:59:59Z")),
        ("before_last_change@header", make_change("2019-12-31T08:00:00Z")),
        (
            "before_last_change@header before_founding@header",
            make_change("2019-12-31T07:59:59Z"),
        ),
    ]
    prior_filing = completed(
        99,
        1,
        {"annualReport": {}, "changeOfDirectors": {}},
        effective_date=at("2021-06-01T03:00"),
    )
    businesses = [{"id": 1, "founding_date": at("2020-01-01T03:00")}]
    expect(
        validation.check_director_changes,
        cases,
        "rule || '@' || path",
        [prior_filing],
        businesses=businesses,
    )


def test_incorporations(expect):
    files = dict.fromkeys(
        ("rulesFileKey", "rulesFileName", "memorandumFileKey", "memorandumFileName"),
        "x",
    )

    def make_company(*roles, effective_date=None, **mailing_fields):
        founder = party(
            "Ash", *(roles or ("Completing Party", "Incorporator", "Director"))
        )
        parties = [{**founder, "mailingAddress": address(**mailing_fields)}]
        return {
            "header": {"effectiveDate": effective_date},
            "incorporationApplication": {"parties": parties},
        }

    def make_cooperative(*roles, num_foreign=0, region="BC", **file_overrides):
        parties = [
            party("Ash", role)
            for role in ("Completing Party", *(roles or ["Director"] * 3))
        ]
        for index, entry in enumerate(parties):
            entry["mailingAddress"] = address(
                addressRegion=region,
                addressCountry="US" if index < num_foreign else "CA",
            )
        body = {"parties": parties, "cooperative": files | file_overrides}
        return {"business": {"legalType": "CP"}, "incorporationApplication": body}

    cases = [
        ("", make_company()),
        (
            "completing_party",
            make_company("completing party", "Incorporator", "Director"),
        ),
        (
            "completing_party",
            make_company(
                "Completing Party", "Completing Party", "Incorporator", "Director"
            ),
        ),
        ("incorporator directors", make_company("Completing Party")),
        ("mailing_null", make_company(postalCode=None)),
        ("effective_format", make_company(effective_date="2022-07-03T12:00:00")),
        ("effective_soon", make_company(effective_date="2022-07-02T19:01:59Z")),
        ("", make_company(effective_date="2022-07-02T12:02:00-07:00")),
        ("", make_company(effective_date="2022-07-12T19:00:00Z")),
        ("effective_far", make_company(effective_date="2022-07-12T19:00:01Z")),
        ("", make_cooperative(num_foreign=1)),
        ("mailing_country", make_cooperative(num_foreign=2)),
        ("mailing_region", make_cooperative(region="AB")),
        (
            "incorporator directors",
            make_cooperative("Director", "Director", "Incorporator"),
        ),
        ("documents", make_cooperative(memorandumFileName="")),
    ]
    expect(validation.check_incorporations, cases)


def test_share_structures(expect):
    def make_shares(*classes):
        return {"alteration": {"shareStructure": {"shareClasses": classes}}}

    def with_max_shares(max_shares, **extra_fields):
        return {
            "hasMaximumShares": True,
            "maxNumberOfShares": max_shares,
            **extra_fields,
        }

    cases = [
        (
            "",
            make_shares(
                with_max_shares(5, series=[with_max_shares(5)]),
                {"hasParValue": True, "parValue": 0.5, "currency": "CAD"},
            ),
        ),
        (
            "series_exceeds_class@0,1",
            make_shares(
                with_max_shares(5, series=[with_max_shares(5), with_max_shares(6)])
            ),
        ),
        ("", make_shares({"maxNumberOfShares": 5, "series": [with_max_shares(6)]})),
        (
            "maximum_missing@0,-1 maximum_missing@0,0",
            make_shares(with_max_shares(0, series=[with_max_shares(None)])),
        ),
        (
            "par_value_missing@0,-1 currency_missing@0,-1",
            make_shares({"hasParValue": True, "parValue": 0}),
        ),
        (
            "name_repeated@1,-1",
            make_shares(
                {"name": "A", "series": [{"name": "B"}, {"name": "a"}]}, {"name": "B"}
            ),
        ),
        ("", make_shares({"name": ""}, {"name": ""})),
    ]
    expect(
        validation.check_share_structures,
        cases,
        "rule || '@' || class_position || ',' || series_position",
    )


def test_alterations(expect):
    def make_alteration(
        nr_number=None,
        name="A",
        business=(("legalType", "BC"), ("legalName", "OLD")),
        target_type="BEN",
        **shares
    ):
        name_request = {"nrNumber": nr_number, "legalName": name}
        body = {
            "business": {"legalType": target_type},
            "nameRequest": name_request,
            "shareStructure": shares,
        }
        return {"business": dict(business), "alteration": body}

    classes_with_rights = [{"series": [{"hasRightsOrRestrictions": True}]}]
    cases = [
        ("", make_alteration()),
        ("", make_alteration("GOOD", business={})),
        ("request_unknown", make_alteration("NONE")),
        ("request_type", make_alteration("NEW")),
        ("request_not_consumable", make_alteration("WAITS")),
        ("name_mismatch", make_alteration("GOOD", "a")),
        ("legal_type name_missing", make_alteration(business={"legalType": "CP"})),
        ("target_type", make_alteration(target_type="BC")),
        (
            "resolution_date",
            make_alteration(shareClasses=classes_with_rights, resolutionDates=[]),
        ),
        (
            "",
            make_alteration(
                shareClasses=classes_with_rights, resolutionDates=["2022-01-01"]
            ),
        ),
    ]
    expect(validation.check_alterations, cases, name_requests=NAME_REQUESTS)


def test_dissolutions(expect):
    def make_dissolution(
        legal_type,
        custodian=party("Ash", "CUSTODIAN"),
        has_resolution=True,
        **overrides
    ):
        affidavit = {"affidavitFileKey": "key", "affidavitFileName": "name"}
        type_fields = {
            "dissolutionType": "voluntary",
            "dissolutionStatementType": "197NoAssetsNoLiabilities",
        }
        body = {**type_fields, **affidavit, "parties": [custodian], **overrides}
        return {
            "business": {"legalType": legal_type},
            "dissolution": body,
            "specialResolution": {} if has_resolution else None,
        }

    foreign_liquidator = {**party("Ash", "Liquidator"), **office(addressCountry="US")}
    cases = [
        ("", make_dissolution("CP")),
        (
            "",
            make_dissolution(
                "CP", has_resolution=False, dissolutionType="voluntaryLiquidation"
            ),
        ),
        ("resolution", make_dissolution("CP", has_resolution=False)),
        (
            "statement_type affidavit",
            make_dissolution(
                "CP", dissolutionStatementType="197", affidavitFileName=""
            ),
        ),
        ("keeper_location", make_dissolution("CP", foreign_liquidator)),
        (
            "",
            make_dissolution(
                "BEN", foreign_liquidator, has_resolution=False, affidavitFileKey=None
            ),
        ),
        (
            "keeper_location",
            make_dissolution(
                "BEN", {**foreign_liquidator, **office(addressRegion="AB")}
            ),
        ),
        (
            "dissolution_type",
            make_dissolution("ULC", dissolutionType="voluntaryLiquidation"),
        ),
        ("", make_dissolution("CC", dissolutionType="administrative")),
        ("dissolution_type", make_dissolution("CC", dissolutionType="")),
        (
            "keeper_missing keeper_location",
            make_dissolution("BC", party("Ash", "Director")),
        ),
        (
            "keeper_address",
            make_dissolution("BC", {**foreign_liquidator, "mailingAddress": None}),
        ),
        ("", make_dissolution("SP", party("Ash"))),
    ]
    expect(validation.check_dissolutions, cases)


def test_resolutions(expect):
    def make_resolution(
        resolution_date="2022-07-02",
        signing_date="2022-07-02",
        text=" ",
        given_name="A",
        family_name="B",
    ):
        body = {
            "resolution": text,
            "resolutionDate": resolution_date,
            "signingDate": signing_date,
        }
        return {
            "specialResolution": {
                **body,
                "signatory": {"givenName": given_name, "familyName": family_name},
            }
        }

    cases = [
        ("", make_resolution()),
        ("", make_resolution("2020-01-01")),
        ("text_missing given_name_missing", make_resolution(text="", given_name=None)),
        ("family_name_missing", make_resolution(family_name="")),
        ("resolution_date_missing", make_resolution("2022-13-01", "2019-01-01")),
        ("signing_date_missing", make_resolution(signing_date=None)),
        ("resolution_before_founding", make_resolution("2019-12-31")),
        ("resolution_future signed_before_resolution", make_resolution("2022-07-03")),
        ("signing_future", make_resolution(signing_date="2022-07-03")),
    ]
    expect(
        validation.check_resolutions,
        cases,
        businesses=[{"id": 1, "founding_date": at("2020-01-01T03:00")}],
    )


def test_orders(expect):
    def make_attached_order(
        file_number="12345", filing_type="alteration", **order_fields
    ):
        return {
            filing_type: {"courtOrder": {"fileNumber": file_number, **order_fields}}
        }

    cases = [
        (
            "",
            make_attached_order(
                effectOfOrder="planOfArrangement", orderDate="2022-07-02T19:00:00Z"
            ),
        ),
        ("", make_attached_order("x" * 20, effectOfOrder="", orderDate="")),
        ("file_number", make_attached_order("1234", "dissolution")),
        ("file_number", make_attached_order("x" * 21, "registration")),
        ("", make_attached_order(None, "changeOfName")),
        (
            "effect date_format",
            make_attached_order(effectOfOrder="other", orderDate="2022-07-01"),
        ),
        ("date_future", make_attached_order(orderDate="2022-07-02T19:00:01Z")),
        (
            "",
            {"courtOrder": {"orderDetails": "x", "effectOfOrder": "planOfArrangement"}},
        ),
        ("details effect", {"courtOrder": {"effectOfOrder": "other"}}),
        ("", {"registrarsOrder": {}}),
        ("file_number", {"registrarsNotation": {"effectOfOrder": "planOfArrangement"}}),
    ]
    expect(validation.check_orders, cases)


def test_corrections(expect):
    def make_correction(target_id=90, effective_date=None, **application):
        corrected_sections = (
            {"incorporationApplication": application}
            if application or effective_date
            else {}
        )
        return {
            "header": {"effectiveDate": effective_date},
            "correction": {"correctedFilingId": target_id},
            **corrected_sections,
        }

    def make_name_correction(nr_number, legal_type="BEN", name="A"):
        return make_correction(
            nameRequest={
                "nrNumber": nr_number,
                "legalType": legal_type,
                "legalName": name,
            }
        )

    existing_filings = [
        completed(
            90,
            1,
            {"incorporationApplication": {"nameRequest": {"nrNumber": "USED"}}},
            parent_filing_id=92,
        ),
        completed(91, parent_filing_id=90),
        completed(92, status="PENDING_CORRECTION"),
        completed(93, 2),
    ]
    cases = [
        ("", make_correction()),
        *(
            ("target_invalid", make_correction(target_id))
            for target_id in (91, 92, 99, None)
        ),
        ("target_foreign", make_correction(93)),
        ("shares_empty", make_correction(shareStructure={})),
        ("", make_correction(effective_date="2022-06-01T05:00:00-07:00")),
        ("effective_changed", make_correction(effective_date="2022-06-01T12:00:01Z")),
        ("", make_name_correction("USED", "BC", "B")),
        ("", make_name_correction("GOOD")),
        ("request_not_consumable", make_name_correction("WAITS")),
        ("request_type name_mismatch", make_name_correction("GOOD", "BC", "B")),
    ]
    expect(
        validation.check_corrections,
        cases,
        existing_filings=existing_filings,
        name_requests=NAME_REQUESTS,
    )


def test_registrations(expect):
    def make_registration(
        legal_type="SP",
        roles=("proprietor",),
        nr_number="GOOD",
        name="A",
        naics_title="Joinery",
        **overrides
    ):
        body = {
            "nameRequest": {
                "nrNumber": nr_number,
                "legalName": name,
                "legalType": legal_type,
            },
            "business": {"naics": {"naicsCode": "01", "naicsDescription": naics_title}},
            "parties": [party("Ash", "Completing Party", *roles)],
        }
        return {
            "registration": {
                **body,
                "businessType": "SP",
                "startDate": "2020-07-02",
                **overrides,
            }
        }

    def make_change(**body):
        return {"business": {"legalType": "GP"}, "changeOfRegistration": body}

    cases = [
        ("", make_registration()),
        (
            "",
            make_registration(
                "GP", ["Partner"] * 2, businessType=None, startDate="2022-09-30"
            ),
        ),
        ("legal_type", make_registration("BEN", nr_number="NONE")),
        ("legal_type", {}, {"filing_type": "registration"}),
        ("request_unknown", make_registration(nr_number="NONE")),
        (
            "request_not_consumable name_mismatch",
            make_registration(nr_number="WAITS", name="B"),
        ),
        ("industry", make_registration(naics_title="joinery")),
        ("parties", make_registration(roles=["Partner"])),
        ("parties", make_registration("GP", ["Partner"])),
        (
            "business_type start_date",
            make_registration(businessType="", startDate="2020-07-01"),
        ),
        ("start_date", make_registration(startDate="2022-10-01")),
        ("", make_change(parties=[])),
        (
            "request_unknown parties",
            make_change(nameRequest={}, parties=[party("Ash", "Partner", "Partner")]),
        ),
    ]
    industry = {
        "id": 1,
        "code": "01",
        "code_level": 5,
        "edition_year": 2022,
        "edition_version": 1,
    }
    tables = {
        "name_requests": NAME_REQUESTS,
        "industry_codes": [{**industry, "class_title": "Joinery"}],
    }
    expect(validation.check_registrations, cases, **tables)
