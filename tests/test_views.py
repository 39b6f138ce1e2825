"""Tests for read-only operators that take options or have no reference SQL query."""

import json

from cartulary import Registry
from cartulary.operators import (
    businesses,
    history,
    industries,
    ledger,
    outputs,
    revisions,
    standing,
)
from cartulary.plans.defaults import NOW, TODAY
from tests.support import at, completed, filing, values, version


def test_annual_reports_are_outstanding_once_filing_window_opens(registry_of):
    cases = [
        ("BEN", "2021-07-02", None, [2022]),
        ("BEN", "2021-07-03", None, []),
        ("BEN", "2020-02-29", None, [2021, 2022]),
        ("BEN", "1950-03-01", 2022, []),
        ("CP", "2021-12-31", None, [2022]),
        ("CP", "1950-03-01", 2019, [2020, 2021, 2022]),
    ]
    business_rows = [
        {
            "id": business_id,
            "legal_type": legal_type,
            "founding_date": at(founding_date),
            "last_ar_year": year,
        }
        for business_id, (legal_type, founding_date, year, _) in enumerate(cases)
    ]
    outstanding_df = standing.get_outstanding_reports(
        registry_of(businesses=business_rows), TODAY
    )
    assert values(outstanding_df, "business_id", "ar_year", "enabled") == [
        (business_id, year, year == case[3][0])
        for business_id, case in enumerate(cases)
        for year in case[3]
    ]


def test_out_of_range_years_do_not_fail_the_job(registry_of):
    registry = registry_of(
        businesses=[
            {
                "id": 1,
                "legal_type": "BEN",
                "founding_date": at("2020-01-01"),
                "last_ar_year": 2**31 - 1,
            }
        ]
    )
    assert values(
        standing.business_standing(registry.businesses, NOW), "window_start"
    ) == [None]
    assert values(
        standing.get_report_reminders(registry.businesses, TODAY), "kind"
    ) == ["overdue"]
    assert standing.todo_list(registry, TODAY).isEmpty()


def test_finds_businesses_and_filings_by_lookup_key(spark, registry_of):
    registry = registry_of(
        businesses=[
            {"id": 1, "identifier": "A", "legal_name": "SAME"},
            {"id": 2, "identifier": "B", "legal_name": "SAME", "dissolution_date": NOW},
        ],
        filings=[
            filing(1, 1, {"alteration": {}}, payment_id="7"),
            completed(2, 1, {"alteration": {}}, filing_date=NOW),
            completed(3),
        ],
    )
    assert values(
        businesses.find_businesses(
            registry.businesses, spark.sql("SELECT 'B' AS identifier")
        ),
        "id",
    ) == [2]
    assert values(
        businesses.find_businesses(
            registry.businesses, spark.sql("SELECT 'SAME' AS legal_name")
        ),
        "id",
    ) == [1]
    payment_ids_df = spark.sql("VALUES ('7'), ('7'), ('8'), (NULL) AS keys(payment_id)")
    assert values(
        ledger.find_filings(registry.filings, payment_ids_df),
        "lookup.payment_id",
        "match_no",
        "id",
    ) == [
        ("7", 1, 1),
        ("8", 0, None),
    ]
    business_ids_df = spark.sql("SELECT 1L AS business_id")
    assert values(
        ledger.find_filings(registry.filings, business_ids_df), "match_no", "id"
    ) == [(1, 2), (2, 3), (3, 1)]
    assert values(
        ledger.find_filings(
            registry.filings, business_ids_df, ["COMPLETED"], ["alteration"], NOW
        ),
        "id",
    ) == [2]


def test_ledger_masks_staff_submitters_for_non_staff(registry_of):
    registry = registry_of(
        registry_users=[{"id": 1, "username": "idir/clerk"}],
        filings=[
            filing(filing_id, submitter_id=1, submitter_roles="staff")
            for filing_id in range(3)
        ],
    )
    assert values(
        ledger.filing_ledger(registry, for_staff=True, page_size=2),
        "filing_id",
        "page",
        "submitter",
    ) == [
        (0, 2, "clerk"),
        (1, 1, "clerk"),
        (2, 1, "clerk"),
    ]
    assert set(values(ledger.filing_ledger(registry), "submitter")) == {
        ledger.STAFF_LABEL
    }


def test_industry_search_supports_like_wildcards_and_escapes_other_characters(
    spark, registry_of
):
    def make_industry(industry_id, title, *examples):
        elements = [
            {"label": "All examples", "description": example} for example in examples
        ]
        return {
            "id": industry_id,
            "code": str(industry_id),
            "code_level": 5,
            "edition_year": 2022,
            "edition_version": 1,
            "class_title": title,
            "elements": elements,
        }

    codes_df = registry_of(
        industry_codes=[
            make_industry(1, "Rope Making"),
            make_industry(2, "Nets", "rope nets", "a\\b (c)", "", None),
        ]
    ).industry_codes
    terms_df = spark.createDataFrame(
        [
            (term,)
            for term in (
                " ROPE",
                "r_p%ing",
                "a\\b",
                "r.pe",
                "(c) zzz",
                "x  y",
                "ro",
                None,
            )
        ],
        "term string",
    )
    assert values(
        industries.search_industries(terms_df, codes_df),
        "term",
        "code",
        "match_kind",
        "examples",
    ) == [
        ("(c) zzz", "2", "word", 1),
        ("a\\b", "2", "word", 1),
        ("r_p%ing", "1", "title", 0),
        ("rope", "1", "title", 0),
        ("rope", "2", "example", 1),
        ("x  y", "2", "word", 3),
    ]


def test_document_titles_and_their_variants(registry_of):
    def make_incorporation(legal_name):
        return {"incorporationApplication": {"nameRequest": {"legalName": legal_name}}}

    registry = registry_of(
        businesses=[
            {"id": 1, "identifier": "BC1", "legal_type": "BEN"},
            {"id": 2, "identifier": "CP2", "legal_type": "CP"},
        ],
        filings=[
            completed(1, 1, make_incorporation("A"), parent_filing_id=2),
            completed(
                2,
                1,
                {"correction": {"correctedFilingId": 1}, **make_incorporation("B")},
            ),
            completed(3, 2, make_incorporation("A"), parent_filing_id=4),
            completed(
                4,
                2,
                {"correction": {"correctedFilingId": 3}, **make_incorporation("A")},
            ),
            filing(
                5,
                None,
                make_incorporation("A"),
                temp_reg="T5",
                filing_date=at("2022-06-01T03:00"),
            ),
            filing(
                6,
                None,
                make_incorporation("A"),
                temp_reg="T6",
                effective_date=at("2022-07-09"),
            ),
            completed(
                7,
                1,
                {
                    "business": {"legalName": "A"},
                    "alteration": {"nameRequest": {"legalName": "B"}},
                },
            ),
            completed(8, 1, {"changeOfAddress": {}}),
            completed(9, 2, {"changeOfAddress": {}}),
            filing(10, 1, {"transition": {}}),
            filing(11, 2, {"specialResolution": {}}),
            completed(12, 1, {"annualReport": {}}, paper_only=True),
            filing(13, 1, {"annualReport": {}}, status="DRAFT"),
        ],
    )
    result_df = outputs.get_filing_document_titles(registry, NOW)
    titles_by_filing = {}
    for filing_id, _, title in values(result_df, "filing_id", "position", "title"):
        titles_by_filing.setdefault(filing_id, []).append(title)
    assert titles_by_filing == {
        1: [
            "Incorporation Application (Original)",
            "Notice of Articles",
            "Certificate (Original)",
        ],
        2: [
            "Incorporation Application (Corrected)",
            "Notice of Articles",
            "Certificate (Corrected)",
        ],
        3: [
            "Incorporation Application (Original)",
            "Certificate",
            "Certified Rules",
            "Certified Memorandum",
        ],
        4: ["Incorporation Application (Corrected)", "Notice of Articles"],
        5: ["Incorporation Application - Pending"],
        6: ["Incorporation Application - Future Effective Incorporation"],
        7: ["Notice of Articles", "Alteration Notice", "Change of Name Certificate"],
        8: ["Address Change", "Notice of Articles"],
        9: ["Address Change"],
        10: ["Transition Application - Pending"],
    }
    assert values(result_df.where("filing_id = 5"), "file_name") == [
        "T5 - Incorporation Application (Pending) - 2022-05-31.pdf"
    ]


def test_revisions_use_history_tech_correction_or_stored_document(registry_of):
    office_fields = {
        "business_id": 1,
        "office_type": "registeredOffice",
        "address_type": "mailing",
    }
    registry = registry_of(
        filings=[
            completed(
                2,
                1,
                {
                    "annualReport": {
                        "annualReportDate": "2020-01-01",
                        "offices": "as typed",
                        "kept": True,
                    }
                },
            ),
            filing(
                3, 1, {"annualReport": {}}, tech_correction_json='{"repaired": true}'
            ),
            completed(4, 1, {"alteration": {}}, tech_correction_json="ignored"),
            completed(5, 2, {"annualReport": {}}),
        ],
        businesses_version=[
            version(1, 1, 3, legal_name="THEN"),
            version(1, 3, legal_name="NOW"),
        ],
        party_roles_version=[
            version(
                1,
                1,
                business_id=1,
                party_id=8,
                role="director",
                last_name="ASH",
                delivery_address_id=2,
            ),
            version(
                2, 3, business_id=1, party_id=9, role="director", last_name="LATER"
            ),
        ],
        addresses_version=[
            version(1, 1, 3, street="then", **office_fields),
            version(1, 3, street="now", **office_fields),
            version(2, 1, postal_code="W0W 0W0"),
        ],
    )
    revision_rows = values(
        revisions.build_filing_revisions(registry), "filing_id", "origin", "document"
    )
    assert [row[1] for row in revision_rows] == [
        "history",
        "repaired",
        "stored",
        "stored",
    ]
    rebuilt_filing = json.loads(revision_rows[0][2])["filing"]
    director_address = {"postalCode": "W0W 0W0"}
    assert rebuilt_filing["business"] == {"legalName": "THEN"}
    assert rebuilt_filing["annualReport"] == {
        "kept": True,
        "annualReportDate": "2020-01-01",
        "offices": {"registeredOffice": {"mailingAddress": {"streetAddress": "then"}}},
        "directors": [
            {
                "officer": {"id": 8, "lastName": "ASH"},
                "deliveryAddress": director_address,
                "mailingAddress": director_address,
                "roles": [{"roleType": "Director"}],
            }
        ],
    }


def test_each_filing_in_corrupted_extract_has_one_revision(spark, damaged_folder):
    registry = Registry.open(spark, damaged_folder)
    revision_rows = values(
        revisions.build_filing_revisions(registry), "filing_id", "origin", "document"
    )
    assert [row[0] for row in revision_rows] == values(registry.filings, "id")
    assert all(
        json.loads(document)["filing"]["header"]["filingId"] == filing_id
        for filing_id, origin, document in revision_rows
        if origin == "history"
    )


def test_names_and_resolutions_as_of_each_transaction(registry_of):
    filings_df = registry_of(
        filings=[
            completed(1, 1, {"alteration": {"nameTranslations": [{"name": "un"}]}}),
            completed(
                2,
                1,
                {
                    "alteration": {
                        "nameTranslations": [{"name": "deux"}],
                        "shareStructure": {"resolutionDates": ["2020-01-01"]},
                    }
                },
            ),
        ]
    ).filings
    actual = values(
        history.get_names_and_resolutions_as_of(
            history.get_filing_snapshot_keys(filings_df), filings_df
        ),
        "filing_id",
        "kind",
        "value",
    )
    assert actual == [
        (1, "translation", "UN"),
        (2, "former_translation", "UN"),
        (2, "resolution", "2020-01-01"),
        (2, "translation", "DEUX"),
    ]
    assert values(
        history.get_latest_snapshot_keys(filings_df), "business_id", "transaction_id"
    ) == [(1, 2)]


def test_obligations_include_governing_act_warnings_and_allowed_filings(registry_of):
    registry = registry_of(
        businesses=[
            {"id": 1, "legal_type": "SP", "state": "ACTIVE"},
            {"id": 2, "legal_type": "BEN", "state": "ACTIVE", "admin_freeze": True},
        ]
    )
    actual = values(
        businesses.get_business_obligations(registry, NOW),
        "business_id",
        "governing_act",
        "warnings",
        "may_file",
    )
    assert actual == [
        (
            1,
            "Partnership Act",
            ["no_completing_party", "no_office", "too_few_owners"],
            ["changeOfRegistration", "dissolution", "registration"],
        ),
        (2, "Business Corporations Act", [], []),
    ]


def test_rebuilt_incorporation_includes_parties_linked_to_filing(registry_of):
    registry = registry_of(
        businesses_version=[version(1, 1)],
        party_roles_version=[
            version(1, 1, business_id=1, party_id=1, role="director"),
            version(2, 1, filing_id=1, party_id=1, role="incorporator"),
            version(3, 1, filing_id=1, party_id=2, role="completing_party"),
            version(4, 2, filing_id=1, party_id=3, role="incorporator"),
        ],
        filings=[completed(1, 1, {"incorporationApplication": {}})],
    )
    [document] = values(revisions.build_filing_revisions(registry), "document")
    parties = json.loads(document)["filing"]["incorporationApplication"]["parties"]
    role_types = [[role["roleType"] for role in party["roles"]] for party in parties]
    assert role_types == [["Director", "Incorporator"], ["Completing Party"]]
