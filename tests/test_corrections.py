"""Test correction diffs and corrected-item flags against a recursive comparison of the parsed JSON documents."""

import json
from collections import Counter

import pytest

from cartulary import Registry
from cartulary.operators.corrections import (
    ENVELOPE_KEYS,
    diff_corrections,
    find_corrected_items,
)
from tests.support import get_extract_dir, filing, office, read_table_rows, values


@pytest.fixture(params=["shared", "damaged"])
def folder(request):
    return (
        get_extract_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue("damaged_folder")
    )


def get_nested_value(value, *keys, kind=dict):
    """Return the value at the given key path if its type is exactly `kind`, otherwise None."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is kind else None


def to_canonical_json(value) -> str:
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


def iter_document_pairs(extract_dir):
    filings = read_table_rows(extract_dir, "filings")
    documents = {}
    for row in filings:
        try:
            documents[row["id"]] = get_nested_value(
                json.loads(row["filing_json"] or ""), "filing"
            )
        except ValueError:
            documents[row["id"]] = None
    for row in filings:
        old = documents.get(
            get_nested_value(
                documents[row["id"]], "correction", "correctedFilingId", kind=int
            )
        )
        if row["filing_type"] == "correction" and old is not None:
            yield row["id"], old, documents[row["id"]]


def element_id(element):
    raw_id = element.get("id") if isinstance(element, dict) else None
    return None if raw_id is None or raw_id == "" else json.dumps(raw_id)


def diff_json(path, old, new):
    if old is None:
        if new is not None:
            yield path, "added", old, new
    elif isinstance(old, dict) and isinstance(new, dict):
        yield from (
            (f"{path}/{key}", "removed", old[key], None)
            for key in old.keys() - new.keys()
        )
        for key in new.keys() - ENVELOPE_KEYS:
            yield from diff_json(f"{path}/{key}", old.get(key), new[key])
    elif old == [] and isinstance(new, list):
        yield path, "added", old, new
    elif isinstance(old, list) and isinstance(new, list):
        first_by_id = {
            element_id(element): element
            for element in reversed(old)
            if element_id(element)
        }
        for element in new:
            if (key := element_id(element)) in first_by_id:
                yield from diff_json(
                    path + "/" + key.strip('"'), first_by_id[key], element
                )
            else:
                yield path, "added", None, element
        retained_ids = {None, *map(element_id, new)}
        yield from (
            (path, "removed", element, None)
            for element in old
            if element_id(element) not in retained_ids
        )
    elif to_canonical_json(old) != to_canonical_json(new):
        yield path, "changed", old, new


def test_diff_matches_recursive_reference(spark, folder):
    expected = Counter(
        (
            filing_id,
            path,
            change,
            to_canonical_json(old),
            to_canonical_json(new),
            get_nested_value(old, kind=str),
            get_nested_value(new, kind=str),
        )
        for filing_id, *documents in iter_document_pairs(folder)
        for path, change, old, new in diff_json("/filing", *documents)
    )
    actual = Counter(
        (
            row.filing_id,
            row.path,
            row.change,
            *(
                to_canonical_json(json.loads(text or "null"))
                for text in (row.old_json, row.new_json)
            ),
            row.old_text,
            row.new_text,
        )
        for row in diff_corrections(Registry.open(spark, folder).filings).collect()
    )
    assert expected and actual == expected


def get_non_empty_leaves(value, path=""):
    if isinstance(value, dict):
        return {
            leaf
            for key, child in value.items()
            for leaf in get_non_empty_leaves(child, f"{path}/{key}")
        }
    if isinstance(value, list):
        return {
            leaf for child in value for leaf in get_non_empty_leaves(child, f"{path}[]")
        }
    return (
        set()
        if value is None or value is False or value == ""
        else {(path, to_canonical_json(value))}
    )


def get_element_id(element):
    numeric_id = get_nested_value(element, "id", kind=int)
    return get_nested_value(element, "id", kind=str) or (
        None if numeric_id is None else str(numeric_id)
    )


def index_by_id(elements):
    return {
        get_element_id(element): element
        for element in reversed(elements or [])
        if get_element_id(element)
    }


def markable(body):
    translations = {
        json.dumps([get_element_id(entry), get_nested_value(entry, "name", kind=str)])
        for entry in get_nested_value(body, "nameTranslations", kind=list) or []
        if get_nested_value(entry) is not None
    }
    items = {("translations", "all"): sorted(translations)}
    for office_type, addresses in (get_nested_value(body, "offices") or {}).items():
        items |= {
            ("address", f"{office_type}/{key}"): addresses[key]
            for key in ("mailingAddress", "deliveryAddress")
            if get_nested_value(addresses, key) is not None
        }
    items |= {
        ("party", key): {**entry, "roles": None}
        for key, entry in index_by_id(
            get_nested_value(body, "parties", kind=list)
        ).items()
    }
    for key, entry in index_by_id(
        get_nested_value(body, "shareStructure", "shareClasses", kind=list)
    ).items():
        items["share_class", key] = {**entry, "series": None}
        for series_key, series in index_by_id(
            get_nested_value(entry, "series", kind=list)
        ).items():
            items["series", f"{key}/{series_key}"] = {
                field: series.get(field)
                for field in ("name", "maxNumberOfShares", "hasRightsOrRestrictions")
            }
    return items


def test_corrected_items_match_reference(spark, folder):
    expected = []
    for filing_id, *documents in iter_document_pairs(folder):
        bodies = [
            get_nested_value(document, "incorporationApplication")
            for document in documents
        ]
        if None not in bodies:
            old, new = map(markable, bodies)
            for (kind, item), value in old.items():
                if (kind, item) in new and get_non_empty_leaves(
                    value
                ) != get_non_empty_leaves(new[kind, item]):
                    expected.append((filing_id, kind, item, "corrected"))
                elif (
                    (kind, item) not in new
                    and kind != "address"
                    and (kind != "series" or ("share_class", item.split("/")[0]) in new)
                ):
                    expected.append((filing_id, kind, item, "removed"))
    assert expected and values(
        find_corrected_items(Registry.open(spark, folder).filings),
        "filing_id",
        "kind",
        "item",
        "mark",
    ) == sorted(expected)


def corrected(registry_of, old, new):
    return registry_of(
        filings=[
            filing(1, 1, old),
            filing(2, 1, {"correction": {"correctedFilingId": 1}, **new}),
        ]
    ).filings


def test_diff_handles_deep_nesting_and_compares_numbers_by_value(registry_of):
    old = {"same": 1, "huge": 1e16, "flag": 1}
    new = {"flag": True, "huge": 10**16, "same": 1.0}
    for _ in range(20):
        old, new = {"x": old}, {"x": new}
    assert values(
        diff_corrections(corrected(registry_of, old, new)), "path", "change"
    ) == [("/filing" + "/x" * 20 + "/flag", "changed")]


def test_corrected_items_ignore_blank_values_and_list_order(registry_of):
    first_party = {"id": "1", "officer": {"middleName": "", "extra": None}}
    second_party = {"id": "2", "officer": {"lastName": "Elm"}}
    old = {
        "offices": {"registeredOffice": office(streetAddressAdditional="")},
        "parties": [first_party, second_party, {"id": "3"}, {}],
    }
    new = {
        "offices": {"registeredOffice": office()},
        "parties": [
            {**second_party, "count": 0},
            {"id": "1", "flag": False, "roles": [1]},
        ],
    }
    corrected_items_df = find_corrected_items(
        corrected(
            registry_of,
            {"incorporationApplication": old},
            {"incorporationApplication": new},
        )
    )
    assert values(corrected_items_df, "kind", "item", "mark") == [
        ("party", "2", "corrected"),
        ("party", "3", "removed"),
    ]
