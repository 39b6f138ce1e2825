"""Test director change replay against a sequential Python reference implementation."""

import random
from datetime import date, timedelta

import pytest

from cartulary import Registry
from cartulary.operators.replay import directors
from cartulary.operators.replay.directors import final_directors
from cartulary.plans.defaults import TODAY
from tests.support import at, to_multiset, filing, party, values, version, write_extract

ACTIONS = (
    [],
    ["appointed"],
    ["appointed"],
    ["ceased"],
    ["nameChanged"],
    ["addressChanged"],
    ["appointed", "nameChanged"],
    ["appointed", "ceased"],
)


def replay_director_changes_reference(
    roles: list[dict], changes: list[tuple[dict, list[dict]]]
) -> list[dict]:
    records = [
        {
            "origin": f"role:{role['id']}",
            "business_id": role["business_id"],
            "name": role["last_name"].upper(),
            "city": None,
            "cessation_date": None,
        }
        for role in roles
    ]
    for row, entries in sorted(
        changes, key=lambda change: (change[0]["effective_date"], change[0]["id"])
    ):
        business_id, is_roster = row["business_id"], row["legacy_event_id"] is not None
        for position, entry in enumerate(entries):
            officer = entry["officer"]
            actions = [] if is_roster else entry["actions"]
            cessation_date = entry["cessationDate"] and date.fromisoformat(
                entry["cessationDate"]
            )
            filed_values = {
                "name": officer["lastName"].strip().upper(),
                "city": entry["deliveryAddress"]["addressCity"],
                "cessation_date": cessation_date,
            }
            new_record = {
                "origin": f"filing:{row['id']}:{position}",
                "business_id": business_id,
                **filed_values,
            }
            if "appointed" in actions:
                records.append(new_record)
            lookup_name = (
                officer["prevLastName"].upper()
                if "nameChanged" in actions
                else filed_values["name"]
            )
            match = next(
                (
                    record
                    for record in get_active_directors(records, business_id)
                    if record["name"] == lookup_name
                ),
                None,
            )
            if match and (is_roster or set(actions) - {"appointed"}):
                match.update(filed_values)
            elif is_roster:
                records.append(new_record)
        listed_names = {
            entry["officer"]["lastName"].strip().upper() for entry in entries
        }
        for record in get_active_directors(records, business_id):
            if is_roster and listed_names and record["name"] not in listed_names:
                record["cessation_date"] = TODAY
    return records


def get_active_directors(records: list[dict], business_id: int) -> list[dict]:
    return [
        record
        for record in records
        if record["business_id"] == business_id and not record["cessation_date"]
    ]


@pytest.mark.parametrize("families, roster_share", [(1, 0.3), (12, 0.05)])
def test_final_directors_match_reference(
    either_spark, tmp_path, families, roster_share
):
    rng = random.Random(families)

    def random_name(family):
        return rng.choice(
            [
                f"Ash{family}",
                f"Elm{family}",
                f"oak{family}",
                f"Fir{family}" if family else "",
            ]
        )

    def random_entry():
        family = rng.randrange(families)
        return {
            "officer": {
                "lastName": f" {random_name(family)}",
                "prevLastName": random_name(family),
            },
            "deliveryAddress": {
                "addressCity": rng.choice([None, f"Town {rng.randrange(999)}"])
            },
            "cessationDate": rng.choice([None] * 5 + ["2022-01-31"]),
            "actions": rng.choice(ACTIONS),
        }

    business_ids = [1] * 8 + list(range(2, 12))
    roles = [
        version(
            role_id,
            1,
            business_id=rng.choice(business_ids),
            role="director",
            last_name=random_name(rng.randrange(families)),
        )
        for role_id in range(80)
    ]
    changes = []
    for filing_id in range(250):
        entries = [random_entry() for _ in range(rng.randrange(7))]
        row = filing(
            filing_id,
            rng.choice(business_ids),
            {"changeOfDirectors": {"directors": entries}},
            effective_date=at("2022-01-01") + timedelta(days=rng.randrange(40)),
            legacy_event_id=filing_id if rng.random() < roster_share else None,
        )
        changes.append((row, entries))
    registry = Registry.open(
        either_spark,
        write_extract(
            tmp_path, party_roles_version=roles, filings=[row for row, _ in changes]
        ),
    )
    assert to_multiset(
        final_directors(registry.filings, registry, TODAY)
    ) == to_multiset(replay_director_changes_reference(roles, changes))


def test_fold_receives_only_directors_named_in_filings(registry_of, monkeypatch):
    folded_origins = []
    original_fold = directors._fold
    monkeypatch.setattr(
        directors,
        "_fold",
        lambda events: folded_origins.extend(values(events, "origin"))
        or original_fold(events),
    )
    existing_directors = [(1, "Ash"), (1, "Elm"), (2, "Ash")]
    registry = registry_of(
        party_roles_version=[
            version(
                role_id, 1, business_id=business_id, role="director", last_name=name
            )
            for role_id, (business_id, name) in enumerate(existing_directors)
        ],
        filings=[
            filing(
                7,
                1,
                {"changeOfDirectors": {"directors": [party("Ash")]}},
                legacy_event_id=1,
            )
        ],
    )
    actual = values(
        final_directors(registry.filings, registry, TODAY), "origin", "cessation_date"
    )
    assert actual == [("role:0", None), ("role:1", TODAY), ("role:2", None)]
    assert folded_origins == ["filing:7:0", "role:0"]
