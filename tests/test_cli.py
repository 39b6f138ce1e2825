"""Tests for the command-line interface."""

import pytest

from cartulary import Store, cli
from tests.support import at, filing, values, write_extract


def test_consecutive_commands_share_store_state(spark, new_folder):
    businesses = [{"id": business_id, "state": "ACTIVE"} for business_id in (1, 2)]
    input_dir = write_extract(
        new_folder(), businesses=businesses, filings=[filing(1, 1, {"dissolution": {}})]
    )
    output_dir = str(new_folder())
    cli.main(
        [
            "apply-filings",
            "--input",
            input_dir,
            "--output",
            output_dir,
            "--now",
            "2022-06-01T05:00-07:00",
        ]
    )
    assert values(Store(spark, output_dir).read("filings"), "completion_date") == [
        at("2022-06-01T12:00")
    ]

    cli.main(
        [
            "purge-businesses",
            "--output",
            output_dir,
            "--businesses",
            "state = 'HISTORICAL'",
        ]
    )
    cli.main(["save-query", "--output", output_dir, "--name", "business_standing"])
    store = Store(spark, output_dir)
    assert values(store.read("businesses"), "id") == [2]
    assert values(store.read("business_standing"), "business_id") == [2]


@pytest.mark.parametrize(
    "arguments",
    [
        ["apply-filings", "--output", "x"],
        ["publish-gazette", "--output", "x", "--today", "soon"],
        [],
    ],
)
def test_rejects_missing_or_malformed_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)
