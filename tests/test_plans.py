"""Physical plan tests for predicate pushdown, column pruning, join strategy and single-pass JSON parsing."""

import re

import pytest

from cartulary import Registry
from cartulary.operators import reports
from cartulary.plans import get_query_catalogue
from cartulary.plans.defaults import TODAY
from cartulary.session import configure
from tests.support import get_extract_dir


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query) -> str:
        query(session, get_extract_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "industry_search",
        "previous_completed_filing",
        "company_snapshot",
        "party_roster",
        "standing_by_month",
        "registrar_at_filing",
        "allowed_filings",
    ],
)
def test_range_and_search_joins_are_equi_joins(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        plan_of(get_query_catalogue()[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "todo_list",
        "filing_ledger",
        "filing_headers",
        "business_profile",
        "business_as_of_filing",
        "filing_outputs",
    ],
)
def test_filing_json_column_is_pruned_when_unused(plan_of, name):
    assert "filing_json" not in plan_of(get_query_catalogue()[name])


@pytest.mark.parametrize(
    "name",
    [
        "check_offices",
        "check_incorporations",
        "check_share_structures",
        "check_dissolutions",
        "check_orders",
    ],
)
def test_rule_set_parses_json_once_and_does_not_shuffle(plan_of, name):
    plan = plan_of(get_query_catalogue()[name])
    assert plan.count("from_json(") == 1
    assert "IsNull(transaction_id)" in plan and "Exchange" not in plan


def test_local_date_filter_is_pushed_down_as_timestamp_range(plan_of):
    plan = plan_of(
        lambda spark, extract_dir: reports.build_monthly_coop_report(
            Registry.open(spark, extract_dir), TODAY
        )
    )
    assert (
        "GreaterThanOrEqual(completion_date" in plan
        and "LessThan(completion_date" in plan
    )
