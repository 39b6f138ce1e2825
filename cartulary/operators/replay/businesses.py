"""Apply a batch of filings to the business rows.

Each filing either updates a column or leaves it unchanged, so the state after each filing is computed
by forward-filling updates. Updates are wrapped in a struct to distinguish "set to null" from "unchanged".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import INSERT, UPDATE
from cartulary.functions.columns import ColumnOrName, named, make_struct
from cartulary.functions.documents import (
    INDUSTRY_SCHEMA,
    ordered_legal_filing_keys,
    with_bodies,
)
from cartulary.functions.names import numbered_name
from cartulary.functions.strict_json import DATE, NON_EMPTY_STRING, BOOLEAN
from cartulary.operators.primitives.frames import extend, max_across_frames
from cartulary.operators.primitives.ordered import (
    SlicedWindow,
    latest,
    with_global_row_number,
    previous_non_null,
    running_count,
)

APPLY_ORDER = ("effective_date", "filing_id")

# Legal filings that rename a business only when they specify a name, in reverse apply order (highest precedence first).
NAME_CHANGE_FILINGS = (
    "incorporationApplication",
    "changeOfRegistration",
    "changeOfName",
    "conversion",
)

_NAICS_PATH = "bodies['changeOfRegistration'].business.naics"
_EFFECTS_SCHEMA = {
    "nameRequest": {"legalName": NON_EMPTY_STRING, "nrNumber": NON_EMPTY_STRING},
    "legalName": NON_EMPTY_STRING,
    "business": {"legalType": NON_EMPTY_STRING, **INDUSTRY_SCHEMA},
    "annualReportDate": DATE,
    "annualGeneralMeetingDate": DATE,
    "hasProvisions": BOOLEAN,
    "dissolutionType": NON_EMPTY_STRING,
    "directors": [{}],
}


def parse_filing_effects(batch: DataFrame) -> DataFrame:
    """Parse each filing's ``legal_filings`` and the fields of their ``bodies`` that affect a business row."""
    return with_bodies(batch, _EFFECTS_SCHEMA).select(
        *named(filing_id="id", legal_filings=ordered_legal_filing_keys()),
        "business_id",
        "effective_date",
        "bodies",
    )


def get_max_transaction_id(*tables: DataFrame) -> int:
    """Return the maximum transaction id across the tables."""
    return max_across_frames(*(table.select("transaction_id") for table in tables))


def assign_transaction_ids(effects: DataFrame, last_transaction_id: int) -> DataFrame:
    """Assign each filing a sequential ``transaction_id`` in apply order."""
    return with_global_row_number(
        effects, "transaction_id", APPLY_ORDER, last_transaction_id
    )


def compute_business_states(effects: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each stored business's state after each filing, with prior values in ``before`` and ``naics_before``."""
    window = SlicedWindow(effects, ["business_id"], APPLY_ORDER)
    states = effects.join(
        businesses.drop("comments").withColumnRenamed("id", "business_id"),
        "business_id",
    )
    states = extend(
        states,
        stored="struct(legal_name, legal_type, state)",
        report="bodies['annualReport']",
    )

    # Compute these first: the legal type determines which date an annual report records, and the previous
    # NAICS code is needed to detect an industry change.
    altered_type = latest("bodies['alteration'].business.legalType")
    states = window.scan(
        states,
        altered_type=altered_type,
        naics_before=previous_non_null(f"{_NAICS_PATH}.naicsCode"),
    )
    states = extend(
        states,
        legal_type="nvl(altered_type, legal_type)",
        naics_before="nvl(naics_before, naics_code)",
    )
    column_updates = _build_column_updates()
    states = window.scan(
        states,
        reports=running_count("report.annualReportDate IS NOT NULL"),
        **{f"set_{name}": latest(update) for name, update in column_updates.items()},
    )
    states = extend(
        states,
        last_ar_year="IF(reports = 0, last_ar_year, try_add(nvl(last_ar_year, year(founding_date)), int(reports)))",
        **{
            name: f"IF(set_{name} IS NULL, {name}, set_{name}.value)"
            for name in column_updates
        },
    )
    states = window.scan(
        states, before=previous_non_null("struct(legal_name, legal_type, state)")
    )
    output_cols = [*effects.columns, *businesses.drop("id", "comments").columns]
    return states.selectExpr(
        *output_cols, "naics_before", "coalesce(before, stored) AS before"
    )


def to_version_changes(
    states: DataFrame, columns: Sequence[str], is_new: str = "false"
) -> DataFrame:
    """Convert business states to change records for a version table with the given columns."""
    changes = extend(
        states, id="business_id", operation_type=f"IF({is_new}, {INSERT}, {UPDATE})"
    )
    return changes.select(*(name for name in columns if name != "end_transaction_id"))


def _update_when(condition: str, value: ColumnOrName) -> Column:
    return F.when(F.expr(condition), make_struct(value=value))


def _build_column_updates() -> dict[str, Column]:
    """Build the per-filing update expression for each business column."""
    requested_names = ", ".join(
        f"bodies['{key}'].nameRequest.legalName, bodies['{key}'].legalName"
        for key in NAME_CHANGE_FILINGS
    )
    new_name = F.coalesce(
        F.expr(
            f"coalesce({requested_names}, bodies['alteration'].nameRequest.legalName)"
        ),
        numbered_name("identifier"),
    )
    naics_changed = f"{_NAICS_PATH}.naicsCode IS NOT NULL AND NOT {_NAICS_PATH}.naicsCode <=> naics_before"
    report_date = "coalesce(IF(legal_type = 'CP', report.annualGeneralMeetingDate, NULL), report.annualReportDate)"
    return {
        "legal_name": _update_when(
            f"coalesce({requested_names}) IS NOT NULL OR bodies['alteration'].nameRequest IS NOT NULL",
            new_name,
        ),
        "state": _update_when("bodies['dissolution'] IS NOT NULL", "'HISTORICAL'"),
        "dissolution_date": _update_when(
            "bodies['dissolution'] IS NOT NULL", "effective_date"
        ),
        "last_ar_date": _update_when(
            "report.annualReportDate IS NOT NULL", f"timestamp({report_date})"
        ),
        "last_coa_date": _update_when(
            "bodies['changeOfAddress'] IS NOT NULL", "effective_date"
        ),
        "last_cod_date": _update_when(
            "array_size(bodies['changeOfDirectors'].directors) > 0", "effective_date"
        ),
        "restriction_ind": _update_when(
            "bodies['transition'] IS NOT NULL",
            "bodies['transition'].hasProvisions IS TRUE",
        ),
        "naics_code": _update_when(naics_changed, f"{_NAICS_PATH}.naicsCode"),
        "naics_description": _update_when(
            naics_changed, f"{_NAICS_PATH}.naicsDescription"
        ),
    }
