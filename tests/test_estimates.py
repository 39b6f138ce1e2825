"""Test approximate aggregates against exact values, and model predictions against holdout labels."""

from collections import defaultdict
from datetime import date
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from cartulary import Registry
from cartulary.codes import LOCAL_TIMEZONE
from cartulary.operators import predictions, reports
from cartulary.operators.primitives.frames import extend
from tests.support import at, get_extract_dir, rows, values

CUTOFF_DATES = date(2020, 7, 2), date(2021, 7, 2)


@pytest.fixture(scope="module")
def registry(spark):
    return Registry.open(spark, get_extract_dir("sf0.1"))


def test_percentiles_are_observed_values_within_rank_tolerance(registry):
    processing_times = defaultdict(list)
    for row in rows(registry.filings.where("status = 'COMPLETED'").drop("filing_json")):
        paid_at = row["payment_completion_date"]
        completed_at = row["completion_date"]
        if paid_at and completed_at:
            processing_times[row["filing_type"], completed_at.year].append(
                (
                    completed_at - max(paid_at, row["effective_date"] or paid_at)
                ).total_seconds()
            )
    actual = rows(reports.compute_processing_time_percentiles(registry.filings))
    assert len(actual) == len(processing_times)
    for row in actual:
        group = np.array(processing_times[row["filing_type"], row["completion_year"]])
        assert (row["filings"], row["over_one_hour"]) == (
            len(group),
            (group > 3600).sum(),
        )
        for quantile, value in (
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ):
            assert value in group
            assert (group <= value).mean() >= quantile - 0.005 and (
                group < value
            ).mean() <= quantile + 0.005


def test_distinct_filer_estimates_are_within_five_percent(registry):
    filings_by_period = defaultdict(list)
    for row in rows(
        registry.filings.where(
            "status IN ('COMPLETED', 'PAID') AND filing_date IS NOT NULL"
        ).drop("filing_json")
    ):
        month = f"{row['filing_date'].astimezone(ZoneInfo(LOCAL_TIMEZONE)):%Y-%m}"
        for period in (month, month[:4], "all"):
            filings_by_period[period].append(row)
    actual = rows(reports.estimate_monthly_distinct_filers(registry.filings))
    assert {row["period"]: row["filings"] for row in actual} == {
        period: len(group) for period, group in filings_by_period.items()
    }
    for row in actual:
        for estimate_col, id_col in (
            ("businesses", "business_id"),
            ("submitters", "submitter_id"),
        ):
            exact_count = len(
                {filing_row[id_col] for filing_row in filings_by_period[row["period"]]}
                - {None}
            )
            assert abs(row[estimate_col] - exact_count) <= max(2, 0.05 * exact_count)


def test_suggested_codes_meet_accuracy_threshold_and_ignore_case_and_holdout_labels(
    registry,
):
    suggestions = rows(predictions.suggest_industry_codes(registry))
    holdout_rows = [row for row in suggestions if row["split"] == "holdout"]
    assert len(holdout_rows) >= 100
    assert (
        np.mean([row["suggested_code"] == row["true_code"] for row in holdout_rows])
        >= 0.55
    )
    assert all(0 < row["confidence"] <= 1 for row in suggestions)

    relabel_expr = f"IF(record_id % {predictions.HOLDOUT_MODULUS} = 0, '{holdout_rows[0]['true_code']}', naics_code)"
    perturbed_df = extend(
        registry.legacy_records, naics_code=relabel_expr, text_value="upper(text_value)"
    )
    rerun_df = predictions.suggest_industry_codes(
        registry.replacing(legacy_records=perturbed_df)
    )
    assert dict(values(rerun_df, "record_id", "suggested_code")) == {
        row["record_id"]: row["suggested_code"] for row in suggestions
    }


def test_out_of_vocabulary_description_gets_low_confidence_code(registry, registry_of):
    descriptions = ["qqq zzz", "[NAICS-123456]", " "]
    oov_registry = registry_of(
        legacy_records=[
            {"record_id": record_id, "kind": "description", "text_value": text}
            for record_id, text in enumerate(descriptions)
        ]
    )
    suggestions = rows(
        predictions.suggest_industry_codes(
            oov_registry.replacing(industry_codes=registry.industry_codes)
        )
    )
    assert len(suggestions) == len(descriptions)
    assert all(row["suggested_code"] and row["confidence"] < 0.1 for row in suggestions)


def area_under_curve(scored_rows, score_col):
    positive_scores, negative_scores = (
        np.array([row[score_col] for row in scored_rows if row["missed"] == label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_risk_auc_is_comparable_to_inactivity_baseline_without_future_leakage(registry):
    scored_rows = rows(predictions.predict_missed_report_risk(registry, *CUTOFF_DATES))
    assert area_under_curve(scored_rows, "risk") > max(
        0.5, area_under_curve(scored_rows, "silent_days") - 0.03
    )

    pre_cutoff_registry = registry.replacing(
        filings=registry.filings.where(f"filing_date < DATE '{CUTOFF_DATES[1]}'")
    )
    risks = dict(
        values(
            predictions.predict_missed_report_risk(pre_cutoff_registry, *CUTOFF_DATES),
            "business_id",
            "risk",
        )
    )
    assert risks == pytest.approx(
        {row["business_id"]: row["risk"] for row in scored_rows}
    )


def test_risk_prediction_handles_empty_training_set(registry_of):
    registry_without_history = registry_of(
        businesses=[
            {"id": 1, "legal_type": "CP", "founding_date": at("2021-07-01T23:00")},
            {"id": 2, "legal_type": "CP"},
        ]
    )
    [row] = rows(
        predictions.predict_missed_report_risk(registry_without_history, *CUTOFF_DATES)
    )
    assert (row["silent_days"], row["missed"]) == (1, True) and 0 < row["risk"] < 1
