"""Tests for model accuracy on held-out data and robustness to edge cases and sparse input."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reportlift.models.bindings import suggest_bindings
from reportlift.models.click_rates import predict_held_out_click_rates
from reportlift.models.holdout import is_held_out
from reportlift.models.outcomes import predict_outcomes
from reportlift.models.rollout import forecast_rollout
from reportlift.models.rpm import impute_rpm
from reportlift.models.segments import cluster_sites
from reportlift.plans import models
from reportlift.schema import ARMS
from reportlift.sources.tables import read_reports
from tests.support import plain_statistics as plain
from tests.support.builders import (
    HEADER,
    NOW,
    make_df,
    numbered_lines,
    report_row,
    reports,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_tuples
from tests.support.samples import report_rows, sample_dir, table_rows


def training_rows(data_dir):
    return [
        row
        for row in report_rows(data_dir)
        if row["date"] is None or row["date"].day % 5
    ]


def ratio(rows, numerator, denominator):
    valid_rows = [
        row for row in rows if (row[numerator] or 0) > 0 and (row[denominator] or 0) > 0
    ]
    return sum(plain.non_null_values(valid_rows, numerator)) / sum(
        plain.non_null_values(valid_rows, denominator)
    )


def scale_column(df, condition, column, factor):
    scaled = (col(column) * factor).cast(df.schema[column].dataType)
    return df.withColumn(column, when(condition, scaled).otherwise(col(column)))


def test_ctr_model_beats_pooled_baseline_on_held_out_days(spark):
    held_out = models.learn_click_rates(spark, sample_dir("sf0.01")).toPandas()

    def weighted_squared_error(predicted):
        return (
            held_out.imps * (predicted - 100 * held_out.clicks / held_out.imps) ** 2
        ).sum()

    assert (
        weighted_squared_error(held_out.predicted_ctr)
        < weighted_squared_error(
            100 * ratio(training_rows(sample_dir("sf0.01")), "clicks", "imps")
        )
        / 4
    )


def test_held_out_clicks_do_not_leak_into_ctr_predictions(spark, data_dir):
    reports_df = read_reports(spark, data_dir)
    predictions = collect_rows(predict_held_out_click_rates(reports_df).drop("clicks"))
    assert all(0 <= row["predicted_ctr"] <= 100 for row in predictions)
    zeroed_clicks_df = scale_column(
        reports_df,
        is_held_out() & reports_df.clicks.between(0, reports_df.imps),
        "clicks",
        0,
    )
    assert_same_rows(
        predict_held_out_click_rates(zeroed_clicks_df).drop("clicks"), predictions
    )


def test_imputed_rpm_beats_pooled_baseline_on_held_out_days(spark):
    held_out = (
        models.impute_missing_rpm(spark, sample_dir("sf0.01"))
        .filter("role = 'held_out'")
        .toPandas()
    )
    baseline_rpm = held_out.cpm * ratio(
        training_rows(sample_dir("sf0.01")), "rpm", "cpm"
    )
    assert (
        abs(held_out.predicted_rpm - held_out.rpm).mean()
        < abs(baseline_rpm - held_out.rpm).mean() / 3
    )


def test_imputes_all_missing_rpm_without_holdout_leakage(spark, data_dir):
    reports_df = read_reports(spark, data_dir)
    predictions = collect_rows(impute_rpm(reports_df).drop("rpm"))
    missing = [
        row for row in report_rows(data_dir) if (row["cpm"] or 0) > 0 and not row["rpm"]
    ]
    assert sum(row["role"] == "missing" for row in predictions) == len(missing)
    assert all(0 < row["predicted_rpm"] < np.inf for row in predictions)
    assert_same_rows(
        impute_rpm(scale_column(reports_df, is_held_out(), "rpm", 9)).drop("rpm"),
        predictions,
    )


def test_first_week_data_predicts_flagged_outcome(spark):
    scored = models.predict_test_outcome(spark, sample_dir("sf0.1")).toPandas()
    assert plain.area_under_curve(scored.probability, scored.flagged) > 0.8


def test_data_after_first_week_does_not_leak_into_prediction(spark, data_dir):
    start = date(2030, 1, 1)
    new_test_rows = [
        report_row(f"E/new/{arm}", date=start + timedelta(day))
        for arm in ARMS
        for day in range(9)
    ]
    reports_df = read_reports(spark, data_dir).unionByName(
        reports(spark, new_test_rows)
    )
    after_first_week = (reports_df.date >= start + timedelta(7)) & (
        reports_df.debug == "E/new/active"
    )
    baseline, perturbed = (
        predict_outcomes(
            scale_column(reports_df, after_first_week, "cpm", factor), start
        ).first()
        for factor in (1, 9)
    )
    assert (baseline.flagged, perturbed.flagged) == (False, True)
    assert perturbed.probability == pytest.approx(baseline.probability)


def test_probability_defaults_to_half_without_training_data(spark):
    reports_df = reports(spark, [report_row(), report_row("E/t/active")])
    assert collect_tuples(
        predict_outcomes(reports_df, date(2020, 1, 1)), "test_key", "probability"
    ) == [("E/t", 0.5)]


def test_site_clusters_have_near_optimal_kmeans_cost(spark):
    sites = models.cluster_sites(spark, sample_dir("sf0.01")).toPandas()
    points = np.log(sites[["mean_imps", "ctr", "ecpm"]].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[sites.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == sites.cluster
        )
        >= 0.97
    )
    assert (
        (points - centroids[sites.cluster]) ** 2
    ).sum() <= 1.1 * plain.best_kmeans_cost(points, 5)


@pytest.mark.parametrize("different_sites", [1, 2, 5])
def test_up_to_k_distinct_site_profiles_get_separate_clusters(spark, different_sites):
    revenues = [1.0] * 40 + [1 + 1e-4 * 10**i for i in range(1, different_sites)]
    rows = [
        report_row(site=f"site {i}", revenue=revenue)
        for i, revenue in enumerate(revenues)
    ]
    assert (
        len(set(collect_tuples(cluster_sites(reports(spark, rows)), "cluster")))
        == different_sites
    )


def test_constant_lift_forecast_is_exact_despite_duplicates_and_skewed_site_mix(spark):
    # The active arm earns 25% more per impression on both sites, but most of its traffic is on the low-eCPM site.
    site_metrics = [("default", "dear", 18_000, 72.0), ("active", "dear", 2_000, 10.0)]
    site_metrics += [
        ("default", "cheap", 4_000, 4.0),
        ("active", "cheap", 16_000, 20.0),
    ]
    rows = [
        report_row(
            f"{key}/{arm}",
            date=NOW.date() - timedelta(age),
            site=site,
            imps=imps,
            revenue=revenue,
        )
        for key, ages in {"running": range(-3, 20), "stopped": range(15, 25)}.items()
        for age in ages
        for arm, site, imps, revenue in site_metrics
    ]
    duplicates = [row | {"ingest_timestamp": NOW + timedelta(1)} for row in rows[:40]]
    forecast_df = forecast_rollout(
        reports(spark, rows + duplicates), NOW.date(), weeks=2
    )
    weeks = [
        {"week": 1, "week_start": date(2024, 2, 1), "cumulative_gain": 175.0},
        {"week": 2, "week_start": date(2024, 2, 8), "cumulative_gain": 350.0},
    ]
    metrics = {
        "observed_days": 19,
        "lift_pct": 25.0,
        "default_revenue": 700.0,
        "active_revenue": 875.0,
    }
    gains = dict.fromkeys(("rollout_gain", "gain_low", "gain_high"), 175.0)
    key = {"report_type": "Media", "test_key": "running"}
    assert_same_rows(forecast_df, [key | week | metrics | gains for week in weeks])


def test_forecast_applies_historical_revenue_decay_to_new_test(spark):
    rng = np.random.default_rng(3)
    test_ages = {"young": 7} | {f"earlier {i}": 21 for i in range(150)}
    rows = [
        report_row(f"{key}/{arm}", date=NOW.date() + timedelta(day - age))
        | {"revenue": (200 if day < 7 else 100) * lift * rng.normal(1, 0.03)}
        for key, age in test_ages.items()
        for day in range(14)
        for arm, lift in (("default", 1), ("active", 1.1))
    ]
    (forecast,) = forecast_rollout(reports(spark, rows), NOW.date(), weeks=1).collect()
    assert (forecast.default_revenue, forecast.active_revenue) == pytest.approx(
        (1_400, 1_540), rel=0.04
    )
    assert 0 < forecast.gain_low < 0.1 * forecast.default_revenue < forecast.gain_high


def weekly_revenue(arms, week_start):
    """Return a test's revenue for one week, using only the latest load for each date, tag and site."""
    rows = [
        row
        for arm in arms
        for row in arm
        if row["date"] and 0 <= (row["date"] - week_start).days < 7
    ]
    total = 0.0
    for group_rows in plain.group_by(
        rows, lambda row: (row["date"], row["debug"], row["site"])
    ).values():
        loads = plain.group_by(group_rows, lambda row: row["ingest_timestamp"])
        total += sum(plain.non_null_values(loads[max(loads)], "revenue"))
    return total


def test_forecast_beats_naive_baseline_on_held_out_week(spark):
    as_of = date(2024, 1, 18)
    sample_path = sample_dir("sf0.1")
    arms_by_test = plain.paired_arms(report_rows(sample_path))
    forecast_error = naive_error = 0.0
    for row in collect_rows(
        models.forecast_rollout_revenue(spark, sample_path, as_of).filter("week = 1")
    ):
        arms = arms_by_test[row["report_type"], row["test_key"]]
        actual = weekly_revenue(arms, as_of)
        forecast_error += abs(
            (row["default_revenue"] + row["active_revenue"]) / 2 - actual
        )
        naive_error += abs(weekly_revenue(arms, as_of - timedelta(7)) - actual)
    assert forecast_error < naive_error


def test_edge_case_forecasts_are_finite_with_ordered_bounds(spark, data_dir):
    forecast = models.forecast_rollout_revenue(spark, data_dir).toPandas()
    assert set(forecast.groupby(["report_type", "test_key"]).size()) == {4}
    assert (
        forecast[["default_revenue", "active_revenue"]]
        .map(lambda revenue: 0 <= revenue < np.inf)
        .all(axis=None)
    )
    assert not (
        (forecast.gain_low > forecast.rollout_gain)
        | (forecast.rollout_gain > forecast.gain_high)
    ).any()


def test_infers_bindings_for_renamed_and_swapped_columns_from_values(spark, data_dir):
    edge_case_lines = [
        line for line in table_rows(data_dir, "report_lines") if line["file_id"] < 100
    ]
    lines = table_rows(sample_dir("sf0.01"), "report_lines")
    standard_file_ids = [
        line["file_id"]
        for line in lines
        if line["line"] == HEADER and line["line_no"] == 0
    ]
    changed_ids = standard_file_ids[::3]
    unchanged_ids = standard_file_ids[1::3]
    misleading_header = "When,Debug,Size,Site,Kind,Impressions,Taps,CTR,RPM,CPM,Revenue"
    header_overrides = {
        (file_id, 0): {"line": misleading_header} for file_id in changed_ids
    }
    lines = [
        line | header_overrides.get((line["file_id"], line["line_no"]), {})
        for line in lines
    ]

    suggestions = collect_rows(
        suggest_bindings(make_df(spark, "report_lines", lines + edge_case_lines))
    )
    columns = ("file_id", "field", "suggested_position", "problem", "restores_load")
    actual = set(
        collect_tuples(
            [
                row
                for row in suggestions
                if row["file_id"] in changed_ids + unchanged_ids
            ],
            *columns,
        )
    )
    expected = {
        (
            file_id,
            field,
            position,
            "wrongly_bound" if field in ("site", "size") else "unbound",
            field == "imps",
        )
        for file_id in changed_ids
        for field, position in {
            "date": 0,
            "site": 2,
            "size": 3,
            "format": 4,
            "imps": 5,
            "clicks": 6,
        }.items()
    }
    assert len(actual & expected) >= 0.85 * len(expected)
    assert len(actual - expected) <= 0.03 * len(expected)


def test_cpm_column_is_disambiguated_by_consistency_with_revenue(spark):
    records = [
        f"E/t/active,{2000 * n},2.{n}5,2.{n}5,2.50,{5 * n}.00" for n in range(1, 5)
    ]
    report_lines = numbered_lines({1: ["Debug,Imps.,eCPM,RPM,CPM,Revenue", *records]})
    lines = table_rows(sample_dir("sf0.01"), "report_lines") + report_lines
    suggestions_df = suggest_bindings(make_df(spark, "report_lines", lines)).filter(
        "file_id = 1"
    )
    assert collect_tuples(
        suggestions_df, "field", "bound_column", "suggested_column"
    ) == [("cpm", "eCPM", "CPM")]


def test_forecast_estimates_lift_over_full_history(spark):
    rows = [
        report_row(f"long/{arm}", date=NOW.date() - timedelta(age), revenue=revenue)
        for age in range(1, 397)
        for arm, revenue in (
            ("default", 100.0),
            ("active", 90.0 if age <= 99 else 110.0),
        )
    ]
    (forecast,) = forecast_rollout(reports(spark, rows), NOW.date(), weeks=1).collect()
    assert (forecast.observed_days, forecast.lift_pct) == pytest.approx((396, 5))


def test_suggests_sparse_renamed_column_and_ignores_cells_without_header(spark):
    records = ["E/t/active,20000,"] * 20 + [
        f"E/t/active,20000,2024-01-1{day},300x250" for day in range(3)
    ]
    lines = table_rows(sample_dir("sf0.01"), "report_lines") + numbered_lines(
        {1: ["Debug,Imps.,When", *records]}
    )
    suggestions_df = suggest_bindings(make_df(spark, "report_lines", lines)).filter(
        "file_id = 1"
    )
    assert collect_tuples(suggestions_df, "field", "suggested_column") == [
        ("date", "When")
    ]
