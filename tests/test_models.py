"""Test models against NumPy reference implementations and evaluate forecasts on holdout days."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FACILITIES,
    write_input_files,
    assert_same_rows,
    make_df,
    load_sql,
    reading,
    collect_rows,
    run_sql,
    values,
)
from wattlake.models import baseline, daily_demand, load_shapes, sla_risk
from wattlake.plans import forecasts
from wattlake.plans.views import Views
from wattlake.scratch import materialize
from wattlake.sources.lakehouse import Lakehouse


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def compute_clipped_baselines(data_dir):
    silver_rows = run_sql(load_sql("energy_silver"), data_dir)
    for key, rows in group_by(silver_rows, *baseline.GROUP_KEY).items():
        inliers = np.array([row["energy_demand_mwh"] for row in rows])
        rounds = 0
        while (
            len(inliers) > 1
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers, rounds = inliers[~is_outlier], rounds + 1
        yield dict(zip(baseline.GROUP_KEY, key, strict=True)) | {
            "readings": len(rows),
            "kept": len(inliers),
            "rounds": rounds,
            "baseline_mwh": float(inliers.mean()),
            "baseline_std_mwh": (
                float(inliers.std(ddof=1)) if len(inliers) > 1 else None
            ),
        }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_robust_baselines_match_iterative_sigma_clipping(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result = forecasts.demand_robust_baseline(spark, data_dir)
    assert_same_rows(collect_rows(result), list(compute_clipped_baselines(data_dir)))


def test_nested_outliers_are_clipped_equally_for_aligned_and_unaligned_hours(
    spark, tmp_path
):
    demands = [0.1] * 40 + [10.0**power for power in (2, 4, 6, 8)]
    mondays = [
        datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(len(demands))
    ]
    rows = [
        reading(
            2 * n + minute,
            f"{monday:%Y-%m-%d}T00:0{minute}",
            mwh,
            eia_region=f"R{minute}",
        )
        for n, (monday, mwh) in enumerate(zip(mondays, demands, strict=True))
        for minute in (0, 1)
    ]
    data_dir = write_input_files(tmp_path, facilities=FACILITIES, energy_readings=rows)
    result = collect_rows(forecasts.demand_robust_baseline(spark, data_dir))
    assert [(row["kept"], row["rounds"]) for row in result] == [(40, 4)] * 2
    assert_same_rows(result, list(compute_clipped_baselines(data_dir)))


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_pue_models_match_numpy(request, spark, data):
    data_dir = request.getfixturevalue(data)
    measures = (
        "server_utilization_pct",
        "cooling_temp_celsius",
        "cooling_efficiency_pue",
    )
    complete_rows = [
        row
        for row in run_sql(load_sql("capacity_silver"), data_dir)
        if None not in [row[name] for name in ("facility_region", *measures)]
    ]
    expected = []
    for (facility,), rows in group_by(complete_rows, "facility_id").items():
        points = np.array([[1, *[row[name] for name in measures]] for row in rows])
        if len(rows) >= 30:
            coefficients, [rss], *_ = np.linalg.lstsq(points[:, :3], points[:, 3])
            names = (
                "intercept",
                "utilization_slope",
                "temperature_slope",
                "rmse",
                "r_squared",
            )
            variance = rss / len(rows)
            stats = map(
                float, [*coefficients, variance**0.5, 1 - variance / points[:, 3].var()]
            )
            fit = dict(zip(names, stats, strict=True))
            expected.append({"facility_id": facility, "samples": len(rows)} | fit)
    assert expected
    assert_same_rows(
        collect_rows(forecasts.facility_pue_model(spark, data_dir)), expected
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_backtest_matches_numpy_refit(request, spark, data):
    data_dir = request.getfixturevalue(data)
    features = run_sql(load_sql("ml_features"), data_dir)
    keys = {(row["facility_id"], row["date"]) for row in features}
    one_day = timedelta(days=1)
    examples = [
        row
        for row in features
        if row["demand_rolling_7d_avg"] > 0
        and (row["facility_id"], row["date"] + one_day) in keys
    ]
    dates, rolling_avg, total, target = (
        np.array([row[name] for row in examples])
        for name in (
            "date",
            "demand_rolling_7d_avg",
            "total_energy_mwh",
            "target_next_day_demand_mwh",
        )
    )
    weekend_flags = [
        [day.weekday() >= 5, (day + one_day).weekday() >= 5] for day in dates
    ]
    design_matrix = np.c_[np.ones(len(dates)), total / rolling_avg, weekend_flags]

    expected = []
    for origin in {
        day for day in dates if 1 <= (max(day for _, day in keys) - day).days <= 7
    }:
        train, test = dates < origin, dates == origin
        coefficients, _, rank, _ = np.linalg.lstsq(
            design_matrix[train], (target / rolling_avg)[train]
        )
        predictions = {
            "last_day": total,
            "rolling_mean": rolling_avg,
            "regression": rolling_avg * (design_matrix @ coefficients),
        }
        for model, forecast in predictions.items():
            errors = (forecast - target)[test]
            is_fitted = model != "regression" or rank == 4
            expected.append(
                {
                    "origin_date": origin,
                    "model": model,
                    "train_rows": int(train.sum()),
                    "test_rows": int(test.sum()),
                    "mae_mwh": float(abs(errors).mean()) if is_fitted else None,
                    "rmse_mwh": float((errors**2).mean() ** 0.5) if is_fitted else None,
                }
            )
    assert expected
    assert_same_rows(
        collect_rows(forecasts.demand_forecast_backtest(spark, data_dir)), expected
    )


def test_load_shape_clusters_reach_good_reproducible_local_optimum(
    spark, larger_sample_dir, tmp_path
):
    rows_by_day = group_by(
        run_sql(load_sql("energy_silver"), larger_sample_dir), *load_shapes.DAY_KEY
    )
    curves = {}
    for key, rows in rows_by_day.items():
        by_hour = sorted(
            (row["measurement_hour"], row["energy_demand_mwh"]) for row in rows
        )
        hours, demands = zip(*by_hour, strict=True)
        if key[1] is not None and hours == tuple(range(24)) and max(demands) > 0:
            curves[key] = np.array(demands) / max(demands)

    assignments = collect_rows(
        forecasts.load_shape_clusters(spark, larger_sample_dir, output_dir=tmp_path)
    )
    assert len(assignments) == len(curves)
    shapes = np.array(
        [
            curves[tuple(row[name] for name in load_shapes.DAY_KEY)]
            for row in assignments
        ]
    )
    labels = np.array([row["cluster"] for row in assignments])
    sizes = np.bincount(labels).tolist()
    centroids = np.array(
        [shapes[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]

    assert sizes == sorted(sizes, reverse=True)
    assert [row["cluster_size"] for row in assignments] == [
        sizes[label] for label in labels
    ]
    assert [row["squared_distance"] for row in assignments] == pytest.approx(
        assigned_distances
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert assigned_distances.sum() <= 0.6 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    stored = values(
        Lakehouse(spark, tmp_path).table("load_shapes").read(), "cluster", "mean_shape"
    )
    assert np.allclose([shape for _, shape in stored], centroids)
    assert_same_rows(
        collect_rows(forecasts.load_shape_clusters(spark, larger_sample_dir)),
        assignments,
    )


@pytest.mark.parametrize(
    "levels", [[0.5] * 9, [0.5] * 9 + [0.1], [0.5] * 60 + [0.1, 0.9, 0.500001]]
)
def test_cluster_count_drops_only_with_too_few_distinct_shapes(spark, levels):
    rows = [
        ("A-1", f"R{n}", date(2025, 3, 1), 1.0, [1.0] + [x] * 23)
        for n, x in enumerate(levels)
    ]
    key_schema = "facility_id string, source_region string, measurement_date date"
    shapes = make_df(
        spark, f"{key_schema}, peak_demand_mwh double, shape array<double>", rows
    )
    assignments, _ = load_shapes.cluster_shapes(shapes)
    assert set(values(assignments, "cluster")) == set(range(len(set(levels))))


def test_demand_forecast_beats_naive_baseline_on_holdout(
    spark, larger_sample_dir, tmp_path
):
    forecast = collect_rows(
        forecasts.next_day_demand_forecast(
            spark, larger_sample_dir, output_dir=tmp_path
        )
    )
    features = run_sql(load_sql("ml_features"), larger_sample_dir)
    cutoff = max(row["date"] for row in features) - timedelta(days=7)
    assert len(forecast) == sum(row["date"] >= cutoff for row in features)
    assert all(row["predicted_mwh"] >= 0 for row in forecast)

    def median_relative_error(column):
        return np.median(
            [
                abs(row[column] / row["actual_mwh"] - 1)
                for row in forecast
                if row["actual_mwh"]
            ]
        )

    assert median_relative_error("predicted_mwh") < 0.9 * median_relative_error(
        "naive_mwh"
    )
    [metrics] = collect_rows(
        Lakehouse(spark, tmp_path).table("models/next_day_demand/figures").read()
    )
    assert metrics["cutoff"] == cutoff
    assert metrics["model_error"] == pytest.approx(
        median_relative_error("predicted_mwh"), rel=0.1
    )


def test_sla_forecast_meets_roc_auc_threshold_on_holdout(
    spark, larger_sample_dir, tmp_path
):
    scored = collect_rows(
        forecasts.sla_risk_forecast(spark, larger_sample_dir, output_dir=tmp_path)
    )
    summary = run_sql(load_sql("capacity_summary"), larger_sample_dir)
    tiers = {
        (row["facility_id"], row["report_date"]): row["sla_tier"] for row in summary
    }
    cutoff = max(day for _, day in tiers) - timedelta(days=7)
    assert len(scored) == sum(day >= cutoff for _, day in tiers)
    for row in scored:
        next_tier = tiers.get(
            (row["facility_id"], row["report_date"] + timedelta(days=1)), "unknown"
        )
        assert row["next_day_at_risk"] == (
            None if next_tier == "unknown" else next_tier == "at_risk"
        )
        assert 0 <= row["risk_score"] <= 1

    positive_scores, negative_scores = (
        [row["risk_score"] for row in scored if row["next_day_at_risk"] is label]
        for label in (True, False)
    )
    roc_auc = np.mean(
        [(a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores]
    )
    assert roc_auc >= 0.85
    [metrics] = collect_rows(
        Lakehouse(spark, tmp_path).table("models/sla_risk/figures").read()
    )
    assert (metrics["cutoff"], metrics["roc_auc"]) == (
        cutoff,
        pytest.approx(roc_auc, abs=0.01),
    )


@pytest.mark.parametrize(
    ("model", "view", "day", "measure", "output"),
    [
        (daily_demand, "features", "date", "total_energy_mwh", "predicted_mwh"),
        (
            sla_risk,
            "capacity_summary",
            "report_date",
            "avg_availability_pct",
            "risk_score",
        ),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, larger_sample_dir, tmp_path, model, view, day, measure, output
):
    original_df = materialize(getattr(Views(spark, larger_sample_dir), view))
    is_future = F.col(day) > date(2025, 3, 14)
    perturbed_df = original_df.withColumn(
        measure, F.when(is_future, F.col(measure) / 2).otherwise(F.col(measure))
    )

    def get_past_forecasts(df):
        forecast = model.train_and_forecast(df, str(tmp_path))
        return values(forecast.filter(~is_future), "facility_id", day, output)

    original = get_past_forecasts(original_df)
    perturbed = get_past_forecasts(perturbed_df)
    assert original
    assert original == perturbed


def test_forecasts_fall_back_without_training_data(spark, odd_dir, tmp_path):
    views = Views(spark, odd_dir)
    demand = daily_demand.train_and_forecast(
        views.features.filter("date > '2025-03-10'"), str(tmp_path)
    )
    pairs = values(demand, "naive_mwh", "predicted_mwh")
    assert pairs and all(naive == predicted for naive, predicted in pairs)
    single_class_df = views.capacity_summary.withColumn("sla_tier", F.lit("gold"))
    risks = sla_risk.train_and_forecast(single_class_df, str(tmp_path))
    assert set(values(risks, "risk_score")) == {0.5}


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    scores = [
        (0.50001, False),
        (0.50002, True),
        (0.50002, False),
        (0.50003, True),
        (0.9, None),
    ]
    scored = make_df(spark, "risk_score double, next_day_at_risk boolean", scores)
    assert collect_rows(sla_risk.evaluate_forecast(scored)) == [
        {"judged_rows": 4, "roc_auc": 3.5 / 4}
    ]
