"""Next-day demand forecasting.

Daily totals have weekly seasonality and outliers from outages and spikes. A facility's *level* is
therefore the median of its recent days with the same day type as tomorrow (weekday or weekend).
One linear model, shared by all facilities, predicts tomorrow's demand as a multiple of that level.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import bind
from wattlake.functions.numbers import finite, round_half_even
from wattlake.models.holdout import holdout_cutoff, save_metrics, add_feature_vector
from wattlake.operators.silver_energy import is_weekend
from wattlake.scratch import materialize

_LOOKBACK_DAYS = 14

# Larger relative deviations from the level are treated as feed errors and clipped to this limit.
_MAX_RELATIVE_CHANGE = 0.15


def build_forecast_examples(features: DataFrame) -> DataFrame:
    """Build one example per feature table row. Predictors use no data after the row's date."""
    date_window = Window.partitionBy("facility_id").orderBy("date")
    lookback_window = date_window.rowsBetween(1 - _LOOKBACK_DAYS, Window.currentRow)
    today_is_weekend = is_weekend("date")
    tomorrow_is_weekend = is_weekend(F.date_add("date", 1))

    # The hourly mean reflects a day's load even when some of its hours are missing.
    total_col = "total_energy_mwh"
    hourly_col = "avg_hourly_demand_mwh"
    day = F.when(
        F.col(total_col) > 0,
        F.struct(today_is_weekend.alias("is_weekend"), total_col, hourly_col),
    )
    examples = (
        features.withColumn("recent_days", F.collect_list(day).over(lookback_window))
        .select(
            "facility_id",
            "date",
            F.lead("date").over(date_window).alias("target_date"),
            F.col("target_next_day_demand_mwh").alias("actual_mwh"),
            F.col(total_col).alias("naive_mwh"),
            _recent_median(total_col, tomorrow_is_weekend).alias("level"),
            F.try_divide(
                hourly_col, _recent_median(hourly_col, today_is_weekend)
            ).alias("busyness"),
        )
        .withColumn("swing", F.zeroifnull(_clipped_relative_change(F.col("busyness"))))
    )
    predictors = F.array(
        "swing",
        F.avg("swing").over(date_window.rowsBetween(-2, Window.currentRow)),
        today_is_weekend.cast("double"),
        tomorrow_is_weekend.cast("double"),
    )
    label = _clipped_relative_change(F.try_divide("actual_mwh", "level"))
    return examples.withColumns({"predictors": predictors, "label": label}).drop(
        "busyness", "swing"
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_mwh`` to examples using the model saved under ``model_dir``."""
    model = LinearRegressionModel.load(f"{model_dir}/model")
    # Round off floating-point noise caused by non-deterministic summation order during fitting.
    predicted = finite(F.col("level") * (1 + round_half_even(F.col("prediction"), 6)))
    scored = model.transform(add_feature_vector(examples))
    return scored.withColumn("predicted_mwh", F.greatest(predicted, F.lit(0.0)))


def train_and_forecast(features: DataFrame, model_dir: str) -> DataFrame:
    """Train on all but the last week, save the model and its metrics, and forecast that week.

    Falls back to the naive forecast (the current day's total) if there are no training rows.
    """
    examples = materialize(build_forecast_examples(features))
    cutoff = holdout_cutoff(examples, "date")
    train_df = examples.filter((F.col("target_date") <= cutoff) & F.isnotnull("label"))
    holdout_df = examples.filter(F.col("date") >= cutoff)

    if train_count := train_df.count():
        regression = LinearRegression(solver="normal", regParam=1e-4)
        model = regression.fit(add_feature_vector(train_df))
        model.write().overwrite().save(f"{model_dir}/model")
        scored = score(holdout_df, model_dir)
    else:
        scored = holdout_df.withColumn("predicted_mwh", F.col("naive_mwh"))

    forecast = scored.select(
        "facility_id", "date", "actual_mwh", "naive_mwh", "predicted_mwh"
    )
    save_metrics(compute_forecast_errors(forecast), model_dir, cutoff, train_count)
    return forecast


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the median absolute relative error of the model and naive forecasts."""
    return forecast.filter("actual_mwh > 0").selectExpr(
        "count(*) AS judged_rows",
        "percentile_approx(abs(predicted_mwh / actual_mwh - 1), 0.5) AS model_error",
        "percentile_approx(abs(naive_mwh / actual_mwh - 1), 0.5) AS naive_error",
    )


def _recent_median(measure: str, on_weekend: Column) -> Column:
    """Return the median over ``recent_days`` of one day type, falling back to all days, then 0."""
    matching_days = F.filter("recent_days", lambda day: day.is_weekend == on_weekend)
    days = F.when(F.size(matching_days) > 0, matching_days).otherwise(
        F.col("recent_days")
    )

    def compute_median(sorted_values: Column) -> Column:
        lower, upper = (
            F.get(sorted_values, F.shiftright(F.size(sorted_values) - n, 1))
            for n in (1, 0)
        )
        return (lower + upper) / 2

    return F.zeroifnull(bind(F.sort_array(days[measure]), compute_median))


def _clipped_relative_change(ratio: Column) -> Column:
    """Return ``ratio - 1`` clipped to +/- ``_MAX_RELATIVE_CHANGE``, preserving nulls."""
    return F.signum(ratio - 1) * F.least(F.abs(ratio - 1), F.lit(_MAX_RELATIVE_CHANGE))
