"""A rolling-origin backtest of next-day demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.regression import fit_least_squares
from wattlake.operators.silver_energy import is_weekend
from wattlake.scratch import materialize

_PREDICTORS = ["relative_total", "is_weekend", "next_is_weekend"]


def backtest_forecasts(features: DataFrame, num_origins: int = 7) -> DataFrame:
    """Return the MAE and RMSE of three forecasts made on each of the last ``num_origins`` days.

    ``last_day`` predicts the current day's total and ``rolling_mean`` its 7-day rolling mean.
    ``regression`` is refitted at each origin on earlier examples from all facilities. Demand is
    normalized by the rolling mean so that facilities of any size can share one model.
    """
    daily_features = materialize(_add_predictors(features))
    latest_date = daily_features.select(F.max("date")).scalar()
    examples = daily_features.filter("is_example").withColumn(
        "age", F.date_diff(latest_date, "date")
    )

    # Each origin is identified by its age in days, and its model is trained on all older examples.
    train_df = examples.withColumn(
        "origin", F.explode(F.lit(list(range(1, num_origins + 1))))
    )
    models = fit_least_squares(
        train_df.filter("age > origin"), ["origin"], _PREDICTORS, "relative_target"
    ).withColumnRenamed("origin", "age")

    terms = " + ".join(f"slopes[{i}] * {name}" for i, name in enumerate(_PREDICTORS))
    forecasts = {
        "last_day": F.col("total"),
        "rolling_mean": F.col("level"),
        "regression": F.expr(f"level * (intercept + {terms})"),
    }
    # There is one model per origin, so the broadcast has at most ``num_origins`` rows.
    return (
        examples.filter(F.col("age").between(1, num_origins))
        .join(F.broadcast(materialize(models)), "age", "left")
        .withColumns({**forecasts, "train_rows": F.zeroifnull("samples")})
        .unpivot(["date", "train_rows", "target"], list(forecasts), "model", "forecast")
        .groupBy(F.col("date").alias("origin_date"), "model", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.expr("avg(abs(forecast - target)) AS mae_mwh"),
            F.expr("sqrt(avg(pow(forecast - target, 2))) AS rmse_mwh"),
        )
    )


def _add_predictors(features: DataFrame) -> DataFrame:
    tomorrow = F.date_add("date", 1)
    next_date = F.lead("date").over(Window.partitionBy("facility_id").orderBy("date"))
    total = "total_energy_mwh"
    level = "demand_rolling_7d_avg"
    target = "target_next_day_demand_mwh"
    return features.select(
        "date",
        ((next_date == tomorrow) & (F.col(level) > 0)).alias("is_example"),
        F.col(total).alias("total"),
        F.col(level).alias("level"),
        F.col(target).alias("target"),
        F.try_divide(total, level).alias("relative_total"),
        F.try_divide(target, level).alias("relative_target"),
        is_weekend("date").cast("double").alias("is_weekend"),
        is_weekend(tomorrow).cast("double").alias("next_is_weekend"),
    )
