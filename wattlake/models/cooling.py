"""Per-facility regression of cooling efficiency on load and temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.regression import fit_least_squares


def fit_pue_models(reports: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a linear model of power usage effectiveness per facility with enough Silver reports."""
    feature_cols = ["server_utilization_pct", "cooling_temp_celsius"]
    models = fit_least_squares(
        reports, ["facility_id"], feature_cols, "cooling_efficiency_pue"
    )
    return models.filter(F.col("samples") >= min_samples).selectExpr(
        "facility_id",
        "samples",
        "intercept",
        "slopes[0] AS utilization_slope",
        "slopes[1] AS temperature_slope",
        "sqrt(residual_variance) AS rmse",
        "1 - try_divide(residual_variance, target_variance) AS r_squared",
    )
