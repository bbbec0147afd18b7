"""Shared forecast training helpers: time-based holdout, feature vectors and model metrics."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.sources.tables import Table

HOLDOUT_DAYS = 7


def holdout_cutoff(
    df: DataFrame, date_col: str, holdout_days: int = HOLDOUT_DAYS
) -> Column:
    """Return the first holdout date as a literal column, or null if the input is empty."""
    cutoff: date | None = df.select(F.date_sub(F.max(date_col), holdout_days)).first()[
        0
    ]
    return F.lit(cutoff).cast("date")


def add_feature_vector(examples: DataFrame) -> DataFrame:
    """Add the ``features`` vector that MLlib expects, built from the ``predictors`` array."""
    return examples.withColumn("features", array_to_vector(F.col("predictors")))


def save_metrics(
    metrics: DataFrame, model_dir: str, cutoff: Column, train_count: int
) -> None:
    """Save one row of metrics under ``model_dir``, with the cutoff and training row count."""
    metadata = {"cutoff": cutoff, "training_rows": F.lit(train_count).cast("bigint")}
    Table(metrics.sparkSession, f"{model_dir}/figures").replace(
        metrics.withColumns(metadata)
    )
