"""Prediction of each facility's risk of breaching its availability SLA on the next day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import round_half_even
from wattlake.models.holdout import holdout_cutoff, save_metrics, add_feature_vector
from wattlake.operators.gold import GOLD_AVAILABILITY_PCT
from wattlake.operators.ranking import compute_value_ranks
from wattlake.scratch import materialize


def build_risk_examples(summary: DataFrame) -> DataFrame:
    """Build one example per capacity summary row. Predictors use no data after the row's date.

    The predictors are the current SLA margin, its 3-day and 14-day rolling means, and the fraction
    of at-risk days in the last week. ``tanh`` bounds the margin so that one outlier can't dominate.
    """
    date_window = Window.partitionBy("facility_id").orderBy(F.unix_date("report_date"))
    margin = F.tanh(F.col("avg_availability_pct") - GOLD_AVAILABILITY_PCT)
    is_at_risk = F.expr("IF(sla_tier = 'unknown', NULL, sla_tier = 'at_risk')")
    margin_14d = F.zeroifnull(F.avg(margin).over(date_window.rangeBetween(-13, 0)))
    margin_3d = F.coalesce(
        F.avg(margin).over(date_window.rangeBetween(-2, 0)), margin_14d
    )
    at_risk_rate_7d = F.avg(is_at_risk.cast("double")).over(
        date_window.rangeBetween(-6, 0)
    )
    predictors = F.array(
        F.coalesce(margin, margin_3d),
        margin_3d,
        margin_14d,
        F.zeroifnull(at_risk_rate_7d),
    )
    return summary.select(
        "facility_id",
        "report_date",
        "sla_tier",
        F.max(is_at_risk)
        .over(date_window.rangeBetween(1, 1))
        .alias("next_day_at_risk"),
        predictors.alias("predictors"),
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``risk_score`` to examples using the model saved under ``model_dir``."""
    scored = LogisticRegressionModel.load(f"{model_dir}/model").transform(
        add_feature_vector(examples)
    )
    # Round off floating-point noise caused by non-deterministic summation order during fitting.
    probability = round_half_even(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(*examples.columns, probability.alias("risk_score"))


def train_and_forecast(summary: DataFrame, model_dir: str) -> DataFrame:
    """Train on all but the last week, save the model and its metrics, and score that week.

    Falls back to a constant score of 0.5 unless the training set contains both classes.
    """
    examples = materialize(build_risk_examples(summary))
    cutoff = holdout_cutoff(examples, "report_date")
    train_df = examples.filter(
        (F.col("report_date") < cutoff) & F.isnotnull("next_day_at_risk")
    )
    holdout_df = examples.filter(F.col("report_date") >= cutoff)

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("next_day_at_risk")
    ).first()
    if 0 < positive_count < train_count:
        labelled = add_feature_vector(train_df).withColumn(
            "label", F.expr("double(next_day_at_risk)")
        )
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled)
        model.write().overwrite().save(f"{model_dir}/model")
        scored = score(holdout_df, model_dir)
    else:
        scored = holdout_df.withColumn("risk_score", F.lit(0.5))

    save_metrics(evaluate_forecast(scored), model_dir, cutoff, train_count)
    return scored.drop("predictors")


def evaluate_forecast(scored: DataFrame) -> DataFrame:
    """Return one row with the labelled row count and ROC AUC (null unless both classes occur)."""
    labelled = scored.filter("next_day_at_risk IS NOT NULL")
    positive_counts = labelled.groupBy("risk_score").agg(
        F.count_if("next_day_at_risk").alias("risky")
    )
    # Mann-Whitney U: each positive outranks all lower-scored rows and half of the tied rows.
    # Subtracting the positive-positive pairs leaves the concordant pairs.
    concordant_pairs = "sum(risky * (below + at / 2)) - pow(sum(risky), 2) / 2"
    total_pairs = "double(sum(risky)) * sum(at - risky)"
    return (
        compute_value_ranks(labelled, [], "risk_score")
        .join(positive_counts, "risk_score")
        .selectExpr(
            "zeroifnull(sum(at)) AS judged_rows",
            f"try_divide({concordant_pairs}, {total_pairs}) AS roc_auc",
        )
    )
