"""Per-group ordinary least-squares regression, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, key: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on an intercept and a few ``features`` per key, ignoring rows with nulls.

    The result has the key, ``samples``, ``intercept``, ``slopes`` (an array in feature order),
    ``residual_variance`` and ``target_variance``; both are population variances. Where the
    fit is not unique, the coefficients and the residual variance are null.

    Each group is reduced to its means and covariances, which support partial aggregation, so group
    size does not matter. The normal equations are then solved with column expressions.
    """
    variables = [*features, target]
    n_features = len(features)
    samples = df.select(*key, *[F.col(name).cast("double") for name in variables])
    samples = samples.dropna(subset=variables).toDF(
        *key, *[f"x{i}" for i in range(n_features + 1)]
    )

    moments = ["count(*) AS samples"]
    for i in range(n_features + 1):
        moments.append(f"avg(x{i}) AS mean{i}")
        moments.append(f"IF(min(x{i}) = max(x{i}), 0, var_pop(x{i})) AS c{i}_{i}")
        moments += [
            f"covar_pop(x{i}, x{j}) AS c{i}_{j}" for j in range(i + 1, n_features + 1)
        ]
    fit = samples.groupBy(*key).agg(*map(F.expr, moments))
    fit = fit.withColumns(
        {f"variance{i}": F.col(f"c{i}_{i}") for i in range(n_features + 1)}
    )
    fit = _back_substitute(_forward_eliminate(fit, n_features), n_features)

    weighted_means = " + ".join(f"slope{i} * mean{i}" for i in range(n_features))
    residual_col = f"c{n_features}_{n_features}"
    return fit.select(
        *key,
        "samples",
        F.expr(f"mean{n_features} - ({weighted_means}) AS intercept"),
        F.array(*[f"slope{i}" for i in range(n_features)]).alias("slopes"),
        F.expr(f"IF({residual_col} < 0, 0, {residual_col}) AS residual_variance"),
        F.col(f"variance{n_features}").alias("target_variance"),
    )


def _forward_eliminate(fit: DataFrame, n_features: int) -> DataFrame:
    """Run Gaussian elimination on the upper triangle. A near-zero pivot nulls all later entries."""
    for p in range(n_features):
        pivot = (
            f"IF(c{p}_{p} > {_COLLINEARITY_TOLERANCE} * variance{p}, c{p}_{p}, NULL)"
        )
        fit = fit.withColumns(
            {
                f"c{i}_{j}": F.expr(f"c{i}_{j} - c{p}_{i} * c{p}_{j} / {pivot}")
                for i in range(p + 1, n_features + 1)
                for j in range(i, n_features + 1)
            }
        )
    return fit


def _back_substitute(fit: DataFrame, n_features: int) -> DataFrame:
    for i in reversed(range(n_features)):
        solved_terms = "".join(
            f" - c{i}_{j} * slope{j}" for j in range(i + 1, n_features)
        )
        slope = F.expr(f"try_divide(c{i}_{n_features}{solved_terms}, c{i}_{i})")
        fit = fit.withColumn(
            f"slope{i}", F.when(F.isnotnull(f"c{n_features}_{n_features}"), slope)
        )
    return fit
