"""K-means clustering of daily load shapes."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.silver_energy import SERIES_KEY
from wattlake.scratch import materialize
from wattlake.session import cached, run_concurrently

DAY_KEY = (*SERIES_KEY, "measurement_date")

_HOURS = range(24)
_SEEDS = (1, 2, 3)
_SHAPES_PER_TASK = 50_000


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Return the ``shape`` (24 peak-normalized hourly demands) per series and complete day."""
    demands = [
        F.expr(f"max(IF(measurement_hour = {h}, energy_demand_mwh, NULL))")
        for h in _HOURS
    ]
    return (
        readings.filter("source_region IS NOT NULL")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max("energy_demand_mwh").alias("peak_demand_mwh"),
            F.array_compact(F.array(*demands)).alias("demands"),
        )
        .filter("readings = 24 AND size(demands) = 24 AND peak_demand_mwh > 0")
        .selectExpr(
            *DAY_KEY,
            "peak_demand_mwh",
            "transform(demands, x -> x / peak_demand_mwh) AS shape",
        )
    )


def cluster_shapes(shapes: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Group daily shapes into at most ``k`` clusters, numbered by descending size.

    Returns each day with its cluster and squared distance to the centroid, and one row per
    cluster with its centroid in ``mean_shape``.
    """
    shapes = materialize(shapes).withColumn("features", array_to_vector(F.col("shape")))
    # k-means fails if k exceeds the number of distinct shapes.
    k = shapes.select(F.xxhash64("shape")).distinct().limit(k).count()
    if k > 1:
        clustered = _fit_best_kmeans(shapes, k).transform(shapes)
    else:
        clustered = shapes.withColumn("prediction", F.lit(0))
    centroids = materialize(_cluster_means(clustered))
    distance = F.expr(
        "aggregate(zip_with(shape, mean_shape, (x, m) -> (x - m) * (x - m)), 0D, (a, b) -> a + b)"
    )
    # The broadcast has one row per cluster.
    assignments = clustered.join(F.broadcast(centroids), "prediction").select(
        *DAY_KEY,
        "peak_demand_mwh",
        "cluster",
        "cluster_size",
        distance.alias("squared_distance"),
    )
    return assignments, centroids.select("cluster", "cluster_size", "mean_shape")


def _fit_best_kmeans(shapes: DataFrame, k: int) -> KMeansModel:
    """Fit k-means once per seed and return the model with the lowest training cost.

    Initialization samples by partition and row order, so both are made deterministic first.
    """
    num_partitions = math.ceil(shapes.count() / _SHAPES_PER_TASK)
    train_df = (
        shapes.repartition(num_partitions, *DAY_KEY)
        .sortWithinPartitions(*DAY_KEY)
        .select("features")
    )
    with cached(train_df):
        estimators = [
            KMeans(k=k, initSteps=k, maxIter=100, seed=seed) for seed in _SEEDS
        ]
        fit_jobs = [partial(estimator.fit, train_df) for estimator in estimators]
        models = run_concurrently(shapes.sparkSession, *fit_jobs)
    # Compare costs to six significant digits so that floating-point noise does not break ties.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.6g}"))


def _cluster_means(clustered: DataFrame) -> DataFrame:
    """Return one row per cluster with its size and exact centroid, numbered by descending size."""
    mean_shape = F.array(*[F.expr(f"avg(shape[{hour}])") for hour in _HOURS])
    sorted_clusters = F.expr(
        "sort_array(collect_list(struct(cluster_size, prediction, mean_shape)), false)"
    )
    return (
        clustered.groupBy("prediction")
        .agg(F.count("*").alias("cluster_size"), mean_shape.alias("mean_shape"))
        .agg(sorted_clusters.alias("clusters"))
        .select(F.posexplode("clusters").alias("cluster", "figures"))
        .select("cluster", "figures.*")
    )
