"""Streaming jobs that monitor the Bronze energy feed for per-pull quality and regional gaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.numbers import sum_or_zero
from wattlake.functions.times import (
    clock_hours_between,
    parse_wall_clock,
    wall_clock_literal,
)
from wattlake.operators import suites
from wattlake.operators.quality import ForeignKey
from wattlake.session import cached
from wattlake.settings import Settings
from wattlake.sources.batches import Scope
from wattlake.sources.inputs import read_input, stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import in_partitions, get_date_partitions
from wattlake.streaming.runner import run_batches

_PULL_KEY_COLUMNS = ("pull_date", "bronze_batch_id")
_ROW_COUNT_COLUMNS = ("records", "null_cells", "out_of_range")
_FAILURE_COLUMNS = (
    "null_cells",
    "out_of_range",
    "duplicate_records",
    "invalid_facilities",
)


def energy_batch_quality_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the data quality results for each Bronze energy batch as its rows arrive."""
    lake = Lakehouse(spark, output_dir)
    grid_regions = read_input(spark, data_dir, "grid_regions")
    quality_log = lake.cell_log("energy_batch_quality_log", *_PULL_KEY_COLUMNS)
    results_table = lake.table("energy_batch_quality")

    def build_results(cells: Scope) -> DataFrame:
        return evaluate_pull_quality(quality_log.read(cells), grid_regions)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quality_log.refresh(
            results_table, quality_log.append(batch, batch_id), build_results
        )

    checked_readings = check_readings(stream_input(spark, data_dir, "energy_readings"))
    run_batches(
        checked_readings, process_batch, lake.checkpoint("energy_batch_quality")
    )
    return results_table.read().drop("pull_date")


def energy_feed_silence_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for every gap of more than 25 hours in a grid region's feed.

    An ongoing gap grows over time, so alerts are recomputed after each batch and at each idle
    trigger interval. They are derived from a log with one row per region and day rather than from
    the readings, and only the date partitions whose alerts changed are rewritten.
    """
    lake = Lakehouse(spark, output_dir)
    activity_table = lake.table("energy_feed_activity")
    alerts_table = lake.table("energy_feed_silences")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_time = Settings.of(spark).run_time
        spans = compute_pull_spans(batch, run_time).withColumn(
            "log_batch", F.lit(str(batch_id))
        )
        activity_table.overwrite_partitions(spans, clustered=True)
        gaps = find_pull_gaps(activity_table.read(), run_time)
        with cached(
            gaps.withColumn("alert_date", F.to_date("last_pull"))
        ) as recomputed:
            existing = (
                alerts_table.read() if alerts_table.exists() else recomputed.limit(0)
            )
            changed_dates = get_date_partitions(
                recomputed.subtract(existing).union(existing.subtract(recomputed)),
                "alert_date",
            )
            alerts_table.rebuild_partitions(
                recomputed.filter(in_partitions("alert_date", changed_dates)),
                changed_dates,
            )

    readings = stream_input(spark, data_dir, "energy_readings")
    pulls = readings.select("eia_region", "_ingestion_timestamp")
    run_batches(
        pulls, process_batch, lake.checkpoint("energy_feed_silence"), follows_clock=True
    )
    return alerts_table.read().drop("alert_date")


def check_readings(bronze: DataFrame) -> DataFrame:
    """Return each reading's key, failure counts and the ``pull_date`` partition of its batch.

    The date is parsed from the batch id so that all rows of a batch share it. It is null if the id
    does not match the expected format.
    """
    date_str = F.regexp_extract("_batch_id", r"_(\d{8})_\d{6}$", 1)
    return bronze.select(
        F.try_to_date(F.nullif(date_str, F.lit("")), "yyyyMMdd").alias("pull_date"),
        F.col("_batch_id").alias("bronze_batch_id"),
        *suites.ENERGY_UNIQUE.key,
        F.lit(1).alias("records"),
        suites.ENERGY_NOT_NULL.failures(bronze).alias("null_cells"),
        suites.ENERGY_IN_RANGE.failures(bronze).alias("out_of_range"),
    )


def evaluate_pull_quality(
    checked_readings: DataFrame, grid_regions: DataFrame
) -> DataFrame:
    """Aggregate all :func:`check_readings` rows of each Bronze batch into one quality result."""
    sum_exprs = [sum_or_zero(name).alias(name) for name in _ROW_COUNT_COLUMNS]
    duplicate_count = sum_or_zero("records", where=F.col("records") > 1).alias(
        "duplicate_records"
    )
    facility_counts = (
        checked_readings.groupBy(*_PULL_KEY_COLUMNS, *suites.ENERGY_UNIQUE.key)
        .agg(*sum_exprs)
        .groupBy(*_PULL_KEY_COLUMNS, "facility_id")
        .agg(*sum_exprs, duplicate_count)
    )
    return (
        ForeignKey("facility_id", grid_regions)
        .mark(facility_counts, "is_unlisted")
        .withColumn("invalid_facilities", F.expr("IF(is_unlisted, records, 0)"))
        .groupBy(*_PULL_KEY_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in ("records", *_FAILURE_COLUMNS)])
        .withColumn("passed", F.greatest(*_FAILURE_COLUMNS) == 0)
    )


def compute_pull_spans(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Return the first and last pull per region and day; intraday gaps are too short to alert on.

    Pulls after ``run_time`` do not count yet. Each gets its own row, since a later run may count
    only some of them.
    """
    pulls = readings.filter("eia_region IS NOT NULL").select(
        "eia_region", "_ingestion_timestamp"
    )
    pulled_at = F.col("pulled_at")
    future_pulled_at = F.when(pulled_at > wall_clock_literal(run_time), pulled_at)
    return (
        with_column_once(
            pulls.distinct(), "pulled_at", parse_wall_clock("_ingestion_timestamp")
        )
        .filter("pulled_at IS NOT NULL")
        .groupBy("eia_region", F.to_date(pulled_at), future_pulled_at)
        .agg(F.min(pulled_at).alias("first_pull"), F.max(pulled_at).alias("last_pull"))
        .select("eia_region", "first_pull", "last_pull")
    )


def find_pull_gaps(spans: DataFrame, run_time: datetime) -> DataFrame:
    """Find gaps over the freshness threshold between spans, or from the last span to ``run_time``.

    ``spans`` is the output of :func:`compute_pull_spans` for any number of batches.
    """
    now = wall_clock_literal(run_time)
    region_window = Window.partitionBy("eia_region").orderBy("last_pull")
    return (
        spans.filter(F.col("first_pull") <= now)
        .groupBy("eia_region", F.to_date("first_pull"))
        .agg(
            F.min("first_pull").alias("first_pull"),
            F.max("last_pull").alias("last_pull"),
        )
        .select(
            "eia_region",
            "last_pull",
            F.lead("first_pull").over(region_window).alias("resumed_at"),
        )
        .withColumn(
            "silent_hours",
            clock_hours_between("last_pull", F.coalesce("resumed_at", now)),
        )
        .filter(F.col("silent_hours") > suites.FRESHNESS_HOURS)
    )
