"""Power sensor reports per facility: hourly draw, daily energy and peak load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    hour_start,
    instant_literal,
    utc_clock,
)
from wattlake.operators.gold import USD_PER_KWH
from wattlake.operators.sensors import SENSOR_KEY
from wattlake.scratch import materialize

MAX_HOLD_MINUTES = 30


def aggregate_hourly_power(readings: DataFrame) -> DataFrame:
    """Aggregate power draw per facility and UTC hour.

    ``avg_power_kw`` is the sum of the sensors' hourly means, so sensors that report more often
    are not overweighted.
    """
    power = F.col("power_kw")
    return (
        readings.groupBy(
            *SENSOR_KEY, hour_start(utc_clock("measured_at")).alias("hour_start")
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(power).alias("mean"),
            F.max(power).alias("top"),
        )
        .groupBy("facility_id", "hour_start")
        .agg(
            F.count("*").alias("sensors"),
            F.sum("n").alias("measurements"),
            F.sum("mean").alias("avg_power_kw"),
            F.max("top").alias("peak_sensor_kw"),
        )
    )


def aggregate_daily_metered_energy(
    readings: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate metered energy, cost, coverage and coincident peak per facility and UTC date.

    Each reading is carried forward until the sensor's next reading, for at most 30 minutes and
    never past ``run_time``. A sensor contributes nothing outside these intervals.
    """
    intervals = materialize(_split_readings_by_hour(readings, run_time))
    key = ["facility_id", "measurement_date"]
    hold_hours = (F.col("until") - F.col("since")) / MICROS_PER_HOUR
    totals = (
        intervals.groupBy(*key, "sensor_id")
        .agg(
            F.sum(hold_hours).alias("hours"),
            F.sum(hold_hours * F.col("power_kw")).alias("kwh"),
        )
        .groupBy(*key)
        .agg(
            F.count("*").alias("sensors"),
            F.sum("kwh").alias("energy_kwh"),
            (F.sum("kwh") * USD_PER_KWH).alias("energy_cost_usd"),
            F.expr("sum(hours) / (count(*) * 24) * 100 AS coverage_pct"),
        )
    )
    # Sweep line: the load only changes at interval boundaries. Restarting the running sum each hour
    # reduces skew from large sites and keeps rounding errors from accumulating.
    running_load = F.sum("change").over(Window.partitionBy(*key, "hour").orderBy("at"))
    peaks = (
        intervals.selectExpr(
            *key, "hour", "stack(2, since, power_kw, until, -power_kw) AS (at, change)"
        )
        .groupBy(*key, "hour", "at")
        .agg(F.sum("change").alias("change"))
        .select(*key, running_load.alias("load"))
        .groupBy(*key)
        .agg(F.max("load").alias("peak_power_kw"))
    )
    return totals.join(peaks, key)


def _split_readings_by_hour(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Split each reading's validity interval, in epoch microseconds, at hour boundaries."""
    next_start = F.lead("start").over(Window.partitionBy(*SENSOR_KEY).orderBy("start"))
    expiry = F.col("start") + MAX_HOLD_MINUTES * MICROS_PER_MINUTE
    first, last = (
        f"(({ts}) - pmod({ts}, {MICROS_PER_HOUR}))" for ts in ("start", "end - 1")
    )
    return (
        readings.withColumn("start", F.unix_micros("measured_at"))
        .withColumn(
            "end", F.least(next_start, expiry, F.unix_micros(instant_literal(run_time)))
        )
        .filter("start < end")
        .withColumn(
            "hour", F.explode(F.expr(f"sequence({first}, {last}, {MICROS_PER_HOUR})"))
        )
        .select(
            *SENSOR_KEY,
            "power_kw",
            "hour",
            F.to_date(utc_clock(F.timestamp_micros("hour"))).alias("measurement_date"),
            F.greatest("start", "hour").alias("since"),
            F.least("end", F.col("hour") + MICROS_PER_HOUR).alias("until"),
        )
    )
