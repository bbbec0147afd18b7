"""Point-in-time forecasting features as of each day's end, with no leakage from later revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null, with_column_once
from wattlake.operators.silver_energy import (
    READING_KEY,
    is_valid_reading,
    get_latest_readings,
)
from wattlake.scratch import materialize

_MAX_LAG = 7


def build_training_set(typed_readings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one row per facility and date that had energy KPIs as of the end of that date.

    Features use only rows with a parseable ingestion timestamp on or before that date. The final
    total and the target use all rows. Bronze is scanned once, not once per date.
    """
    partial_aggs = materialize(
        _aggregate_by_validity_interval(typed_readings).join(
            facilities.select("facility_id"), "facility_id"
        )
    )
    snapshot_dates = partial_aggs.selectExpr("facility_id", "day AS date").distinct()
    as_of_condition = F.expr(
        "day <= date AND known_from <= date AND nvl(date < known_until, true)"
    )
    lookback_window = Window.partitionBy("facility_id", "date").orderBy(F.desc("day"))
    total_col = "total_energy_mwh"
    snapshots = (
        snapshot_dates.join(partial_aggs, "facility_id")
        .filter(as_of_condition)
        .groupBy("facility_id", "date", "day")
        .agg(
            F.sum("total").alias(total_col),
            F.max("peak").alias("peak_demand_mwh"),
            F.sum("points").alias("data_points"),
        )
        .withColumns(
            {
                "energy_demand_lag_1d": F.lead(total_col).over(lookback_window),
                "energy_demand_lag_7d": F.lead(total_col, _MAX_LAG).over(
                    lookback_window
                ),
                "demand_rolling_7d_avg": F.avg(total_col).over(
                    lookback_window.rowsBetween(0, 6)
                ),
            }
        )
        .filter("day = date")
        .drop("day")
    )
    final_totals = (
        partial_aggs.filter("known_until IS NULL")
        .groupBy("facility_id", F.col("day").alias("date"))
        .agg(F.sum("total").alias("final_total_mwh"))
    )
    # Revisions may invalidate all of a date's readings, but its row still needs the next final total.
    date_desc_window = Window.partitionBy("facility_id").orderBy(F.desc("date"))
    lookahead_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    target = F.last("final_total_mwh", ignorenulls=True).over(lookahead_window)
    return (
        snapshots.join(final_totals, ["facility_id", "date"], "full")
        .withColumn("target_next_day_demand_mwh", target)
        .filter("data_points IS NOT NULL")
    )


def _aggregate_by_validity_interval(typed_readings: DataFrame) -> DataFrame:
    """Aggregate valid readings by facility, day and validity interval.

    A reading is current from its ingestion date until superseded by a revision on a later date. A
    reading with no parseable ingestion timestamp counts only towards final totals, and only if no
    other version supersedes it.
    """
    ingestion_date = F.to_date("bronze_ingestion_timestamp")
    keyed_readings = typed_readings.filter(
        all_not_null("facility_id", "measurement_timestamp")
    )
    latest_per_day = get_latest_readings(
        with_column_once(keyed_readings, "known_from", ingestion_date), "known_from"
    )
    superseded_date = F.lead("known_from").over(
        Window.partitionBy(*READING_KEY).orderBy("known_from")
    )
    day = F.to_date("measurement_timestamp").alias("day")
    return (
        latest_per_day.withColumn("known_until", superseded_date)
        .filter(is_valid_reading())
        .groupBy("facility_id", day, "known_from", "known_until")
        .agg(
            F.sum("energy_demand_mwh").alias("total"),
            F.max("energy_demand_mwh").alias("peak"),
            F.count("*").alias("points"),
        )
    )
