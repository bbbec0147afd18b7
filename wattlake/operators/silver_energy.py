"""Silver energy: typed, enriched, deduplicated and validated hourly demand.

The order of the steps is part of the business logic. The daily mean is computed before any rows
are dropped. Deduplication runs before validation, so a newer invalid reading removes its hour
instead of falling back to an older value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null, with_column_once
from wattlake.functions.numbers import parse_number, percent
from wattlake.functions.times import parse_wall_clock
from wattlake.operators.facilities import add_facility, filter_known_facilities
from wattlake.operators.joins import add_salt
from wattlake.operators.promotion import row_count_aggregates, aggregate_by_key
from wattlake.operators.ranking import deduplicate, deduplicate_hot_keys
from wattlake.operators.skew import hot_keys

SERIES_KEY = ("facility_id", "source_region")
READING_KEY = (*SERIES_KEY, "measurement_timestamp")

# Column renames from Bronze to Silver.
SILVER_NAMES = {
    "eia_period": "measurement_timestamp",
    "eia_respondent": "eia_region_code",
    "eia_respondent_name": "eia_region_name",
    "eia_type": "measurement_type_code",
    "eia_type_name": "measurement_type_name",
    "eia_value": "energy_demand_mwh",
    "eia_value_units": "energy_units",
    "eia_region": "source_region",
    "_ingestion_timestamp": "bronze_ingestion_timestamp",
    "_source_system": "source_system",
    "_batch_id": "bronze_batch_id",
}

# Columns that define the order in which Bronze rows landed, most significant first.
LANDING_ORDER = ("reading_id", "response_id", "record_index")

# Peak hours (inclusive), bounds of the medium demand tier in MWh, and the Silver rules version.
PEAK_HOURS = (9, 18)
LOW_DEMAND_MWH = 5000
HIGH_DEMAND_MWH = 15000
SILVER_VERSION = "1.0"


def cast_readings(bronze: DataFrame) -> DataFrame:
    """Rename and cast Bronze readings to the Silver schema. Unparseable values become null."""
    timestamp_col = "measurement_timestamp"
    ingestion_col = "bronze_ingestion_timestamp"
    return (
        bronze.withColumnsRenamed(SILVER_NAMES)
        .transform(with_column_once, timestamp_col, parse_wall_clock(timestamp_col))
        .withColumns(
            {
                "energy_demand_mwh": parse_number("energy_demand_mwh"),
                ingestion_col: parse_wall_clock(ingestion_col),
            }
        )
    )


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def add_calendar(readings: DataFrame) -> DataFrame:
    """Add the date, its parts, the weekday name and the weekend and peak-hour flags."""
    peak_start, peak_end = PEAK_HOURS
    dated_df = readings.withColumn(
        "measurement_date", F.to_date("measurement_timestamp")
    )
    return dated_df.withColumns(
        {
            "measurement_year": F.year("measurement_date"),
            "measurement_month": F.month("measurement_date"),
            "measurement_day": F.dayofmonth("measurement_date"),
            "measurement_hour": F.hour("measurement_timestamp"),
            "day_of_week": F.date_format("measurement_date", "EEEE"),
            "is_weekend": is_weekend("measurement_date"),
            "is_peak_hour": F.hour("measurement_timestamp").between(
                peak_start, peak_end
            ),
        }
    )


def demand_tier(demand: Column) -> Column:
    """Classify demand as ``low``, ``medium`` or ``high``, or ``unknown`` if it is null."""
    return (
        F.when(demand > HIGH_DEMAND_MWH, "high")
        .when(demand >= LOW_DEMAND_MWH, "medium")
        .when(demand.isNotNull(), "low")
        .otherwise("unknown")
    )


def is_valid_reading() -> Column:
    """Check for a facility, a timestamp and non-negative demand. A null result means invalid."""
    return all_not_null("facility_id", "measurement_timestamp") & F.expr(
        "energy_demand_mwh >= 0"
    )


def get_latest_readings(typed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest reading per hour, series and ``extra_keys``, whether or not it is valid."""
    return deduplicate(
        typed_df,
        list(dict.fromkeys([*extra_keys, *READING_KEY])),
        _dedup_order(typed_df),
    )


def usable_readings(typed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate and validate readings of any facility, then add calendar and tier columns."""
    valid_df = add_calendar(
        get_latest_readings(typed_df, *extra_keys).filter(is_valid_reading())
    )
    return valid_df.withColumn("demand_tier", demand_tier(F.col("energy_demand_mwh")))


def get_valid_readings(
    typed_df: DataFrame, facilities: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the Silver rows with row-level columns only.

    Reports use this to avoid the extra pass that :func:`promote_readings` needs for the daily mean
    and audit counts. ``extra_keys`` is passed to :func:`get_latest_readings`.
    """
    return filter_known_facilities(
        usable_readings(typed_df, *extra_keys), facilities, "measurement_timestamp"
    )


def select_core_columns(typed_df: DataFrame) -> DataFrame:
    """Select the key, demand and deduplication-order columns of typed readings."""
    landing_cols = [column for column in LANDING_ORDER if column in typed_df.columns]
    return typed_df.select(
        *READING_KEY, "bronze_ingestion_timestamp", "energy_demand_mwh", *landing_cols
    )


def select_distinct_core_columns(typed_df: DataFrame) -> DataFrame:
    """Return the output of :func:`select_core_columns` without exact duplicates.

    Unless a key is hot, rows are partitioned by key alone so a per-key aggregation can reuse the
    shuffle.
    """
    df = select_core_columns(typed_df)
    if hot_keys(df, READING_KEY) is None:
        df = df.repartition(*READING_KEY)
    return df.distinct()


def promotion_report(typed_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute input, dropped and output row counts and mean demand per facility and date.

    ``is_known_facility`` is false for ids missing from ``facilities``; all of their rows are
    dropped. Rows without a parseable timestamp are reported under a null date.
    """
    daily_stats = (
        aggregate_by_key(
            typed_df, READING_KEY, _precedence(typed_df), "energy_demand_mwh"
        )
        .groupBy(
            "facility_id", F.to_date("measurement_timestamp").alias("measurement_date")
        )
        .agg(
            *row_count_aggregates(is_valid_reading()),
            F.expr("try_divide(sum(_total), sum(_values)) AS mean_demand_mwh"),
        )
    )
    return (
        add_facility(daily_stats, facilities, "measurement_date")
        .select(
            *daily_stats.columns,
            F.isnotnull("facility_region").alias("is_known_facility"),
        )
        .withColumn("records_out", F.expr("IF(is_known_facility, records_out, 0)"))
        .withColumn(
            "invalid_dropped", F.expr("records_in - duplicates_removed - records_out")
        )
    )


def promote_readings(
    typed_df: DataFrame,
    facilities: DataFrame,
    report: DataFrame,
    run_time: datetime,
    bucket: Column | None = None,
) -> DataFrame:
    """Build the full Silver energy table.

    ``report`` is the :func:`promotion_report` of the same rows, best read from storage since it
    is used four times. Daily means are taken from it, because a window over facility and date
    would put each day of the largest facility into one task.

    If the facilities can be broadcast, the readings are shuffled only once. The output is then
    range-partitioned by date and ``bucket``, a value derived from the facility, so writing a
    table partitioned the same way needs no extra shuffle.
    """
    partitioned_df, partition_cols = _with_daily_means(typed_df, report, bucket)
    readings = get_valid_readings(partitioned_df, facilities, *partition_cols)
    diff_from_mean = F.col("energy_demand_mwh") - F.col("mean_demand_mwh")
    return readings.select(
        *readings.drop(
            "_bucket", "_day_salt", "mean_demand_mwh", "demand_tier"
        ).columns,
        "demand_tier",
        percent(diff_from_mean, "mean_demand_mwh", 2).alias("demand_vs_daily_avg"),
        F.lit(run_time.isoformat()).alias("_silver_promotion_timestamp"),
        F.lit("silver").alias("_silver_layer"),
        F.lit(SILVER_VERSION).alias("_silver_version"),
        report.select(F.sum("records_in")).scalar().alias("_records_in"),
        report.select(F.sum("records_out")).scalar().alias("_records_out"),
    )


def _with_daily_means(
    typed_df: DataFrame, report: DataFrame, bucket: Column | None
) -> tuple[DataFrame, list[str]]:
    """Return the readings with ``mean_demand_mwh``, and the columns they are range-partitioned by.

    There are too many means to broadcast, and a join would shuffle the readings again. Instead,
    each mean is unioned in as an extra row, which has no timestamp and so is dropped by validation.
    """
    day_key = ["facility_id", "measurement_date"]
    order_by = _dedup_order(typed_df)
    is_hot = hot_keys(report, day_key, weight="records_in")
    if is_hot is not None:
        typed_df = deduplicate_hot_keys(typed_df, READING_KEY, order_by)
    dated_df = typed_df.withColumn(
        "measurement_date", F.to_date("measurement_timestamp")
    )
    daily_means = report.select(*day_key, "mean_demand_mwh")
    salted_df, replicated_means = add_salt(
        dated_df, daily_means, is_hot, F.struct(*READING_KEY)
    )
    bucket_cols = {} if bucket is None else {"_bucket": bucket}
    partition_cols = ["measurement_date", *bucket_cols, "facility_id", "_day_salt"]
    # This ordering lets deduplication reuse the same sort.
    partition_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(
            *[column for column in READING_KEY if column not in partition_cols],
            *order_by,
        )
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    df = salted_df.unionByName(replicated_means, allowMissingColumns=True).withColumns(
        bucket_cols
    )
    # The facility lookup may add its own salt column.
    df = df.withColumnRenamed("_salt", "_day_salt")
    mean = F.max("mean_demand_mwh").over(partition_window)
    return (
        df.repartitionByRange(*partition_cols).withColumn("mean_demand_mwh", mean),
        partition_cols,
    )


def _dedup_order(typed_df: DataFrame) -> list[Column]:
    return [column.desc() for column in _precedence(typed_df)]


def _precedence(typed_df: DataFrame) -> list[Column]:
    """Return descending sort keys (nulls last): latest ingestion first, then earliest landed."""
    tiebreakers = [
        F.bitwise_not(column) for column in LANDING_ORDER if column in typed_df.columns
    ]
    return [
        F.col("bronze_ingestion_timestamp"),
        *(tiebreakers or [F.col("energy_demand_mwh")]),
    ]
