"""Summary statistics for profiling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import sum_or_zero
from wattlake.functions.times import parse_wall_clock


def profile_bronze_energy(bronze: DataFrame) -> DataFrame:
    """Return one row with record, valid record, region and facility counts and the period range."""
    # Multiple distinct counts expand their input, so pre-aggregate to one row per series.
    series_stats = (
        bronze.withColumn("period", parse_wall_clock("eia_period"))
        .groupBy("eia_region", "facility_id")
        .agg(
            F.count("*").alias("records"),
            F.min("period").alias("first"),
            F.max("period").alias("last"),
            F.count_if("_is_valid").alias("valid"),
        )
    )
    return series_stats.agg(
        sum_or_zero("records").alias("total_records"),
        F.count_distinct("eia_region").alias("regions"),
        F.count_distinct("facility_id").alias("facilities"),
        F.min("first").alias("first_period"),
        F.max("last").alias("last_period"),
        sum_or_zero("valid").alias("valid_records"),
    )


def profile_coverage(df: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` and ``facility_count`` of a Bronze or Silver table."""
    return df.selectExpr(
        "count(*) AS row_count", "count(DISTINCT facility_id) AS facility_count"
    )


def profile_gold(
    df: DataFrame, entity_col: str, date_col: str, energy_col: str | None
) -> DataFrame:
    """Return one row with table size, entity count, date range and the optional energy total."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count_distinct(entity_col).alias("entity_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        (F.sum(energy_col) if energy_col else F.lit(None).cast("double")).alias(
            "total_energy_mwh"
        ),
    )
