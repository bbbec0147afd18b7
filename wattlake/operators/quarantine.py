"""Quarantine Bronze rows flagged as invalid and re-evaluate them later."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.facilities import add_facility
from wattlake.operators.joins import fits_broadcast, null_safe_join
from wattlake.operators.silver_energy import (
    READING_KEY,
    cast_readings,
    get_valid_readings,
)
from wattlake.scratch import materialize

QUARANTINE_REASON = "failed_bronze_quality_check"


def split_by_flag(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into clean (``_is_valid`` true) and rejected rows. Without the flag, all are clean."""
    is_clean = (
        F.expr("_is_valid IS TRUE") if "_is_valid" in bronze.columns else F.lit(True)
    )
    return bronze.filter(is_clean), bronze.filter(~is_clean)


def add_quarantine_audit(rejected_df: DataFrame, run_time: datetime) -> DataFrame:
    """Record why and when rows were quarantined."""
    return rejected_df.withColumns(
        {
            "_quarantine_reason": F.lit(QUARANTINE_REASON),
            "_quarantine_timestamp": F.lit(run_time.isoformat()),
        }
    )


def reevaluate_quarantined(
    quarantined_df: DataFrame, clean_df: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Assign an ``outcome`` to each quarantined Bronze reading.

    The first matching outcome applies: ``unusable`` (no timestamp or unknown facility),
    ``superseded`` (the clean rows yield a Silver reading for the same hour), ``releasable`` (its
    own value is valid) or ``refetch``.
    """
    quarantined_readings = materialize(
        cast_readings(quarantined_df).select(
            "reading_id", *READING_KEY, "energy_demand_mwh"
        )
    )
    candidates = cast_readings(clean_df)
    if fits_broadcast(quarantined_readings):
        # Filter to the quarantined hours to avoid promoting the full history.
        quarantined_keys = quarantined_readings.select(*READING_KEY).distinct()
        candidates = null_safe_join(
            candidates, F.broadcast(quarantined_keys), READING_KEY, "semi"
        )
    replacements = get_valid_readings(candidates, facilities).selectExpr(
        *READING_KEY,
        "reading_id AS replacement_reading_id",
        "energy_demand_mwh AS replacement_mwh",
    )
    enriched_df = add_facility(quarantined_readings, facilities, "reading_id")
    outcome = (
        F.when(
            F.expr("measurement_timestamp IS NULL OR facility_region IS NULL"),
            "unusable",
        )
        .when(F.isnotnull("replacement_mwh"), "superseded")
        .when(F.expr("energy_demand_mwh >= 0"), "releasable")
        .otherwise("refetch")
    )
    return (
        null_safe_join(enriched_df, replacements, READING_KEY, "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "reading_id",
            "measurement_timestamp",
            "facility_id",
            "source_region AS eia_region",
            "outcome",
            "replacement_reading_id",
            "IF(outcome = 'releasable', energy_demand_mwh, replacement_mwh) AS energy_demand_mwh",
        )
    )
