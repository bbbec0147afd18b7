"""Jobs that promote Bronze to Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.hashing import row_hash
from wattlake.operators.changes import diff_readings
from wattlake.operators.demand_responses import bronze_energy
from wattlake.operators.quarantine import split_by_flag
from wattlake.operators.silver_capacity import promote_reports
from wattlake.operators.silver_energy import cast_readings, get_valid_readings
from wattlake.plans import stages
from wattlake.plans.views import Views
from wattlake.scratch import materialize
from wattlake.sources.lakehouse import Lakehouse


def energy_silver(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Promote Bronze energy to Silver and write a report of dropped rows and unknown facilities."""
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    return stages.promote_energy(
        lake, views.typed_readings, views.facilities, views.run_time
    )


def capacity_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote server capacity records to Silver."""
    views = Views(spark, data_dir)
    return promote_reports(views.typed_reports, views.facilities, views.run_time)


def gated_silver_promotion(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate Bronze energy, quarantine flagged rows and write Silver from the valid rows.

    Failed quality checks are recorded but do not block the promotion.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    bronze = views.input("energy_readings")
    stages.store_quality(lake, bronze, views.input("grid_regions"), views.run_time)
    valid_df, rejected_df = split_by_flag(bronze)
    stages.store_quarantine(lake, rejected_df, views.run_time)
    return stages.store_silver_energy(
        lake, valid_df, views.facilities, views.run_time
    ).select(
        "measurement_timestamp",
        "facility_id",
        "source_region",
        "reading_id",
        "energy_demand_mwh",
        "demand_tier",
        "demand_vs_daily_avg",
        "bronze_batch_id",
        "_records_in",
        "_records_out",
    )


def energy_silver_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed demand responses into the Silver energy table and return the changes.

    The first run bootstraps Silver from the Bronze history. A merge and its responses are recorded
    only after it completes. A run with no new responses writes nothing and returns the changes
    from the latest merge.
    """
    lake = Lakehouse(spark, output_dir)
    views = Views(spark, data_dir)
    merge_log = lake.table("silver_energy_merges")
    energy_log = stages.open_energy_log(lake)

    def merge_batch(merge_id: int, df: DataFrame, response_df: DataFrame) -> None:
        stages.merge_silver_energy(
            lake, df, f"merge_{merge_id}", views.facilities, views.run_time
        )
        merge_log.overwrite_partitions(
            response_df.select("response", F.lit(merge_id).alias("merge"))
        )

    if not merge_log.partitions():
        merge_batch(
            0, views.typed_readings, spark.range(1).selectExpr("'history' AS response")
        )
    last_merge_id = max(map(int, merge_log.partitions()))
    responses = views.input("energy_responses")
    hashed_responses = responses.withColumn("response", row_hash(responses.columns))
    new_responses = materialize(
        hashed_responses.join(merge_log.read(), "response", "anti")
    )
    if not new_responses.isEmpty():
        last_merge_id += 1
        bronze = bronze_energy(
            new_responses.drop("response"), views.input("grid_regions")
        )
        merge_batch(last_merge_id, cast_readings(bronze), new_responses)

    # Reconstruct the pre-merge Silver state from the other batches in the affected partitions.
    batch_id = f"merge_{max(last_merge_id, 1)}"
    affected_cells = energy_log.cells_of(batch_id)
    before_df = get_valid_readings(
        energy_log.read(affected_cells, without=batch_id), views.facilities
    )
    return diff_readings(
        before_df,
        lake.table("silver_energy").read(),
        energy_log.in_cells(affected_cells),
    )
