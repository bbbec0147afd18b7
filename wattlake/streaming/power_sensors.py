"""Streaming job that ingests the live power-sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.analytics.power import aggregate_hourly_power
from wattlake.functions.times import utc_date
from wattlake.operators import sensors
from wattlake.sources.batches import Scope
from wattlake.sources.inputs import read_input, stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.streaming.runner import run_batches


def power_sensor_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest sensor messages into Bronze and maintain hourly power aggregates for known facilities.

    Every message is stored, with a reject reason if it is invalid. Late readings and corrections
    cause their hour to be recomputed.
    """
    lake = Lakehouse(spark, output_dir)
    facilities = read_input(spark, data_dir, "facilities")
    bronze = lake.cell_log("bronze_power_sensors", "power_date", "facility_id")
    power_table = lake.table("facility_power")

    def build_hourly_power(cells: Scope) -> DataFrame:
        hourly_power = aggregate_hourly_power(
            sensors.readings(bronze.read(cells))
        ).join(facilities, "facility_id")
        return hourly_power.withColumn("power_date", F.to_date("hour_start"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.refresh(power_table, bronze.append(batch, batch_id), build_hourly_power)

    decoded_messages = sensors.decode_messages(
        stream_input(spark, data_dir, "sensor_messages")
    )
    dated_messages = decoded_messages.withColumn("power_date", utc_date("measured_at"))
    run_batches(dated_messages, process_batch, lake.checkpoint("power_sensors"))
    return power_table.read().drop("power_date")
