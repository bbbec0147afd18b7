"""Parse the raw power-sensor feed into one reading per sensor and timestamp.

A message's ``value`` is a JSON object with ``sensor_id``, ``facility_id``, ``measured_at`` and
``power_kw``. Sensor ids are reused across facilities. A sensor corrects a reading by resending the
same instant, possibly in another time zone. As in Silver, deduplication runs before validation,
so a correction without a valid power value removes the reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null, with_column_once
from wattlake.functions.documents import is_object, parse_json_object
from wattlake.functions.numbers import parse_number
from wattlake.functions.text import empty_to_null
from wattlake.functions.times import parse_instant

SENSOR_KEY = ("facility_id", "sensor_id")

_FIELDS = (*SENSOR_KEY, "measured_at", "power_kw")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed fields, with a rejection ``reason`` if it is invalid."""
    payload = F.when(is_object(F.try_parse_json("value")), F.col("value"))
    reason = (
        F.when(~all_not_null(*SENSOR_KEY), "unidentified")
        .when(F.isnull("measured_at"), "unreadable_time")
        .when(F.expr("(power_kw >= 0) IS NOT TRUE"), "invalid_power")
    )
    return (
        with_column_once(messages, "_fields", parse_json_object(payload, _FIELDS))
        .transform(
            with_column_once, "measured_at", parse_instant("_fields.measured_at")
        )
        .withColumns({name: empty_to_null(f"_fields.{name}") for name in SENSOR_KEY})
        .withColumn("power_kw", parse_number("_fields.power_kw"))
        .withColumn("reason", reason)
        .drop("_fields")
    )


def readings(decoded_df: DataFrame) -> DataFrame:
    """Return the latest message's ``power_kw`` per sensor and timestamp, if it is non-negative."""
    return (
        decoded_df.filter(all_not_null(*SENSOR_KEY, "measured_at"))
        .groupBy(*SENSOR_KEY, "measured_at")
        .agg(F.max_by("power_kw", "message_offset").alias("power_kw"))
        .filter("power_kw >= 0")
    )
