"""Silver capacity: typed, flagged and deduplicated server-capacity reports.

Deduplication runs before validation, so a correction without a utilization value removes the
report. Unlike in Silver energy, reports from unknown facilities are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null, with_column_once
from wattlake.functions.numbers import finite, parse_number, percent
from wattlake.functions.times import parse_wall_clock
from wattlake.operators.facilities import add_facility, filter_known_facilities
from wattlake.operators.promotion import row_count_aggregates, aggregate_by_key
from wattlake.operators.ranking import deduplicate, deduplicate_hot_keys

REPORT_KEY = ("facility_id", "report_timestamp", "rack_type")

# Exclusive thresholds for the three flags: utilization in percent, degrees Celsius, and power usage
# effectiveness.
HIGH_UTILIZATION_PCT = 80
COOLING_ALERT_CELSIUS = 25
EFFICIENT_PUE = 1.5

_NUMBERS_AS_TEXT = (
    "server_utilization_pct",
    "cooling_efficiency_pue",
    "network_throughput_gbps",
)
_DOUBLES = ("cooling_temp_celsius", "network_utilization_pct")
_FLAGS = {
    "is_high_utilization": f"server_utilization_pct > {HIGH_UTILIZATION_PCT}",
    "is_cooling_alert": f"cooling_temp_celsius > {COOLING_ALERT_CELSIUS}",
    "is_pue_efficient": f"cooling_efficiency_pue < {EFFICIENT_PUE}",
}


def cast_reports(bronze: DataFrame) -> DataFrame:
    """Cast the timestamps and numbers of Bronze capacity rows. Unparseable values become null."""
    numeric_columns = {name: parse_number(name) for name in _NUMBERS_AS_TEXT}
    numeric_columns.update({name: finite(name) for name in _DOUBLES})
    parsed_df = with_column_once(
        bronze, "report_timestamp", parse_wall_clock("report_timestamp")
    )
    return parsed_df.withColumns(numeric_columns)


def add_availability(reports: DataFrame) -> DataFrame:
    """Add ``availability_pct``, the percentage of servers that are active."""
    total_servers = F.expr(
        "double(active_servers) + failed_servers + maintenance_servers"
    )
    return reports.withColumn(
        "availability_pct", percent("active_servers", total_servers, 2)
    )


def add_flags(reports: DataFrame) -> DataFrame:
    """Add the utilization, cooling and efficiency flags. A flag is false if its measure is null."""
    return reports.withColumns(
        {name: F.expr(f"({rule}) IS TRUE") for name, rule in _FLAGS.items()}
    )


def deduplicate_reports(
    typed_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the highest-precedence row for each report, whether or not it is valid.

    ``partition_cols`` must be derived from the report key, such as its date. The output is then
    range-partitioned by them, so writing a table partitioned the same way needs no extra shuffle.
    """
    key = [*partition_cols, *REPORT_KEY]
    order_by = [column.desc() for column in _precedence()]
    if partition_cols:
        typed_df = deduplicate_hot_keys(
            typed_df, REPORT_KEY, order_by
        ).repartitionByRange(*key)
    return deduplicate(typed_df, key, order_by)


def usable_reports(
    typed_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate reports, drop invalid ones, and add availability and flags."""
    valid_df = deduplicate_reports(typed_df, partition_cols).filter(_is_valid_report())
    return valid_df.transform(add_availability).transform(add_flags)


def get_valid_reports(typed_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the Silver rows of known facilities, without audit columns, as input for reporting."""
    return filter_known_facilities(
        usable_reports(typed_df), facilities, "report_timestamp"
    )


def promote_reports(
    typed_df: DataFrame,
    facilities: DataFrame,
    run_time: datetime,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the full Silver capacity table, keeping extra input columns such as audit columns.

    The partitioning from :func:`deduplicate_reports` is preserved if facilities can be broadcast.
    """
    return add_facility(
        usable_reports(typed_df, partition_cols), facilities, "report_timestamp"
    ).withColumns(
        {
            "_silver_promotion_timestamp": F.lit(run_time.isoformat()),
            "_silver_layer": F.lit("silver"),
        }
    )


def build_promotion_report(typed_df: DataFrame) -> DataFrame:
    """Count input, dropped and output rows per facility and date."""
    return (
        aggregate_by_key(typed_df, REPORT_KEY, _precedence(), "server_utilization_pct")
        .groupBy("facility_id", F.to_date("report_timestamp").alias("report_date"))
        .agg(*row_count_aggregates(_is_valid_report()))
    )


def reconcile_exports(typed_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the total, promoted, superseded and invalid lines of each export."""
    line_counts = typed_df.groupBy("export_date").agg(F.count("*").alias("lines"))
    deduped_counts = (
        deduplicate_reports(typed_df)
        .groupBy("export_date")
        .agg(F.count("*").alias("won"))
    )
    silver_counts = silver.groupBy("export_date").agg(
        F.count("*").alias("silver_lines"),
        F.count_if("is_cooling_alert").alias("cooling_alerts"),
    )
    counts = line_counts.join(deduped_counts, "export_date", "left").join(
        silver_counts, "export_date", "left"
    )
    return counts.fillna(0).selectExpr(
        "export_date",
        "lines",
        "silver_lines",
        "lines - won AS superseded_lines",
        "won - silver_lines AS invalid_lines",
        "cooling_alerts",
    )


def _is_valid_report() -> Column:
    return all_not_null("facility_id", "report_timestamp", "server_utilization_pct")


def _precedence() -> list[Column]:
    """Return descending sort keys that prefer the latest export, then its earliest line."""
    return [F.col("export_date"), F.bitwise_not("line_id")]
