"""Reports on requests for information (RFIs) in construction projects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import with_column_once
from wattlake.functions.text import fold
from wattlake.functions.times import hours_between, instant_literal, parse_instant
from wattlake.operators.events import RFI_SOURCE
from wattlake.operators.history import build_version_history

RFI_KEY = ("project_id", "rfi_id")


def extract_status_events(events: DataFrame) -> DataFrame:
    """Extract the RFI key, normalized status and parsed update time, dropping incomplete events."""
    has_ids = F.expr("project_id <> '' AND rfi_id <> ''")
    rfi_events = events.filter((F.col("source") == RFI_SOURCE) & has_ids)
    return (
        with_column_once(rfi_events, "updated_at", parse_instant("updated_at"))
        .select(*RFI_KEY, "updated_at", fold("status").alias("status"))
        .filter("updated_at IS NOT NULL AND status IS NOT NULL")
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per RFI from :func:`extract_status_events` output.

    Events may be in any order. Ties on ``updated_at`` resolve to the alphabetically first status.
    """
    deduplicated = events.groupBy(*RFI_KEY, "updated_at").agg(
        F.min("status").alias("status")
    )
    return build_version_history(
        deduplicated, RFI_KEY, "updated_at", "status"
    ).selectExpr(
        *RFI_KEY,
        "version_number AS period_number",
        "status",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def summarize_rfi_aging(history: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize open RFIs by age bucket, closure count and mean time to close per project."""
    duration_days = (
        hours_between("valid_from", F.coalesce("valid_to", instant_literal(as_of))) / 24
    )
    # Emulate ``lead``: copy each period into the previous period's group to expose the next status.
    periods = (
        history.withColumn("days", duration_days)
        .withColumn("back", F.expr("explode(array(0, 1))"))
        .groupBy(*RFI_KEY, F.expr("period_number - back"))
        .agg(
            F.expr("bool_or(back = 0 AND is_current) AS is_current"),
            F.expr(
                "max(days) FILTER (WHERE back = 0 AND status = 'open') AS days_open"
            ),
            F.expr("bool_or(back = 1 AND status = 'closed') AS ends_closed"),
        )
        .withColumn("age", F.expr("IF(is_current, days_open, NULL)"))
        .withColumn("days_to_close", F.expr("IF(ends_closed, days_open, NULL)"))
    )
    return periods.groupBy("project_id").agg(
        F.count_if("is_current").alias("rfis"),
        F.count("age").alias("open_rfis"),
        F.expr("count_if(age < 7) AS open_under_7d"),
        F.expr("count_if(age >= 7 AND age < 21) AS open_7_to_21d"),
        F.expr("count_if(age >= 21) AS open_21d_plus"),
        F.max("age").alias("oldest_open_days"),
        F.count("days_to_close").alias("closures"),
        F.avg("days_to_close").alias("mean_days_to_close"),
    )
