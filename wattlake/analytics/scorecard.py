"""Daily facility scorecard combining demand, metered power, capacity and billing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACILITY_DAY_KEY = ["facility_id", "date"]
_DEMAND_COLUMNS = ("total_energy_mwh",)
_CAPACITY_COLUMNS = (
    "avg_server_utilization_pct",
    "avg_network_throughput_gbps",
    "sla_tier",
)
_METERED_COLUMNS = ("energy_kwh", "energy_cost_usd", "coverage_pct", "peak_power_kw")
_BILLING_COLUMNS = ("revenue_usd", "contracted_kw")


def build_daily_scorecard(
    kpis: DataFrame,
    summary: DataFrame,
    metered: DataFrame,
    billing: DataFrame,
    facilities: DataFrame,
) -> DataFrame:
    """Return one row per listed facility and date in any feed; ``feeds`` counts those present.

    All feeds are at facility-day grain before the join. Metrics from a missing feed are null.
    """
    daily_billing = billing.groupBy("facility_id", "billing_date").agg(
        F.sum("daily_revenue_usd").alias("revenue_usd"),
        F.sum("power_allocation_kw").alias("contracted_kw"),
    )
    feeds = [
        (kpis, "measurement_date", _DEMAND_COLUMNS),
        (summary, "report_date", _CAPACITY_COLUMNS),
        (metered, "measurement_date", _METERED_COLUMNS),
        (daily_billing, "billing_date", _BILLING_COLUMNS),
    ]
    daily_feeds = [
        df.selectExpr(
            "facility_id", f"{date_col} AS date", *metric_cols, f"1 AS _in_feed_{i}"
        )
        for i, (df, date_col, metric_cols) in enumerate(feeds)
    ]
    feed_count_sql = " + ".join(f"nvl(_in_feed_{i}, 0)" for i in range(len(feeds)))
    return (
        reduce(
            lambda left, right: left.join(right, _FACILITY_DAY_KEY, "full"), daily_feeds
        )
        .join(facilities, "facility_id")
        .selectExpr(
            *_FACILITY_DAY_KEY,
            "facility_region",
            f"{feed_count_sql} AS feeds",
            *(column for _, _, metric_cols in feeds for column in metric_cols),
            "revenue_usd - energy_cost_usd AS revenue_after_energy_usd",
            "contracted_kw - peak_power_kw AS unused_contracted_kw",
        )
    )
