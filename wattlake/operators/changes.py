"""Change detection for incremental runs: before/after diffs of the Silver and Gold energy data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.operators.silver_energy import LANDING_ORDER

_RESTATEMENT_THRESHOLD_MWH = 0.001


def diff_readings(
    before: DataFrame, after: DataFrame, is_affected: Column
) -> DataFrame:
    """Compare two Silver energy snapshots, returning one row per hour and series found in either.

    ``action`` is ``insert``, ``delete``, ``update`` (the source Bronze row changed, even if the
    value did not) or ``unchanged``. Only rows matching ``is_affected`` can differ and are compared.
    """
    key_cols = ["measurement_timestamp", "facility_id", "source_region"]
    value_cols = ["energy_demand_mwh", "demand_tier", "bronze_batch_id"]
    previous_demand = "energy_demand_mwh AS previous_demand_mwh"
    origin = (
        f"struct({', '.join(name for name in LANDING_ORDER if name in before.columns)})"
    )
    old = (
        before.filter(is_affected)
        .selectExpr(*key_cols, previous_demand, f"{origin} AS origin")
        .alias("old")
    )
    new = (
        after.filter(is_affected)
        .selectExpr(*key_cols, *value_cols, f"{origin} AS origin")
        .alias("new")
    )
    action = (
        F.when(F.isnull("old.origin"), "insert")
        .when(F.isnull("new.origin"), "delete")
        .when(F.equal_null("old.origin", "new.origin"), "unchanged")
        .otherwise("update")
    )
    diff_df = old.join(
        new, [F.expr(f"old.{name} <=> new.{name}") for name in key_cols], "full"
    ).select(
        *[F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in key_cols],
        action.alias("action"),
        "previous_demand_mwh",
        *value_cols,
    )
    unaffected_df = after.filter(~is_affected).selectExpr(
        *key_cols, "'unchanged'", previous_demand, *value_cols
    )
    return diff_df.union(unaffected_df)


def diff_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two energy KPI snapshots, returning one row per facility and date found in either.

    ``change_type`` is ``inserted``, ``deleted``, ``restated`` or ``unchanged``.
    """
    key_cols = ["facility_id", "measurement_date"]
    previous_cols = {
        "total_energy_mwh": "previous_total_mwh",
        "data_points": "previous_data_points",
    }
    value_cols = ["total_energy_mwh", "peak_demand_mwh", "data_points"]
    old = before.select(*key_cols, *previous_cols).withColumnsRenamed(previous_cols)
    is_restated = F.expr(
        "data_points <> previous_data_points"
        f" OR abs(total_energy_mwh - previous_total_mwh) > {_RESTATEMENT_THRESHOLD_MWH}"
    )
    change_type = (
        F.when(F.isnull("previous_data_points"), "inserted")
        .when(F.isnull("data_points"), "deleted")
        .when(is_restated, "restated")
        .otherwise("unchanged")
    )
    joined_df = old.join(after.select(*key_cols, *value_cols), key_cols, "full")
    return joined_df.select(
        *key_cols,
        change_type.alias("change_type"),
        *previous_cols.values(),
        *value_cols,
    )
