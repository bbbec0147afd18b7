"""Billing reports: revenue, customer movements, energy charges, SLA exposure and run-off."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import all_not_null
from wattlake.functions.numbers import round_half_even, sum_or_zero
from wattlake.functions.text import fold
from wattlake.functions.times import day_of_month_bit, month_start
from wattlake.operators.export_lines import nullify_non_finite
from wattlake.operators.facilities import add_facility, filter_known_facilities
from wattlake.operators.gold import energy_cost
from wattlake.operators.joins import join_dimension, salted_join
from wattlake.operators.skew import hot_keys
from wattlake.operators.suites import INVOICE_STATUSES
from wattlake.schemas import BILLING_LINE
from wattlake.scratch import materialize

_FACILITY_DAY_KEY = ["facility_id", "billing_date"]

# 2^14 registers give a sketch of 8 KB with a standard error below 1%.
_SKETCH_PRECISION = 14


def deduplicate_billing_lines(records: DataFrame) -> DataFrame:
    """Drop exact duplicate billing lines and add ``month`` and ``customer`` columns.

    The exported customer id is not a stable key, so customers are identified by normalized name.
    """
    lines = nullify_non_finite(records.select(*BILLING_LINE.names)).distinct()
    return lines.withColumns(
        {"month": month_start("billing_date"), "customer": fold("customer_name")}
    )


def build_skewed_days_condition(records: DataFrame) -> Column | None:
    """Return a predicate matching hot facility-day keys, or ``None`` if there are none."""
    return hot_keys(records, _FACILITY_DAY_KEY)


def summarize_revenue(lines: DataFrame, facilities: DataFrame) -> DataFrame:
    """Sum revenue by invoice status per month, region and contract type, with the top customer."""
    group_cols = ["month", "facility_region", "contract_type"]
    status = fold("invoice_status")
    bucket = F.when(status.isin(*INVOICE_STATUSES), status).otherwise("other")
    revenue_aggs = {"revenue_usd": sum_or_zero("daily_revenue_usd")} | {
        f"{name}_usd": sum_or_zero("daily_revenue_usd", where=F.col("bucket") == name)
        for name in (*INVOICE_STATUSES, "other")
    }
    sort_key = F.struct(-round_half_even(F.col("revenue_usd"), 2), "customer")
    return (
        add_facility(lines, facilities, "customer_id")
        .withColumn("bucket", bucket)
        .groupBy(*group_cols, "customer")
        .agg(
            F.count("*").alias("lines"),
            *[agg.alias(name) for name, agg in revenue_aggs.items()],
        )
        .groupBy(*group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in ("lines", *revenue_aggs)],
            F.count("customer").alias("customers"),
            F.min_by("customer", F.when(F.isnotnull("customer"), sort_key)).alias(
                "top_customer"
            ),
        )
    )


def compute_daily_movements(
    lines: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Return customers that are new, lost, expanded or reduced since a facility's previous export.

    Each customer's rack count is emitted twice: as the current value for its own export and as
    the previous value for the next. A single aggregation then compares all consecutive exports.
    """
    rack_counts = materialize(
        lines.filter(all_not_null("facility_id", "customer"))
        .groupBy(*_FACILITY_DAY_KEY, "customer")
        .agg(sum_or_zero("rack_count").alias("held"))
    )
    date_window = Window.partitionBy("facility_id").orderBy("billing_date")
    export_dates = (
        rack_counts.select(*_FACILITY_DAY_KEY)
        .distinct()
        .withColumn("before", F.lag("billing_date").over(date_window))
        .withColumn("after", F.lead("billing_date").over(date_window))
    )
    stacked_counts = salted_join(
        rack_counts, export_dates, _FACILITY_DAY_KEY, is_hot_key, "customer"
    ).selectExpr(
        "facility_id",
        "customer",
        "stack(2, billing_date, before, NULL, held, after, billing_date, held, NULL)"
        " AS (billing_date, previous_date, previous_racks, racks)",
    )
    movement = (
        F.when(F.isnull("previous_racks"), "new")
        .when(F.isnull("racks"), "lost")
        .when(F.expr("racks > previous_racks"), "expanded")
        .when(F.expr("racks < previous_racks"), "reduced")
    )
    return (
        stacked_counts.filter(all_not_null("billing_date", "previous_date"))
        .groupBy(*_FACILITY_DAY_KEY, "customer", "previous_date")
        .agg(
            F.max("previous_racks").alias("previous_racks"),
            F.max("racks").alias("racks"),
        )
        .withColumn("movement", movement)
        .filter("movement IS NOT NULL")
    )


def allocate_energy(
    lines: DataFrame, kpis: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Allocate each facility's monthly energy and cost to customers pro rata by contracted power.

    Energy on days without qualifying lines is assigned to a null customer to preserve totals.
    """
    customer_power = (
        lines.filter(
            all_not_null(*_FACILITY_DAY_KEY, "customer")
            & F.expr("power_allocation_kw > 0")
        )
        .groupBy(*_FACILITY_DAY_KEY, "customer")
        .agg(F.sum("power_allocation_kw").alias("kw"))
    )
    facility_power = customer_power.groupBy(*_FACILITY_DAY_KEY).agg(
        F.sum("kw").alias("total_kw")
    )
    energy = kpis.selectExpr(
        "facility_id", "measurement_date AS billing_date", "total_energy_mwh"
    )
    daily_totals = energy.join(facility_power, _FACILITY_DAY_KEY, "left")
    shares = salted_join(
        customer_power, daily_totals, _FACILITY_DAY_KEY, is_hot_key, "customer"
    ).unionByName(daily_totals.filter("total_kw IS NULL"), allowMissingColumns=True)
    return (
        shares.groupBy(
            month_start("billing_date").alias("month"), "facility_id", "customer"
        )
        .agg(
            F.count("*").alias("days"),
            F.expr(
                "sum(total_energy_mwh * coalesce(kw / total_kw, 1)) AS allocated_mwh"
            ),
        )
        .withColumn("allocated_cost_usd", energy_cost("allocated_mwh"))
    )


def compute_revenue_at_risk(
    lines: DataFrame, summary: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Sum revenue billed on days when the facility missed its SLA, per customer and month."""
    tiers = summary.selectExpr("facility_id", "report_date AS billing_date", "sla_tier")
    is_at_risk = F.expr("sla_tier = 'at_risk'")
    is_unrated = F.expr("coalesce(sla_tier, 'unknown') = 'unknown'")
    revenue_aggs = {
        "revenue_usd": sum_or_zero("daily_revenue_usd"),
        "at_risk_revenue_usd": sum_or_zero("daily_revenue_usd", where=is_at_risk),
        "unrated_revenue_usd": sum_or_zero("daily_revenue_usd", where=is_unrated),
    }
    at_risk_days_bitmask = F.bit_or(
        F.when(is_at_risk, day_of_month_bit("billing_date"))
    ).alias("day_set")
    at_risk_share = F.expr(
        "IF(revenue_usd >= 0.01, at_risk_revenue_usd / revenue_usd, NULL)"
    )
    customer_lines = lines.filter("customer IS NOT NULL")
    salt_key = F.struct("customer", "daily_revenue_usd")
    return (
        salted_join(
            customer_lines, tiers, _FACILITY_DAY_KEY, is_hot_key, salt_key, "left"
        )
        .groupBy("customer", "month", "facility_id")
        .agg(
            at_risk_days_bitmask,
            *[agg.alias(name) for name, agg in revenue_aggs.items()],
        )
        .groupBy("customer", "month")
        .agg(
            *[F.sum(name).alias(name) for name in revenue_aggs],
            F.expr("bigint(bit_count(coalesce(bit_or(day_set), 0))) AS at_risk_days"),
            F.count("day_set").alias("at_risk_facilities"),
        )
        .withColumn("at_risk_share", at_risk_share)
    )


def contract_runoff(
    records: DataFrame, facilities: DataFrame, as_of_date: date, months: int = 36
) -> DataFrame:
    """Project each facility's contracted capacity and revenue by month, assuming no renewals.

    Current contracts are the lines in each facility's latest export. That filter is applied
    first, so only one day per facility has to be deduplicated rather than the full history.
    """
    latest_dates = records.groupBy("facility_id").agg(
        F.max("billing_date").alias("latest_date")
    )
    latest_dates = materialize(
        latest_dates.join(facilities.select("facility_id"), "facility_id")
    )
    current_contracts = join_dimension(
        records, latest_dates, "facility_id", "inner"
    ).filter("billing_date = latest_date")
    first_month = F.add_months(month_start(F.lit(as_of_date)), 1)
    horizon = F.sequence(
        first_month, F.add_months(first_month, months - 1), F.expr("INTERVAL 1 MONTH")
    )
    is_active = F.expr(
        "month BETWEEN coalesce(contract_start_date, month) AND coalesce(contract_end_date, month)"
    )
    is_expiring = is_active & F.expr("contract_end_date <= last_day(month)")
    return (
        deduplicate_billing_lines(current_contracts)
        .withColumn("month", F.explode(horizon))
        .groupBy("facility_id", "month")
        .agg(
            F.count_if(is_active).alias("contracts"),
            sum_or_zero("rack_count", where=is_active).alias("racks"),
            sum_or_zero("power_allocation_kw", where=is_active).alias("power_kw"),
            sum_or_zero("monthly_rate_usd", where=is_active).alias("monthly_rate_usd"),
            sum_or_zero("monthly_rate_usd", where=is_expiring).alias(
                "expiring_rate_usd"
            ),
        )
    )


def estimate_active_customers(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct customer ids per region and date.

    A null region denotes the total across all regions. The input is scanned once to build one
    HyperLogLog sketch per region and day; longer periods and totals are unions of those sketches.
    """
    valid_records = filter_known_facilities(
        records.filter("customer_id IS NOT NULL"), facilities
    )
    # HLL sketches ignore empty strings, so hash the ids first.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_PRECISION)
    daily_sketches = (
        valid_records.groupBy("facility_region", "billing_date")
        .agg(F.count("*").alias("lines"), sketch.alias("ids"))
        .withColumn("facility_region", F.expr("explode(array(facility_region, NULL))"))
        .groupBy("facility_region", "billing_date")
        .agg(F.sum("lines").alias("lines"), F.hll_union_agg("ids").alias("ids"))
    )
    date_window = Window.partitionBy("facility_region").orderBy(
        F.unix_date("billing_date")
    )
    period_sketches = {
        "customers_1d": F.col("ids"),
        "customers_7d": F.hll_union_agg("ids").over(date_window.rangeBetween(-6, 0)),
        "customers_to_date": F.hll_union_agg("ids").over(date_window),
    }
    estimates = {
        name: F.hll_sketch_estimate(hll) for name, hll in period_sketches.items()
    }
    return daily_sketches.withColumns(estimates).drop("ids")
