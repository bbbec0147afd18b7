"""Data quality check suites for the Bronze tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import wall_clock_literal
from wattlake.operators.quality import (
    Check,
    Fresh,
    InRange,
    ForeignKey,
    NotNull,
    OneOf,
    Unique,
)
from wattlake.schemas import BILLING_LINE

ENERGY_SUITE_NAME = "energy_bronze_validation"
INVALID_IDS_TABLE = "energy_invalid_facility_ids"
FRESHNESS_HOURS = 25
INVOICE_STATUSES = ("paid", "pending", "overdue")

ENERGY_NOT_NULL = NotNull(("eia_period", "facility_id", "eia_value"))
ENERGY_IN_RANGE = InRange("eia_value", 0, 100_000)
ENERGY_UNIQUE = Unique(("eia_period", "facility_id", "eia_region"))


def energy_facility_check(grid_regions: DataFrame) -> ForeignKey:
    """Return a foreign key check that each reading's facility is mapped to a grid region."""
    return ForeignKey("facility_id", grid_regions, INVALID_IDS_TABLE)


def energy_checks(grid_regions: DataFrame, run_time: datetime) -> list[Check]:
    """Return the checks for Bronze energy."""
    return [
        ENERGY_NOT_NULL,
        ENERGY_IN_RANGE,
        ENERGY_UNIQUE,
        energy_facility_check(grid_regions),
        Fresh("_ingestion_timestamp", FRESHNESS_HOURS, wall_clock_literal(run_time)),
    ]


def capacity_checks(facilities: DataFrame) -> list[Check]:
    """Return the capacity export checks. Freshness is measured at the end of the export date."""
    end_of_day = F.date_add("export_date", 1).cast("timestamp_ntz")
    return [
        NotNull(("facility_id", "report_timestamp", "server_utilization_pct")),
        InRange("server_utilization_pct", 0, 100),
        Unique(("facility_id", "report_timestamp", "rack_type")),
        ForeignKey("facility_id", facilities),
        Fresh("report_timestamp", FRESHNESS_HOURS, end_of_day),
    ]


def billing_checks(facilities: DataFrame) -> list[Check]:
    """Return the billing checks. Lines have no key, so uniqueness is checked on all fields."""
    return [
        NotNull(("facility_id", "customer_id", "daily_revenue_usd")),
        InRange("daily_revenue_usd", 0, 100_000),
        Unique(BILLING_LINE.names),
        ForeignKey("facility_id", facilities),
        OneOf("invoice_status", INVOICE_STATUSES),
    ]
