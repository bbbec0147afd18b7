"""Test report and monitoring jobs against hand-calculated results for small edge-case inputs.

All names and addresses are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from typing import Any, NamedTuple

import pytest

from tests.helpers import (
    FACILITIES,
    GRID_REGIONS,
    Row,
    write_input_files,
    assert_same_rows,
    at,
    delivery,
    reading,
    report,
    collect_rows,
    sensor_message,
)
from wattlake.jobs import discover_input_jobs
from wattlake.schemas import INPUT_TABLES


class Example(NamedTuple):
    """A job's input tables and expected output in ``columns``, after filtering by ``where``."""

    tables: dict[str, list[Row]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def clock(day_time: str) -> datetime:
    return datetime.fromisoformat(f"2025-03-{day_time}")


def instant(day_time: str) -> datetime:
    return at(f"2025-03-{day_time}")


def readings(*rows: tuple) -> list[Row]:
    """Build energy readings from (March timestamp, value, optional column overrides) tuples."""
    return [
        reading(n, f"2025-03-{r[0]}", r[1], **dict(*r[2:])) for n, r in enumerate(rows)
    ]


def reports(*rows: tuple) -> list[Row]:
    """Build capacity reports from (March timestamp, column overrides) tuples."""
    return [
        report(n, f"2025-03-{time}") | overrides
        for n, (time, overrides) in enumerate(rows)
    ]


def make_server_fields(active: int) -> Row:
    return {
        "active_servers": active,
        "failed_servers": 1000 - active,
        "maintenance_servers": 0,
    }


def racks(occupied: int, utilization: int = 50, **overrides: Any) -> Row:
    units = {"total_rack_units": 100, "occupied_rack_units": occupied}
    return units | {"server_utilization_pct": str(utilization)} | overrides


def make_cooling_fields(celsius: float, utilization: int = 50, **overrides: Any) -> Row:
    return {
        "cooling_temp_celsius": celsius,
        "server_utilization_pct": str(utilization),
    } | overrides


def make_billing_line(
    day_of_month: int,
    customer: str | None,
    revenue_usd: float | None = None,
    **overrides: Any,
) -> Row:
    line = {
        "facility_id": "A-1",
        "billing_date": day(day_of_month),
        "customer_name": customer,
    }
    return line | {"daily_revenue_usd": revenue_usd} | overrides


def tickets(*rows: tuple) -> list[Row]:
    """Build webhook deliveries from (ticket ID, March update time, status, optional fields)."""
    bodies = [
        {
            "ticket_id": r[0],
            "ticket_updated_at": f"2025-03-{r[1]}",
            "ticket_status": r[2],
        }
        | dict(*r[3:])
        for r in rows
    ]
    return [delivery(delivery_id, body) for delivery_id, body in enumerate(bodies)]


def push(push_id: int, received_at: str, *envelopes: Row) -> Row:
    return {
        "push_id": push_id,
        "received_at": instant(received_at),
        "body": json.dumps(envelopes),
    }


def make_pushed_ticket(
    ticket_id: str, updated_at: str, source: str = "freshdesk"
) -> Row:
    return {
        "data": {
            "source": source,
            "ticket_id": ticket_id,
            "updated_at": f"2025-03-{updated_at}",
        }
    }


def queued(*bodies: Row | str) -> list[Row]:
    payloads = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    metadata = {"enqueued_at": instant("10T00")}
    return [
        metadata | {"message_id": f"m{n}", "body": body}
        for n, body in enumerate(payloads)
    ]


def make_rfi(rfi_id: int, updated_at: str, status: str) -> Row:
    key_fields = {"source": "procore", "project_id": "70", "rfi_id": rfi_id}
    return key_fields | {"updated_at": f"2025-{updated_at}Z", "status": status}


def poll(response_id: int, fetched_at: str, *update_times: str) -> Row:
    records = [
        {"id": 1, "project_id": 70, "updated_at": f"2025-03-{ts}"}
        for ts in update_times
    ]
    metadata = {
        "response_id": response_id,
        "project_id": "70",
        "fetched_at": instant(fetched_at),
    }
    return metadata | {"body": json.dumps(records)}


def make_ingestion_fields(day_time: str) -> Row:
    return {"_ingestion_timestamp": f"2025-03-{day_time}"}


A2 = {"facility_id": "A-2"}
B1 = {"facility_id": "B-1"}
TICKET_CREATED_FIELDS = {"ticket_created_at": "2025-03-01T00"}
SMALL_STD = 0.001 / math.sqrt(14)

EXAMPLES = {
    "billing_revenue_summary": Example(
        {
            "billing_records": [
                *[make_billing_line(1, "Bo", 10.0, invoice_status=" PAID ")] * 2,
                make_billing_line(2, " bo", -4.0, invoice_status="overdue"),
                make_billing_line(1, "Al", 6.004, invoice_status="void"),
                make_billing_line(1, None, None, facility_id="GONE"),
            ]
        },
        "facility_region lines revenue_usd paid_usd overdue_usd other_usd customers top_customer",
        [
            ("West", 3, 12.004, 10.0, -4.0, 6.004, 2, "al"),
            (None, 1, 0.0, 0.0, 0.0, 0.0, 0, None),
        ],
    ),
    "billing_daily_movements": Example(
        {
            "billing_records": [
                *[
                    make_billing_line(1, name, rack_count=2)
                    for name in ("same", "gone", "more", "less")
                ],
                *[
                    make_billing_line(4, name, rack_count=2)
                    for name in ("SAME", "SAME", "more", "More")
                ],
                *[make_billing_line(4, name) for name in ("less", "come", None)],
            ]
        },
        "customer previous_date previous_racks racks movement",
        [
            ("gone", day(1), 2, None, "lost"),
            ("more", day(1), 2, 4, "expanded"),
            ("less", day(1), 2, 0, "reduced"),
            ("come", day(1), None, 0, "new"),
        ],
    ),
    "customer_energy_allocation": Example(
        {
            "energy_readings": readings(("01T00", 100), ("02T00", 40), ("03T00", 0)),
            "billing_records": [
                *[
                    make_billing_line(day_num, "al", power_allocation_kw=1.0)
                    for day_num in (1, 3, 9)
                ],
                make_billing_line(1, "bo", power_allocation_kw=3.0),
                make_billing_line(2, "bo", power_allocation_kw=0.0),
            ],
        },
        "customer days allocated_mwh allocated_cost_usd",
        [("al", 2, 25.0, 2000.0), ("bo", 1, 75.0, 6000.0), (None, 1, 40.0, 3200.0)],
    ),
    "revenue_at_sla_risk": Example(
        {
            "capacity_reports": reports(
                ("01T00", make_server_fields(989)), ("02T00", make_server_fields(990))
            ),
            "billing_records": [
                *[
                    make_billing_line(day_num, "al", 10.0 * day_num)
                    for day_num in (1, 2, 5)
                ],
                make_billing_line(1, "bo", 0.009),
            ],
        },
        "customer revenue_usd at_risk_revenue_usd unrated_revenue_usd at_risk_days at_risk_share",
        [("al", 80.0, 10.0, 50.0, 1, 0.125), ("bo", 0.009, 0.009, 0.0, 1, None)],
    ),
    "contract_runoff": Example(
        {
            "billing_records": [
                make_billing_line(1, "older export", monthly_rate_usd=1000.0),
                make_billing_line(
                    2, "al", monthly_rate_usd=1.0, contract_end_date=date(2025, 5, 1)
                ),
                make_billing_line(
                    2, "bo", monthly_rate_usd=2.0, contract_start_date=date(2025, 4, 2)
                ),
            ]
        },
        "month contracts monthly_rate_usd expiring_rate_usd",
        [
            (date(2025, 4, 1), 1, 1.0, 0.0),
            (date(2025, 5, 1), 2, 3.0, 1.0),
            (date(2028, 3, 1), 1, 2.0, 0.0),
        ],
        where="month NOT BETWEEN '2025-06-01' AND '2028-02-01'",
    ),
    "capacity_headroom": Example(
        {
            "capacity_reports": reports(
                ("01T11:59:59", racks(0, 99)),
                ("01T12", racks(0, 90)),
                ("08T12", racks(101)),
                ("09T00", racks(0, total_rack_units=0)),
                ("08T00", racks(10) | A2),
                ("08T00", racks(5) | B1),
                ("08T00", racks(5, facility_id="C-1")),
            )
        },
        "facility_id free_rack_units is_overcommitted peak_utilization_7d_pct region_rank",
        [
            ("A-1", -1, True, 90.0, 2),
            ("A-2", 90, False, 50.0, 1),
            ("B-1", 95, False, 50.0, 1),
            ("C-1", 95, False, 50.0, 1),
        ],
    ),
    "cooling_alert_episodes": Example(
        {
            "capacity_reports": reports(
                ("08T23", make_cooling_fields(26, 10)),
                ("08T23:30", make_cooling_fields(28, 20)),
                ("09T00", make_cooling_fields(27, 60)),
                ("09T01", make_cooling_fields(25)),
                ("09T02", make_cooling_fields(25.5)),
            )
        },
        "first_hour last_hour alert_hours alert_reports max_temp_celsius avg_utilization_pct",
        [
            (clock("08T23"), clock("09T00"), 2, 3, 28.0, 30.0),
            (clock("09T02"), clock("09T02"), 1, 1, 25.5, 50.0),
        ],
    ),
    "sla_monthly_report": Example(
        {
            "capacity_reports": reports(
                *[(f"0{day_num}T00", make_server_fields(900)) for day_num in (1, 2, 4)],
                ("05T00", make_server_fields(990)),
                ("06T00", make_server_fields(999)),
                ("07T00", {}),
            )
        },
        "platinum_days gold_days at_risk_days unknown_days avg_availability_pct"
        " longest_at_risk_run",
        [(1, 1, 3, 1, 93.78, 2)],
    ),
    "capacity_reporting_gaps": Example(
        {
            "capacity_reports": reports(
                *[(f"{day_num}T00", {}) for day_num in (10, 13, 14)],
                ("18T00", A2),
                ("17T00", B1),
            )
        },
        "facility_id gap_start gap_end missing_days is_open",
        [
            ("A-1", day(11), day(12), 2, False),
            ("A-1", day(15), day(18), 4, True),
            ("B-1", day(18), day(18), 1, True),
            ("C-1", day(10), day(18), 9, True),
        ],
    ),
    "capacity_quality_suite": Example(
        {
            "capacity_reports": [
                report(1, "2025-03-09T23:00:00", 100),
                report(2, "2025-03-09T22:59:59", 100.1),
                *[report(line_id, None, "n/a", facility_id=None) for line_id in (3, 4)],
            ]
        },
        "check_name records_failed lines overall_passed",
        [
            ("no_null_critical_columns", 4, 4, False),
            ("value_range_server_utilization_pct", 1, 4, False),
            ("no_duplicate_records", 2, 4, False),
            ("valid_facility_ids", 2, 4, False),
            ("timestamp_freshness", 1, 4, False),
        ],
    ),
    "capacity_repeated_rows": Example(
        {
            "capacity_reports": [
                report(7, "t", 80, report_source="", export_date=day(2)),
                report(5, "t", 80, cooling_temp_celsius=math.nan),
                report(6, "t", 80),
                report(1, "t", 80.0),
            ]
        },
        "first_line_id copies export_days first_export_date last_export_date",
        [(5, 3, 2, day(2), day(10))],
    ),
    "energy_gap_report": Example(
        {
            "energy_readings": readings(
                ("08T21", None),
                ("08T22", 0),
                ("08T23", -1),
                ("09T02:30", 5),
                ("09T03", 5),
            )
        },
        "gap_start gap_end missing_hours rejected_hours",
        [(clock("08T23"), clock("09T01"), 3, 1)],
    ),
    "energy_gap_fill": Example(
        {
            "energy_readings": readings(
                ("09T00", 0), ("09T07", 60), ("09T07:30", 80), ("09T15", 1)
            )
        },
        "hour_start demand_mwh fill_state",
        [
            (clock("09T00"), 0.0, "observed"),
            (clock("09T07"), 70.0, "observed"),
            (clock("09T15"), 1.0, "observed"),
            *[
                (clock(f"09T{hour:02}"), 10.0 * hour, "interpolated")
                for hour in range(1, 7)
            ],
            *[(clock(f"09T{hour:02}"), None, "missing") for hour in range(8, 15)],
        ],
    ),
    "demand_anomaly_alerts": Example(
        {
            "energy_readings": readings(
                ("01T05", 0),
                *[(f"{day_num:02}T05", 99999) for day_num in range(2, 15)],
                ("15T05", 99999.001),
                ("16T05", 50000),
                *[(f"{day_num:02}T06", day_num) for day_num in range(1, 7)],
                ("07T06", 1000),
            )
        },
        "measurement_timestamp baseline_points baseline_mean_mwh baseline_std_mwh direction",
        [(clock("16T05"), 14, 99999 + 0.001 / 14, SMALL_STD, "drop")],
    ),
    "energy_cost_rollup": Example(
        {
            "energy_readings": [
                *readings(
                    ("01T00", 10), ("02T00", 20), ("01T00", 10, A2), ("01T00", 0, B1)
                ),
                reading(9, "2025-02-28T00", 10),
            ]
        },
        "level facility_region facility_id estimated_cost_usd share_of_parent daily_change_pct",
        [
            ("company", None, None, 3200.0, None, 100.0),
            *[
                (level, "West", None, 3200.0, 1.0, 100.0)
                for level in ("region", "metro")
            ],
            ("facility", "West", "A-1", 2400.0, 0.75, 50.0),
            ("facility", "West", "A-2", 800.0, 0.25, None),
            ("region", "South", None, 0.0, 0.0, None),
            ("metro", "South", None, 0.0, None, None),
            ("facility", "South", "B-1", 0.0, None, None),
        ],
        where="month = '2025-03-01'",
    ),
    "regional_peak_hours": Example(
        {
            "energy_readings": readings(
                *[(f"01T0{hour}", 5) for hour in range(6)],
                ("01T05", 3, {"eia_region": "R2"}),
                ("01T05", 8, A2),
            )
        },
        "peak_rank hour_start regional_demand_mwh facility_count top_facility_id"
        " top_facility_share",
        [
            (1, clock("01T05"), 16.0, 2, "A-1", 0.5),
            *[
                (hour + 2, clock(f"01T0{hour}"), 5.0, 1, "A-1", 1.0)
                for hour in range(4)
            ],
        ],
    ),
    "gold_batch_lineage": Example(
        {
            "energy_readings": readings(
                ("01T00", 10, {"_batch_id": "old"}),
                ("01T01", 10, {"_batch_id": "old"}),
                ("01T00", 30, {"_batch_id": "new"} | make_ingestion_fields("11T00")),
                ("01T02", None, {"_batch_id": "bad"}),
                ("02T00", None, {"_batch_id": "bad"}),
            )
        },
        "bronze_batch_id rows_offered rows_used energy_mwh energy_share",
        [("old", 2, 1, 10.0, 0.25), ("new", 1, 1, 30.0, 0.75), ("bad", 1, 0, 0.0, 0.0)],
    ),
    "feature_target_correlations": Example(
        {
            "energy_readings": readings(
                ("01T00", 1), ("02T00", 2), ("03T00", 3), ("05T00", 1)
            )
        },
        "feature null_rows pairs correlation",
        [
            ("total_energy_mwh", 0, 3, -0.5),
            ("energy_demand_lag_1d", 1, 2, None),
            ("avg_pue", 4, 0, None),
        ],
        where="feature IN ('total_energy_mwh', 'energy_demand_lag_1d', 'avg_pue')",
    ),
    "hourly_demand_forecast": Example(
        {
            "energy_readings": readings(
                ("01T00", 0),
                ("02T00", 10),
                ("05T00", 3),
                ("01T01", 7),
                ("01T00", 4, A2),
            )
        },
        "facility_id measurement_hour observations alpha forecast_mwh series_rmse_mwh",
        [
            ("A-1", 0, 3, 0.3, 3.0, math.sqrt(50)),
            ("A-1", 1, 1, 0.3, 7.0, math.sqrt(50)),
            ("A-2", 0, 1, 0.1, 4.0, None),
        ],
    ),
    "energy_ingest_profile": Example(
        {
            "energy_readings": readings(
                ("02T00", 1),
                ("01T23", 1, {"eia_region": "r1", "_is_valid": None}),
                ("99T00", None, {"eia_region": None, "facility_id": "UNKNOWN-X"}),
            )
        },
        "total_records regions facilities first_period last_period valid_records",
        [(3, 2, 2, clock("01T23"), clock("02T00"), 1)],
    ),
    "unknown_facilities": Example(
        {
            "energy_readings": readings(
                ("01T00", 1), *[("01T00", 1, {"facility_id": None})] * 2
            ),
            "capacity_reports": reports(("01T00", {"facility_id": "a-1"})),
            "billing_records": [make_billing_line(1, "al", facility_id=" A-1")] * 2,
        },
        "dataset facility_id row_count",
        [("energy", None, 2), ("capacity", "a-1", 1), ("billing", " A-1", 2)],
    ),
    "ticket_resolution_times": Example(
        {
            "webhook_deliveries": tickets(
                (1, "01T02", " Resolved", TICKET_CREATED_FIELDS),
                (1, "01T05", "open"),
                (2, "01T12", "closed", TICKET_CREATED_FIELDS),
                (2, "01T12", "pending"),
                (3, "01T01", "closed", {"ticket_created_at": "2025-03-02T00"}),
                (4, "01T01", "open", {"ticket_priority": None}),
            )
        },
        "priority tickets timed_tickets reopened_tickets mean_hours median_hours p90_hours",
        [("", 3, 2, 1, 7.0, 7.0, 11.0), (None, 1, 0, 0, None, None, None)],
    ),
    "ticket_backlog_daily": Example(
        {
            "webhook_deliveries": tickets(
                (1, "10T00", "open"),
                (1, "18T00", "closed"),
                (2, "16T23:59:59", "Pending", {"agent": {"email": "kim@desk.example"}}),
                (2, "17T01", "resolved"),
            )
        },
        "backlog_date backlog pending unassigned stale",
        [
            *[(day(day_num), 1, 0, 1, 0) for day_num in range(10, 16)],
            (day(16), 2, 1, 1, 0),
            (day(17), 1, 0, 1, 1),
        ],
    ),
    "ticket_channel_reconciliation": Example(
        {
            "webhook_deliveries": tickets(
                *[(1, "01T02", "open")] * 2, (2, "01T02", "open"), (3, "01T02", "open")
            ),
            "envelope_pushes": [
                push(
                    1,
                    "10T00",
                    make_pushed_ticket("1", "01T03+01:00"),
                    make_pushed_ticket("2", "01T04"),
                ),
                push(2, "10T00", make_pushed_ticket("3", "01T02", "Freshdesk")),
            ],
        },
        "ticket_id webhook_only_changes push_only_changes shared_changes sync_state",
        [
            ("1", 0, 0, 1, "level"),
            ("2", 1, 1, 0, "push_ahead"),
            ("3", 1, 0, 0, "webhook_only"),
        ],
    ),
    "rfi_open_aging": Example(
        {
            "queue_messages": queued(
                make_rfi(1, "03-12T23:45:01", "open"),
                make_rfi(2, "03-12T23:45", "open"),
                make_rfi(3, "02-26T23:45", "open"),
                *[make_rfi(4, time, "open") for time in ("03-01T00", "03-03T00")],
                *[make_rfi(4, time, "closed") for time in ("03-02T00", "03-07T00")],
            )
        },
        "rfis open_under_7d open_7_to_21d open_21d_plus oldest_open_days mean_days_to_close",
        [(4, 1, 1, 1, 21.0, 2.5)],
    ),
    "event_schema_drift": Example(
        {
            "queue_messages": queued(
                '{"café": 1, "cafè": "1", "status": null}', "{}", "[]"
            )
        },
        "source field_name json_type share is_declared",
        [
            ("unknown", "café", "number", 0.5, False),
            ("unknown", "cafè", "string", 0.5, False),
            ("unknown", "status", "null", 0.5, True),
        ],
    ),
    "event_delivery_lag": Example(
        {
            "rfi_projects": [{"project_id": "70", "company_id": "4"}],
            "rfi_responses": [
                poll(1, "10T05", "10T04", "10T02"),
                poll(2, "10T09", "10T05+01:00"),
            ],
            "webhook_deliveries": tickets((1, "10T13", "open"), (2, "never", "open")),
        },
        "channel events timed_events early_events late_events max_lag_hours",
        [("poll", 2, 2, 0, 1, 3.0), ("webhook", 2, 1, 1, 0, -1.0)],
    ),
    "capacity_alert_stream": Example(
        {
            "capacity_reports": reports(
                ("09T01", make_cooling_fields(30, 81)),
                ("09T02", make_cooling_fields(26, 81)),
                ("09T02:59", make_cooling_fields(25, 81)),
                ("09T03", make_cooling_fields(math.nan, 80)),
            )
        },
        "window_start reports hot_reports busy_reports max_temp_celsius alert",
        [
            (clock("09T00"), 3, 2, 3, 30.0, "both"),
            (clock("09T01"), 4, 2, 3, 30.0, "utilization"),
            (clock("09T02"), 3, 1, 2, 26.0, "utilization"),
        ],
    ),
    "demand_cooling_join_stream": Example(
        {
            "energy_readings": readings(
                ("08T23", 15001), ("09T00", 16000), ("09T01", 15000)
            ),
            "capacity_reports": reports(
                ("09T00", make_cooling_fields(26)),
                ("09T01", make_cooling_fields(27)),
                ("09T02", make_cooling_fields(40)),
                ("08T23", make_cooling_fields(25)),
            ),
        },
        "hour_start peak_demand_mwh alert_lines max_temp_celsius first_alert_at",
        [
            (clock("08T23"), 15001.0, 1, 26.0, clock("09T00")),
            (clock("09T00"), 16000.0, 2, 27.0, clock("09T00")),
        ],
    ),
    "energy_batch_quality_stream": Example(
        {
            "energy_readings": readings(
                ("01T00", 100000, {"_batch_id": "good"}),
                ("01T00", 100001),
                ("01T00", None),
                ("01T00", "n/a", A2),
            )
        },
        "records null_cells out_of_range duplicate_records invalid_facilities passed",
        [(1, 0, 0, 0, 0, True), (3, 1, 1, 2, 1, False)],
    ),
    "envelope_dedup_stream": Example(
        {
            "envelope_pushes": [
                push(
                    1,
                    "11T00",
                    {"id": 7, "data": {}},
                    {"id": "", "data": {}},
                    {"data": {}},
                ),
                push(2, "01T00", {"id": "7"}, *[{"id": "7", "data": {}}] * 2),
            ]
        },
        "push_id envelope_index envelope_id copies",
        [(2, 1, "7", 3), (1, 1, None, 1), (1, 2, None, 1)],
    ),
    "ticket_state_upsert": Example(
        {
            "webhook_deliveries": tickets(
                (7, "02T00", "open"),
                ("7", "02T01+01:00", None),
                (7, "01T00", "closed"),
                (7, "never", "closed"),
                ("0", "01T00", "open"),
            )
        },
        "ticket_id delivery_id status subject updated_at first_updated_at deliveries",
        [("7", 1, None, "", instant("02T00"), instant("01T00"), 3)],
    ),
    "webhook_reject_rate_stream": Example(
        {
            "webhook_deliveries": [
                delivery(1, {}, "2025-03-09T02:00"),
                delivery(2, "é".encode(), "2025-03-09T02:14:59.999999"),
                delivery(3, {}, "2025-03-09T02:15") | {"body": None},
            ]
        },
        "window_start accepted invalid_signature invalid_json reject_rate body_bytes",
        [(instant("09T02"), 1, 0, 1, 0.5, 4), (instant("09T02:15"), 0, 1, 0, 1.0, 0)],
    ),
    "metered_energy_daily": Example(
        {
            "sensor_messages": [
                sensor_message(1, "s1", "2025-03-18T23:45", 99),
                sensor_message(2, "s1", "2025-03-19T00:45+01:00", "8"),
                sensor_message(3, "s1", "2025-03-19T00:06", 20),
                sensor_message(4, "s2", "2025-03-19T00:36", 12),
                sensor_message(5, "s2", "2025-03-19T23:39", 10),
                sensor_message(6, "s3", "2025-03-19T00:10", 50),
                sensor_message(7, "s3", "2025-03-19T00:10", None),
                sensor_message(8, "s1", "2025-03-19T00:10", 1, facility="GONE"),
            ]
        },
        "measurement_date sensors energy_kwh energy_cost_usd coverage_pct peak_power_kw",
        [(day(18), 1, 2.0, 0.16, 25 / 24, 8.0), (day(19), 2, 17.8, 1.424, 2.5, 20.0)],
    ),
    "facility_daily_scorecard": Example(
        {
            "energy_readings": readings(("01T00", 5), ("02T00", 6)),
            "capacity_reports": reports(("01T00", make_server_fields(999))),
            "sensor_messages": [sensor_message(1, "s1", "2025-03-01T00", 50)],
            "billing_records": [
                *[make_billing_line(1, "al", 1.5, power_allocation_kw=20.0)] * 2,
                make_billing_line(3, "al", math.inf),
                make_billing_line(1, "al", 1.0, facility_id="GONE"),
            ],
        },
        "date feeds total_energy_mwh sla_tier revenue_after_energy_usd unused_contracted_kw",
        [
            (day(1), 4, 5.0, "platinum", -0.5, -30.0),
            (day(2), 1, 6.0, None, None, None),
            (day(3), 1, None, None, None, None),
        ],
    ),
    "point_in_time_training_set": Example(
        {
            "energy_readings": readings(
                ("01T00", 10, make_ingestion_fields("01T23:59:59")),
                ("01T00", 20, make_ingestion_fields("02T00")),
                ("01T00", None, make_ingestion_fields("05T00")),
                ("02T00", 40, make_ingestion_fields("02T05")),
                ("02T01", 1, make_ingestion_fields("never")),
                ("03T00", 7, make_ingestion_fields("04T00")),
            )
        },
        "date total_energy_mwh energy_demand_lag_1d demand_rolling_7d_avg final_total_mwh"
        " target_next_day_demand_mwh",
        [(day(1), 10.0, None, 10.0, None, 41.0), (day(2), 40.0, 20.0, 30.0, 41.0, 7.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, run_ahead, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    default_tables = dict.fromkeys(INPUT_TABLES, ())
    default_tables.update(facilities=FACILITIES, grid_regions=GRID_REGIONS)

    def run_job(job):
        data_dir = write_input_files(
            root / job, **default_tables | EXAMPLES[job].tables
        )
        return collect_rows(
            discover_input_jobs()[job](spark, data_dir).filter(EXAMPLES[job].where)
        )

    return run_ahead(test_job_gives_the_worked_result, run_job)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_gives_the_worked_result(results, job):
    columns = EXAMPLES[job].columns.split()
    expected = [dict(zip(columns, row, strict=True)) for row in EXAMPLES[job].expected]
    assert_same_rows(results[(job,)].result(), expected)
