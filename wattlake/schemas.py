"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_INSTANT = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Server capacity export record. Manually entered columns remain strings until Silver.
CAPACITY_LINE = _schema(
    facility_id=_TEXT,
    report_timestamp=_TEXT,
    report_hour=_LONG,
    total_rack_units=_LONG,
    occupied_rack_units=_LONG,
    server_utilization_pct=_TEXT,
    rack_type=_TEXT,
    cooling_temp_celsius=_DOUBLE,
    cooling_efficiency_pue=_TEXT,
    active_servers=_LONG,
    failed_servers=_LONG,
    maintenance_servers=_LONG,
    network_throughput_gbps=_TEXT,
    network_utilization_pct=_DOUBLE,
    report_source=_TEXT,
)

NUMBERED_CAPACITY_LINE = StructType([*_schema(line_id=_LONG), *CAPACITY_LINE])

# Billing export record: one row per contract per day.
BILLING_LINE = _schema(
    facility_id=_TEXT,
    billing_date=_DATE,
    customer_id=_TEXT,
    customer_name=_TEXT,
    contract_type=_TEXT,
    rack_count=_LONG,
    power_allocation_kw=_DOUBLE,
    monthly_rate_usd=_DOUBLE,
    daily_revenue_usd=_DOUBLE,
    contract_start_date=_DATE,
    contract_end_date=_DATE,
    invoice_status=_TEXT,
    report_source=_TEXT,
)

QUEUE_MESSAGE = _schema(message_id=_TEXT, enqueued_at=_INSTANT, body=_TEXT)

INPUT_TABLES = {
    "facilities": _schema(
        facility_id=_TEXT, facility_metro=_TEXT, facility_region=_TEXT
    ),
    "grid_regions": _schema(eia_region=_TEXT, facility_id=_TEXT),
    "energy_responses": _schema(
        response_id=_LONG, eia_region=_TEXT, fetched_at=_INSTANT, body=_TEXT
    ),
    "energy_readings": _schema(
        reading_id=_LONG,
        eia_period=_TEXT,
        eia_respondent=_TEXT,
        eia_respondent_name=_TEXT,
        eia_type=_TEXT,
        eia_type_name=_TEXT,
        eia_value=_TEXT,
        eia_value_units=_TEXT,
        facility_id=_TEXT,
        eia_region=_TEXT,
        _ingestion_timestamp=_TEXT,
        _source_system=_TEXT,
        _source_endpoint=_TEXT,
        _batch_id=_TEXT,
        _is_valid=BooleanType(),
    ),
    "capacity_reports": StructType(
        [*_schema(line_id=_LONG, export_date=_DATE), *CAPACITY_LINE]
    ),
    "billing_records": BILLING_LINE,
    "webhook_deliveries": _schema(
        delivery_id=_LONG, received_at=_INSTANT, body=BinaryType(), signature=_TEXT
    ),
    "rfi_projects": _schema(project_id=_TEXT, company_id=_TEXT),
    "rfi_responses": _schema(
        response_id=_LONG, project_id=_TEXT, fetched_at=_INSTANT, body=_TEXT
    ),
    "envelope_pushes": _schema(push_id=_LONG, received_at=_INSTANT, body=_TEXT),
    "queue_messages": QUEUE_MESSAGE,
    "rfi_project_additions": _schema(project_id=_TEXT, company_id=_TEXT),
    "sensor_messages": _schema(message_offset=_LONG, received_at=_INSTANT, value=_TEXT),
}

# Field names for normalized ticket events, RFI events and their union. All fields are strings.
TICKET_FIELDS = (
    "source",
    "event_type",
    "ingested_at",
    "ticket_id",
    "subject",
    "status",
    "priority",
    "requester_email",
    "agent_email",
    "group_name",
    "created_at",
    "updated_at",
    "raw_payload",
)
RFI_FIELDS = (
    "source",
    "event_type",
    "ingested_at",
    "company_id",
    "project_id",
    "rfi_id",
    "subject",
    "status",
    "created_by",
    "created_at",
    "updated_at",
)
EVENT_FIELDS = (
    *(name for name in TICKET_FIELDS if name in RFI_FIELDS),
    *(name for name in TICKET_FIELDS if name not in RFI_FIELDS),
    *(name for name in RFI_FIELDS if name not in TICKET_FIELDS),
)
