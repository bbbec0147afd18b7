"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import hashlib
import hmac
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake import sql_specs
from wattlake.schemas import INPUT_TABLES

Row = dict[str, Any]

# End timestamp of the sample data, and the dummy secret used to sign its webhooks.
RUN_TIME = datetime(2025, 3, 19, 23, 45)
SAMPLE_SECRET = "fixture-secret"
STOP_MESSAGE = "stopped by the test"

FACILITIES = [
    {"facility_id": "A-1", "facility_metro": "Arden", "facility_region": "West"},
    {"facility_id": "A-2", "facility_metro": "Arden", "facility_region": "West"},
    {"facility_id": "B-1", "facility_metro": "Arden", "facility_region": "South"},
    {"facility_id": "C-1", "facility_metro": "Côte", "facility_region": "South"},
]
GRID_REGIONS = [
    {"eia_region": "R1", "facility_id": "A-1"},
    {"eia_region": "R2", "facility_id": "A-1"},
    {"eia_region": "R3", "facility_id": "B-1"},
    {"eia_region": "R4", "facility_id": "GONE"},
]


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def reading(
    reading_id: int, period: str | None, value: object, **overrides: Any
) -> Row:
    """Build a Bronze energy reading row."""
    return {
        "reading_id": reading_id,
        "eia_period": period,
        "eia_value": None if value is None else str(value),
        "facility_id": "A-1",
        "eia_region": "R1",
        "_ingestion_timestamp": "2025-03-10T00:00:00",
        "_batch_id": "eia_R1_20250310_000000",
        "_is_valid": value is not None,
    } | overrides


def report(
    line_id: int, timestamp: str | None, utilization: object = 50, **overrides: Any
) -> Row:
    """Build a capacity report row."""
    return {
        "line_id": line_id,
        "export_date": date(2025, 3, 10),
        "facility_id": "A-1",
        "report_timestamp": timestamp,
        "rack_type": "blade",
        "server_utilization_pct": None if utilization is None else str(utilization),
    } | overrides


def sign_webhook(body: bytes | None, secret: str = SAMPLE_SECRET) -> str:
    """Compute a webhook's HMAC-SHA256 signature with the standard library."""
    return hmac.new(secret.encode(), body or b"", hashlib.sha256).hexdigest()


def delivery(
    delivery_id: int, body: Any, received_at: str = "2025-03-10T12:00:00"
) -> Row:
    """Build a webhook delivery with a valid signature. Non-bytes bodies are serialized as JSON."""
    payload = body if isinstance(body, bytes) else json.dumps(body).encode()
    return {
        "delivery_id": delivery_id,
        "received_at": at(received_at),
        "body": payload,
        "signature": sign_webhook(payload),
    }


def sensor_message(
    offset: int,
    sensor_id: str,
    measured_at: str,
    power_kw: object,
    facility: str = "A-1",
) -> Row:
    """Build a message for the power sensor feed."""
    payload = {
        "sensor_id": sensor_id,
        "facility_id": facility,
        "measured_at": measured_at,
        "power_kw": power_kw,
    }
    return {
        "message_offset": offset,
        "received_at": at("2025-03-19"),
        "value": json.dumps(payload),
    }


def write_csv_export(
    data_dir: Path, filename: str, columns: Sequence[str], rows: Sequence[Row]
) -> None:
    """Write the given columns of ``rows`` as CSV to the ``capacity_exports`` landing directory."""
    (data_dir / "capacity_exports").mkdir(exist_ok=True)
    with open(data_dir / "capacity_exports" / filename, "w") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def make_arrow_table(table_name: str, rows: Sequence[Row]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns are set to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Row]
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_input_files(data_dir: Path, **tables: Sequence[Row]) -> str:
    """Append one Parquet file to each given input table and return the data directory path."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"part-{part_number}.parquet",
        )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame as a list of dicts. Timestamps are timezone-aware."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]


def load_sql(job_name: str) -> str:
    """Load a job's SQL statement, using the sample secret for webhook signatures."""
    return sql_specs.load_sql(job_name, SAMPLE_SECRET)


def run_sql(statement: str, data_dir: str) -> list[Row]:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table_name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: Sequence[Row], expected: Sequence[Row], tolerance: float = 1e-9
) -> None:
    """Assert rows match on the expected columns, ignoring order. Doubles use ``tolerance``."""
    assert len(actual) == len(expected)
    if not expected:
        return
    is_double = {
        name: any(isinstance(row[name], float) for row in expected)
        for name in expected[0]
    }
    columns = sorted(is_double, key=is_double.__getitem__)
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, left, right in zip(columns, actual_row, expected_row, strict=True):
            if is_double[name] and None not in (left, right):
                is_equal = math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = left == right
            assert is_equal, f"{name} differs: {actual_row} != {expected_row}"


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_parquet_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet part files under ``directory``."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
