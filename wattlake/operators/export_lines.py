"""Bronze capacity and billing: audit columns and row hashes for CSV export lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wattlake.functions.hashing import row_hash
from wattlake.functions.numbers import finite
from wattlake.functions.text import empty_to_null
from wattlake.schemas import CAPACITY_LINE

SOURCE_SYSTEM = "CSV_FACILITY_EXPORT"
AUDIT_COLUMNS = (
    "_ingestion_timestamp",
    "_source_system",
    "_source_file",
    "_batch_id",
    "_row_hash",
)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every ``double`` column."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return df.withColumns({name: finite(name) for name in double_cols})


def add_bronze_audit(
    lines: DataFrame, line_schema: StructType, run_time: datetime
) -> DataFrame:
    """Add the Bronze audit columns to CSV export lines.

    ``_row_hash`` covers only the columns in ``line_schema``, so a line's hash is stable across
    exports and runs.
    """
    return nullify_non_finite(lines).withColumns(
        {
            "_ingestion_timestamp": F.lit(run_time.isoformat()),
            "_source_system": F.lit(SOURCE_SYSTEM),
            "_batch_id": F.lit(f"csv_{run_time:%Y%m%d_%H%M%S}"),
            "_row_hash": row_hash(line_schema.names),
        }
    )


def find_duplicate_capacity_lines(reports: DataFrame) -> DataFrame:
    """Return one row per group of duplicate capacity lines.

    Duplicates match on all report columns after Bronze normalization. Lines are grouped by row
    hash, so only four narrow columns are shuffled.
    """
    string_cols = [
        field.name for field in CAPACITY_LINE if field.dataType == StringType()
    ]
    group_cols = ["row_hash", "facility_id", "report_timestamp"]
    return (
        nullify_non_finite(reports)
        .withColumns({name: empty_to_null(name) for name in string_cols})
        .withColumn("row_hash", row_hash(CAPACITY_LINE.names))
        .groupBy(*group_cols)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count("*").alias("copies"),
            F.count_distinct("export_date").alias("export_days"),
            F.min("export_date").alias("first_export_date"),
            F.max("export_date").alias("last_export_date"),
        )
        .filter("copies > 1")
        .select(
            "first_line_id",
            *group_cols,
            "copies",
            "export_days",
            "first_export_date",
            "last_export_date",
        )
    )
