"""Readers and writers for daily CSV exports.

Each export is named ``<prefix>_<yyyyMMdd>.csv``. Source systems deliver it as a single file of
that name. This module writes it as an ``export=<name>`` directory of part files, so that a day can
be processed by several tasks. Both layouts can coexist in one directory. Part files may be
gzipped.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake import schemas
from wattlake.session import with_conf
from wattlake.sources import files
from wattlake.sources.inputs import bounded_stream_reader
from wattlake.sources.tables import cluster_by

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "recursiveFileLookup": True}

# Values may contain newlines, so files are not splittable. Cap their size to keep tasks small.
_MAX_LINES_PER_FILE = 1_000_000

# ``monotonically_increasing_id`` stores the row's position within its task in the lower 33 bits.
_IDS_PER_TASK = 2**33
_FILES_PER_TASK = 2**10

_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class ExportFeed:
    """Definition of a daily export feed.

    Attributes:
        prefix: The file name prefix.
        schema: The CSV columns, in file order.
        date_column: The column that assigns each row to a daily export.
        keeps_order: Whether line order matters. If so, rows are sorted by ``line_id`` on write and
            are assigned a ``line_id`` that increases within each export on read.
    """

    prefix: str
    schema: StructType
    date_column: str
    keeps_order: bool = False

    def export_name(self, date_stamp: Column) -> Column:
        """Build the export name for a ``yyyyMMdd`` date stamp."""
        return F.concat(F.lit(f"{self.prefix}_"), date_stamp, F.lit(".csv"))


CAPACITY_EXPORTS = ExportFeed(
    "server_capacity", schemas.CAPACITY_LINE, "export_date", keeps_order=True
)
# Capacity exports with explicit line numbers.
NUMBERED_CAPACITY_EXPORTS = ExportFeed(
    "server_capacity", schemas.NUMBERED_CAPACITY_LINE, "export_date"
)
BILLING_EXPORTS = ExportFeed("billing", schemas.BILLING_LINE, "billing_date")


def write_exports(
    df: DataFrame, feed: ExportFeed, export_dir: str, *, compressed: bool = False
) -> None:
    """Write one export per date in ``df``, overwriting existing exports for those dates only.

    ``compressed`` gzips the part files. This costs no parallelism, since files are never split.
    """
    export_name = feed.export_name(F.date_format(feed.date_column, "yyyyMMdd"))
    if feed.keeps_order:
        partitioned_df = df.repartitionByRange(feed.date_column, "line_id")
        df = partitioned_df.withColumn("export", export_name).sortWithinPartitions(
            "export", "line_id"
        )
    else:
        df = cluster_by(df, [feed.date_column]).withColumn("export", export_name)
    (
        df.select(*feed.schema.names, "export")
        .write.partitionBy("export")
        .mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=_MAX_LINES_PER_FILE
        )
        .options(**_DIALECT)
        .csv(export_dir, compression="gzip" if compressed else None)
    )


def read_exports(
    spark: SparkSession,
    feed: ExportFeed,
    export_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Read the exports in an inclusive date range, adding ``_source_file`` and ``export_date``.

    Exports outside the range are not opened. Values that do not match their column type are null.
    """
    if not files.exists(spark, export_dir):
        raise FileNotFoundError(f"no export folder at {export_dir}")
    pattern = re.compile(
        rf"(?:export=)?{re.escape(feed.prefix)}_(\d{{4}})(\d\d)(\d\d)\.csv"
    )
    paths = [
        f"{export_dir}/{name}"
        for name in files.list_names(spark, export_dir)
        if (match := pattern.fullmatch(name))
        and start_date.isoformat() <= "-".join(match.groups()) <= end_date.isoformat()
    ]
    return read_export_files(spark, feed, paths)


def read_export_files(
    spark: SparkSession, feed: ExportFeed, paths: list[str]
) -> DataFrame:
    """Read export files or directories in one scan, adding ``_source_file`` and ``export_date``."""
    if feed.keeps_order:
        spark = _single_file_task_session(spark)
    df = spark.read.schema(feed.schema).options(**_READ_OPTIONS).csv(paths)
    path = F.col("_metadata.file_path")
    date_stamp = F.substring(F.substring_index(path, f"{feed.prefix}_", -1), 1, 8)
    order_columns = (
        {"line_id": _line_order(F.col("_metadata.file_name"))}
        if feed.keeps_order
        else {}
    )
    export_date = F.try_to_date(date_stamp, "yyyyMMdd")
    return df.withColumns(
        {
            **order_columns,
            "_source_file": feed.export_name(date_stamp),
            "export_date": export_date,
        }
    )


def stream_export_paths(
    spark: SparkSession, feed: ExportFeed, export_dir: str
) -> DataFrame:
    """Stream the ``path`` of each of the feed's files as it arrives in ``export_dir``."""
    reader = bounded_stream_reader(spark, _FILE_LISTING).format("binaryFile")
    files_df = reader.options(
        pathGlobFilter="*.{csv,csv.gz}", recursiveFileLookup=True
    ).load(export_dir)
    feed_pattern = rf"/(?:export=)?{re.escape(feed.prefix)}_\d{{8}}\.csv(?:/[^/]+)?$"
    return files_df.select("path").filter(F.col("path").rlike(feed_pattern))


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first line of a CSV file."""
    return next(csv.reader([files.read_first_line(spark, path)]), [])


def _single_file_task_session(spark: SparkSession) -> SparkSession:
    """Return a session whose file open cost fills a partition, so each task reads one file."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return with_conf(
        spark,
        {
            "spark.sql.files.openCostInBytes": max_partition_bytes,
            "spark.sql.files.maxPartitionNum": None,
        },
    )


def _line_order(file_name: Column) -> Column:
    """Build a line id ordered by part file and then by 1-based position within the file.

    CSV has no row index. If every task reads exactly one file, however, a line's position in its
    task equals its position in the file. This is stable across retries and needs no shuffle.
    """
    task_id = F.substring_index(F.substring_index(file_name, "-", 2), "-", -1)
    file_index = F.substring_index(F.substring_index(file_name, ".csv", 1), "c", -1)
    part_number = task_id.try_cast("bigint") * _FILES_PER_TASK + file_index.try_cast(
        "bigint"
    )
    first_id = (
        F.zeroifnull(F.when(file_name.startswith("part-"), part_number)) * _IDS_PER_TASK
        + 1
    )
    return first_id + F.monotonically_increasing_id() % _IDS_PER_TASK
