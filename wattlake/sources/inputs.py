"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattlake.schemas import INPUT_TABLES
from wattlake.settings import Settings
from wattlake.sources import files


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table with an inferred schema, so missing columns are absent, not null."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream that picks up new files in the table's directory."""
    name = f"{table}.parquet"
    size = files.file_size(spark, f"{data_dir}/{name}")
    # The file source requires a directory or a glob, so match a single file with a glob.
    path = f"{data_dir}/{name}" if size is None else f"{data_dir}/{{{name}}}"
    return bounded_stream_reader(spark, INPUT_TABLES[table]).parquet(path)


def bounded_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches to the configured number of bytes.

    ``maxFileAge`` is raised because by default Spark skips files more than a week older than the
    newest one, such as restored copies.
    """
    max_bytes = Settings.of(spark).max_bytes_per_batch
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )
