"""Tables stored as plain Parquet directories, with idempotent writes."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.functions.columns import ColumnLike, as_column
from wattlake.sources import files

# Second-level partition column that splits each date into hash buckets. It is dropped on read.
BUCKET_COLUMN = "key_bucket"

_SCHEMA_FILE = "_schema.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Snappy, the default, cannot compress the hex hashes and ids that make up most of a stored row.
_COMPRESSION = "zstd"

# Date partitions are few and large. With fewer shuffle buckets, several would hash to one task.
_MIN_BUCKETS = 200
# A table partition's size is not known up front, so use one salt per this many shuffle partitions.
_PARTITIONS_PER_SALT = 32


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has not been written."""


class WriteResult(NamedTuple):
    """The row count of a write and the partitions (top-level or bucket) that it affected."""

    rows: int
    partitions: list[str]


def partition_name(value: ColumnLike) -> Column:
    """Format a date or simple string as it appears in a partition directory name."""
    return F.coalesce(as_column(value).cast("string"), F.lit(_NULL_PARTITION))


def get_date_partitions(df: DataFrame, date_column: ColumnLike) -> list[str]:
    """Return the sorted, distinct date partition names in ``df``."""
    return sorted(df.agg(F.collect_set(partition_name(date_column))).first()[0])


def in_partitions(date_column: ColumnLike, partitions: Collection[str]) -> Column:
    """Build a filter on the given date partitions. Null dates never match."""
    dates = [F.expr(f"DATE '{name}'") for name in partitions if name != _NULL_PARTITION]
    return as_column(date_column).isin(dates)


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance rows by their partition columns before a write to avoid small files.

    On a large cluster, each partition is salted to spread it over several tasks. Adaptive query
    execution then coalesces small shuffle partitions and splits large ones to even out the tasks.
    """
    if not columns:
        return df
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.spark_partition_id() % max(shuffle_partitions // _PARTITIONS_PER_SALT, 1)
    salted_df = df.withColumn("_share", salt)
    return salted_df.hint(
        "rebalance", max(shuffle_partitions, _MIN_BUCKETS), *columns, "_share"
    ).drop("_share")


@dataclass(frozen=True)
class Table:
    """A Parquet directory, optionally partitioned by dates or simple strings.

    The schema is stored alongside the data, so empty tables are readable and partition columns
    keep their type and position. The directory remains compatible with any Parquet reader.

    Partitions are identified by their top-level value, or by ``<date>/<bucket>`` if the table is
    also partitioned by ``BUCKET_COLUMN``.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.exists(self.spark, f"{self.path}/{_SCHEMA_FILE}")

    def schema(self) -> StructType:
        """Return the schema that the table was written with."""
        if not self.exists():
            raise MissingTableError(f"no table is stored at {self.path}")
        schema_json = files.read_text(self.spark, f"{self.path}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def folder(self, *values: str) -> str:
        """Return the directory path for the given leading partition values."""
        segments = [
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        ]
        return "/".join([self.path, *segments])

    def partitions(self, *values: str) -> list[str]:
        """List the sorted values of the next partition column under the given leading values."""
        prefix = f"{self.partition_by[len(values)]}="
        names = files.list_names(self.spark, self.folder(*values))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        if partitions is None:
            return self.read_folders([self.path])
        return self.read_folders(self._stored_folders(partitions))

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given table directories using the stored schema."""
        schema = self.schema()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names).drop(BUCKET_COLUMN)

    def replace(self, df: DataFrame, *, clustered: bool = False) -> DataFrame:
        """Overwrite the whole table with ``df`` and return it as read back from storage.

        Set ``clustered`` to skip the shuffle when each task already holds only a few partitions.
        """
        if not clustered:
            df = cluster_by(df, self.partition_by)
        writer = df.write.partitionBy(*self.partition_by).mode("overwrite")
        writer.options(partitionOverwriteMode="static").parquet(
            self.path, compression=_COMPRESSION
        )
        self._declare(df.schema)
        return self.read()

    def overwrite_partitions(
        self, df: DataFrame, *, clustered: bool = False
    ) -> WriteResult:
        """Overwrite only the partitions present in ``df``."""
        if not clustered:
            df = cluster_by(df, self.partition_by)
        return self._write(df, "overwrite")

    def rebuild_partitions(
        self, df: DataFrame, partitions: Collection[str], *, clustered: bool = False
    ) -> None:
        """Overwrite the given partitions with ``df``, truncating any that receive no rows."""
        result = self.overwrite_partitions(df, clustered=clustered)
        for partition_path in self._stored_folders(
            set(partitions).difference(result.partitions)
        ):
            df.drop(*self.partition_by).limit(0).write.mode("overwrite").parquet(
                partition_path
            )

    def add_missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> WriteResult:
        """Append rows whose key is not already in the table, or in ``partitions`` if given."""
        if self.exists():
            df = df.join(
                self.read(partitions).select(*key_columns), list(key_columns), "anti"
            )
        return self.append(df)

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows. Unlike the other writes, this leaves idempotency to the caller."""
        return self._write(cluster_by(df, self.partition_by), "append")

    def _stored_folders(self, partitions: Collection[str]) -> list[str]:
        paths = [self.folder(*name.split("/")) for name in sorted(partitions)]
        return [path for path in paths if files.exists(self.spark, path)]

    def _write(self, df: DataFrame, mode: str) -> WriteResult:
        self._declare(df.schema)
        observation = Observation()
        partition_columns = self.partition_by[
            : 2 if BUCKET_COLUMN in self.partition_by else 1
        ]
        partition_names = F.collect_set(
            F.concat_ws("/", *map(partition_name, partition_columns))
        )
        observed_df = df.observe(
            observation, F.count("*").alias("rows"), partition_names.alias("partitions")
        )
        writer = observed_df.write.partitionBy(*self.partition_by).mode(mode)
        writer = writer.options(partitionOverwriteMode="dynamic")
        writer.parquet(self.path, compression=_COMPRESSION)
        metrics = observation.get
        return WriteResult(metrics["rows"], sorted(metrics["partitions"]))

    def _declare(self, schema: StructType) -> None:
        if not self.exists():
            files.create_text_file(
                self.spark, f"{self.path}/{_SCHEMA_FILE}", schema.json()
            )
        elif mismatched_columns := set(schema.names).symmetric_difference(
            self.schema().names
        ):
            raise ValueError(
                f"the rows and {self.path} differ in the columns {sorted(mismatched_columns)}"
            )
