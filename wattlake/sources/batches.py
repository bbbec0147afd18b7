"""Append-only batch logs that back the incremental tables.

Parquet has no atomic update, so a job that reads a partition, merges into it and writes it back
can lose rows if it fails partway. Incremental jobs therefore run two idempotent steps:

1. Write the batch, pre-aggregated as far as the job allows, to a date-partitioned log.
2. Rebuild the affected dates of the target table from the same dates of the log.

Replaying a batch overwrites the same files, a rerun recovers from a failure at any point, and late
rows need no watermark. :class:`BucketedLog` hash-buckets each date by a key, so a late row
rebuilds only its bucket. Where Spark's state store already holds the result for each key,
:class:`ChangeLog` stores just the rows that each batch changed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.hashing import row_hash
from wattlake.settings import Settings
from wattlake.sources import files
from wattlake.sources.tables import BUCKET_COLUMN, Table, partition_name

# Bucket partition names (``<date>/<bucket>``), or ``None`` for the whole table.
Scope = Collection[str] | None

_BATCH = "log_batch"


def content_hash(df: DataFrame) -> str:
    """Return a deterministic hash of the rows, so a replayed batch gets the same id."""
    checksum = F.sum(F.xxhash64(row_hash(df.columns)).cast("decimal(20,0)"))
    return f"{int(df.agg(checksum).first()[0] or 0) % 2**64:016x}"


class BatchLog:
    """A log of batches, partitioned by a date column and then by batch id."""

    def __init__(self, spark: SparkSession, path: str, date_column: str) -> None:
        self.day = date_column
        self._table = Table(spark, path, (date_column, _BATCH))

    def append(
        self, df: DataFrame, batch_id: int | str, *, clustered: bool = False
    ) -> list[str]:
        """Write a batch, overwriting any earlier attempt, and return the affected partitions.

        A batch id must not be reused for different rows.
        """
        batch_df = df.withColumn(_BATCH, F.lit(str(batch_id)))
        return self._table.overwrite_partitions(
            batch_df, clustered=clustered
        ).partitions

    def exists(self) -> bool:
        """Return whether any batch has been written, even an empty one."""
        return self._table.exists()

    def read(
        self, partitions: Collection[str] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the given date or bucket partitions (default: all), excluding batch ``without``."""
        df = self._table.read(partitions)
        return (df if without is None else df.filter(F.col(_BATCH) != without)).drop(
            _BATCH
        )


class BucketedLog(BatchLog):
    """A batch log that, like its downstream tables, is partitioned by date and key hash bucket.

    Its methods take and return bucket partitions ("cells", named ``<date>/<bucket>``) instead of
    dates. All logs in a directory share one bucket count, fixed when the first of them is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_column: str, key: str
    ) -> None:
        super().__init__(spark, path, date_column)
        self.layout = (date_column, BUCKET_COLUMN)
        self._key = key
        self._table = replace(
            self._table, partition_by=(date_column, BUCKET_COLUMN, _BATCH)
        )

    def append(
        self, df: DataFrame, batch_id: int | str, *, clustered: bool = False
    ) -> list[str]:
        return super().append(self.with_bucket(df), batch_id, clustered=clustered)

    def cells_of(self, batch_id: int | str) -> list[str]:
        """Return the bucket partitions that contain rows of a stored batch."""
        batch_df = self._table.read().filter(F.col(_BATCH) == str(batch_id))
        return batch_df.agg(F.collect_set(self._cell_name())).first()[0]

    def in_cells(self, partitions: Collection[str]) -> Column:
        """Build a filter on the given bucket partitions, for the log or a downstream table."""
        return self._cell_name().isin(list(partitions))

    def by_cell(self, table: Table) -> Table:
        """Return a handle to a downstream table that is partitioned by date and bucket."""
        return replace(table, partition_by=self.layout)

    def builds(self, table: Table) -> bool:
        """Return whether a table is bucketed; false if it is missing or a full run wrote it."""
        return table.exists() and BUCKET_COLUMN in table.schema().names

    def refresh(
        self,
        table: Table,
        partitions: Scope,
        build_fn: Callable[[Scope], DataFrame],
        *,
        clustered: bool = False,
    ) -> Scope:
        """Rebuild the given bucket partitions, or the whole table if it is not bucketed yet.

        ``build_fn`` returns the table's rows for a scope. Set ``clustered`` if each of its tasks
        holds only a few bucket partitions. Returns the scope that was rebuilt.
        """
        if partitions is not None and self.builds(table):
            if partitions:
                df = self.with_bucket(build_fn(partitions))
                self.by_cell(table).rebuild_partitions(
                    df, partitions, clustered=clustered
                )
            return partitions
        self.by_cell(table).replace(
            self.with_bucket(build_fn(None)), clustered=clustered
        )
        return None

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the bucket column to dated rows. Rows that already have it keep their sort order."""
        return (
            df
            if BUCKET_COLUMN in df.columns
            else df.withColumn(BUCKET_COLUMN, self.bucket())
        )

    def bucket(self) -> Column:
        """Return the expression that hashes a row's key to its bucket number."""
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets))

    def _cell_name(self) -> Column:
        return F.concat_ws("/", partition_name(self.day), self.bucket())

    @cached_property
    def _buckets(self) -> int:
        spark = self._table.spark
        path = f"{posixpath.dirname(self._table.path)}/_buckets"
        if not files.exists(spark, path):
            files.create_text_file(spark, path, str(Settings.of(spark).merge_buckets))
        return int(files.read_text(spark, path))


class ChangeLog:
    """A keyed merge-on-read table, stored as the rows that each batch upserted.

    A batch reads nothing and writes only its own changes, so the table stays readable throughout.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self._key = key
        self._table = Table(spark, path, (_BATCH,))

    def exists(self) -> bool:
        """Return whether any batch has been written, even an empty one."""
        return self._table.exists()

    def next_number(self) -> int:
        """Return the highest stored batch number plus one, or 0 if there is none."""
        return max(map(int, self._table.partitions()), default=-1) + 1

    def put(self, changes_df: DataFrame, batch_number: int) -> None:
        """Write a batch of upserts, overwriting any earlier attempt at that batch."""
        batch_df = changes_df.withColumn(_BATCH, F.lit(batch_number).cast("bigint"))
        self._table.overwrite_partitions(batch_df, clustered=True)

    def read(self) -> DataFrame:
        """Return each key's rows from the latest batch that changed it."""
        batch_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc(_BATCH))
        )
        return (
            self._table.read()
            .withColumn("_age", batch_rank)
            .filter("_age = 1")
            .drop("_age", _BATCH)
        )
