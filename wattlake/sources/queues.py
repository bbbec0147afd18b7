"""A directory-backed message queue with one producer and multiple consumers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.schemas import QUEUE_MESSAGE
from wattlake.sources import files
from wattlake.sources.inputs import bounded_stream_reader
from wattlake.sources.tables import Table


@dataclass(frozen=True)
class Queue:
    """A queue stored as Parquet files. Consumers use checkpoints instead of acknowledgements."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Queue:
        """Open the queue, creating it if needed so a consumer can start before the producer."""
        files.create_folder(spark, path)
        return cls(spark, path)

    def put(self, messages_df: DataFrame, batch_name: str) -> int:
        """Enqueue messages not already in the given batch and return the row count.

        Files are never rewritten, so consumers see each message once even if a put is retried.
        """
        table = Table(self.spark, self.path, ("batch",))
        batch_df = messages_df.withColumn("batch", F.lit(batch_name))
        return table.add_missing(batch_df, ["message_id"], [batch_name]).rows

    def stream(self) -> DataFrame:
        """Read the messages as a stream of size-limited micro-batches."""
        reader = bounded_stream_reader(self.spark, QUEUE_MESSAGE)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read all messages in the queue."""
        return self.spark.read.schema(QUEUE_MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )
