"""Storage for Bronze events, rejected records and the ticket outbox."""

from __future__ import annotations

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.events import (
    ORIGIN_COLUMNS,
    ORIGIN_KEY,
    accepted,
    get_dead_letters,
)
from wattlake.operators.ranking import top_n_per_key
from wattlake.schemas import EVENT_FIELDS
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import get_date_partitions

log = logging.getLogger(__name__)

DEFAULT_LIMIT = 50

_LISTING_THREADS = 16

# String columns that are present only for some event types and channels.
_OPTIONAL_COLUMNS = (*EVENT_FIELDS, "record_json", "envelope_id", "push_source")


class UnknownSourceError(LookupError):
    """Raised when no events have been ingested for the requested source."""


def source_key(source: Column) -> Column:
    """Convert a source name to a partition value that is safe on any file system.

    Source names come from the data and may be long, contain slashes or differ only in case. Safe
    names are used as is; others become a sanitized prefix plus a digest.
    """
    prefix = F.regexp_replace(F.substring(source, 1, 32), "[^A-Za-z0-9]", "_")
    digest = F.substring(F.sha2(source, 256), 1, 24)
    return F.when(source.rlike(r"^[a-z0-9_]{1,64}\z"), source).otherwise(
        F.concat_ws("-", prefix, digest)
    )


class EventStore:
    """Stores events from all channels in one table, partitioned by source and batch."""

    def __init__(self, lake: Lakehouse) -> None:
        self.bronze = lake.table("bronze_events")
        self.rejects = lake.table("event_rejects")
        self.outbox = lake.table("ticket_outbox")

    def land(
        self, events_df: DataFrame, batch_id: Column, source_column: str = "source"
    ) -> int:
        """Write a batch of events to Bronze and return the row count.

        Rewriting a batch replaces it and leaves other batches intact. ``source_column`` names the
        column that determines the source partition. Events are usually skewed toward one source,
        so they are not shuffled: each task writes one file per source and batch that it holds.
        """
        bronze_df = _to_bronze_rows(events_df, batch_id, source_column)
        result = self.bronze.overwrite_partitions(bronze_df, clustered=True)
        log.info("landed %d events of %d sources", result.rows, len(result.partitions))
        return result.rows

    def land_missing(
        self, events_df: DataFrame, batch_id: Column, source_column: str = "source"
    ) -> int:
        """Like :meth:`land`, but append only events that are not already in any batch."""
        result = self.bronze.add_missing(
            _to_bronze_rows(events_df, batch_id, source_column), ORIGIN_KEY
        )
        log.info(
            "landed %d new events of %d sources", result.rows, len(result.partitions)
        )
        return result.rows

    def keep_newly_refused(self, arrivals_df: DataFrame, batch_name: str) -> int:
        """Append rejected records not already in the given batch and return the row count."""
        rejects_df = get_dead_letters(arrivals_df, F.lit(batch_name).alias("batch_id"))
        result = self.rejects.add_missing(rejects_df, ORIGIN_KEY, [batch_name])
        log.info("kept %d refused items", result.rows)
        return result.rows

    def keep_refused(self, arrivals_df: DataFrame, batch_id: Column) -> int:
        """Write a batch's rejected records with reasons and raw payloads; return the row count."""
        result = self.rejects.overwrite_partitions(
            get_dead_letters(arrivals_df, batch_id.alias("batch_id"))
        )
        log.info("kept %d refused items", result.rows)
        return result.rows

    def land_arrivals(
        self, arrivals_df: DataFrame, batch_id: Column, source_column: str = "source"
    ) -> int:
        """Write a batch's accepted events and rejected records, and return the accepted count."""
        accepted_count = self.land(accepted(arrivals_df), batch_id, source_column)
        self.keep_refused(arrivals_df, batch_id)
        return accepted_count

    def publish(self, envelopes_df: DataFrame) -> int:
        """Append envelopes not already in the outbox and return the row count."""
        outbox_df = envelopes_df.withColumn(
            "event_date", F.to_date(F.substring("event_time", 1, 10))
        )
        date_partitions = (
            get_date_partitions(outbox_df, "event_date") if self.outbox.exists() else []
        )
        result = self.outbox.add_missing(outbox_df, ["envelope_id"], date_partitions)
        log.info("published %d envelopes", result.rows)
        return result.rows

    def events(self, source: str | None = None) -> DataFrame:
        """Read the stored events, optionally filtered to one source."""
        return self.bronze.read(None if source is None else self._keys(source))

    def latest(
        self, source: str | None = None, limit: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return the first ``limit`` events, by arrival, in the latest batch of one or each source.

        Older batches are never read or listed, even if the latest has fewer than ``limit`` events.
        Adds ``row_position`` and ``record_count``, the number of rows returned for the source.
        """
        source_keys = self._keys(source)
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            batches_by_source = zip(
                source_keys, pool.map(self.bronze.partitions, source_keys)
            )
        latest_paths = [
            self.bronze.folder(key, batches[-1])
            for key, batches in batches_by_source
            if batches
        ]
        order_by = ["arrived_at", "item_id", "element_index"]
        page_df = top_n_per_key(
            self.bronze.read_folders(latest_paths), ["filed_under"], order_by, limit
        )
        return page_df.withColumn(
            "record_count", F.count("*").over(Window.partitionBy("filed_under"))
        )

    def summary(self, source: str | None = None) -> DataFrame:
        """Return record and batch counts, latest batch and latest arrival of one or each source."""
        return (
            self.events(source)
            .groupBy(F.col("filed_under").alias("source"))
            .agg(
                F.count("*").alias("total_records"),
                F.count_distinct("batch_id").alias("batch_files"),
                F.max("batch_id").alias("latest_batch"),
                F.max("arrived_at").alias("latest_arrival"),
            )
        )

    def written(self, batch_names: Collection[str]) -> DataFrame:
        """Count events per channel and source in the batches named ``<channel>_<number>``."""
        return (
            self.events()
            .filter(F.substring_index("batch_id", "_", -2).isin(list(batch_names)))
            .groupBy("channel", F.col("filed_under").alias("source"))
            .agg(F.count("*").alias("written"))
        )

    def _keys(self, source: str | None) -> list[str]:
        existing_keys = self.bronze.partitions()
        if source is None:
            return existing_keys
        key = self.bronze.spark.range(1).select(source_key(F.lit(source))).first()[0]
        if key not in existing_keys:
            raise UnknownSourceError(f"no events were landed for source {source!r}")
        return [key]


def _to_bronze_rows(
    events_df: DataFrame, batch_id: Column, source_column: str
) -> DataFrame:
    optional_columns = [
        name if name in events_df.columns else F.expr(f"string(NULL) AS {name}")
        for name in _OPTIONAL_COLUMNS
    ]
    return events_df.select(
        *ORIGIN_COLUMNS,
        *optional_columns,
        F.col(source_column).alias("filed_under"),
        source_key(F.col(source_column)).alias("source_key"),
        batch_id.alias("batch_id"),
    )
