"""Streaming ingestion of the four event channels into the Bronze events table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import format_compact_timestamp
from wattlake.operators import envelopes, events, messages, polls, webhooks
from wattlake.operators.joins import join_dimension
from wattlake.scratch import materialize
from wattlake.session import cached
from wattlake.settings import Settings
from wattlake.sources.event_store import EventStore
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.queues import Queue
from wattlake.streaming.runner import run_batches

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The row count and batch names written by one run of a channel."""

    rows: int
    batches: list[str]


def ingest_webhooks(deliveries_df: DataFrame, lake: Lakehouse) -> IngestResult:
    """Write accepted tickets and rejected records, then publish the tickets to the outbox.

    If publishing fails, the tickets stay in Bronze and the restarted stream publishes them.
    """
    store = EventStore(lake)

    def write_batch(arrivals_df: DataFrame, batch_id: Column) -> int:
        accepted_count = store.land_arrivals(arrivals_df, batch_id)
        store.publish(
            envelopes.build_ticket_envelopes(
                webhooks.as_tickets(events.accepted(arrivals_df))
            )
        )
        return accepted_count

    arrivals_df = webhooks.build_webhook_arrivals(
        deliveries_df, Settings.of(lake.spark)
    )
    return _run_channel(arrivals_df, webhooks.CHANNEL, lake, write_batch)


def ingest_pushes(pushes_df: DataFrame, lake: Lakehouse) -> IngestResult:
    """Ingest events from pushed envelopes, routing invalid records to the rejects table."""
    arrivals_df = envelopes.build_push_arrivals(pushes_df)
    return _run_channel(
        arrivals_df, envelopes.CHANNEL, lake, EventStore(lake).land_arrivals
    )


def drain_queue(
    messages_df: DataFrame, lake: Lakehouse, channel: str = messages.CHANNEL
) -> IngestResult:
    """Ingest events from queue messages, routing undecodable ones to the rejects table."""
    arrivals_df = messages.build_message_arrivals(messages_df, channel)
    return _run_channel(arrivals_df, channel, lake, EventStore(lake).land_arrivals)


def enqueue_polled_rfis(
    responses_df: DataFrame,
    projects_df: DataFrame,
    queue: Queue,
    lake: Lakehouse,
    lookback_hours: float = polls.DEFAULT_LOOKBACK_HOURS,
    project_ids: Collection[str] | None = None,
) -> int:
    """Enqueue a message per recently updated RFI, store rejects and return the message count.

    ``project_ids`` restricts the run to those projects. Responses for other projects are staged in
    a pending table until a later run selects them, since the stream will not redeliver them.
    """
    store = EventStore(lake)
    pending_table = lake.table("pending_polls")
    is_selected = (
        F.lit(True) if project_ids is None else F.col("project_id").isin(*project_ids)
    )
    selected_projects_df = projects_df.filter(is_selected)
    counts: list[int] = []

    def enqueue(batch_df: DataFrame, batch_name: str) -> int:
        with cached(
            polls.build_poll_arrivals(batch_df, selected_projects_df, lookback_hours)
        ) as arrivals_df:
            enqueued_count = queue.put(
                polls.encode_rfi_messages(events.accepted(arrivals_df)), batch_name
            )
            store.keep_newly_refused(arrivals_df, batch_name)
        return enqueued_count

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_name = _batch_name(polls.CHANNEL, batch_number)
        if project_ids is not None:
            deferred_df = join_dimension(
                batch_df, projects_df.filter(~is_selected), "project_id", "semi"
            )
            pending_table.overwrite_partitions(
                deferred_df.withColumn("batch_id", F.lit(batch_name))
            )
        counts.append(enqueue(batch_df, batch_name))

    if pending_table.exists():
        processed_table = lake.table("pending_polls_done")
        backlog_df = join_dimension(
            pending_table.read().drop("batch_id"),
            selected_projects_df,
            "project_id",
            "semi",
        )
        if processed_table.exists():
            backlog_df = backlog_df.join(processed_table.read(), "response_id", "anti")
        backlog_df = materialize(backlog_df)
        counts.append(enqueue(backlog_df, f"{polls.CHANNEL}_pending"))
        processed_table.append(backlog_df.select("response_id"))
    run_batches(responses_df, process_batch, lake.checkpoint("poll_responses"))
    log.info("queued %d messages in %s", sum(counts), queue.path)
    return sum(counts)


def _batch_name(channel: str, batch_number: int) -> str:
    return f"{channel}_{batch_number:010}"


def _run_channel(
    arrivals_df: DataFrame,
    channel: str,
    lake: Lakehouse,
    write_batch: Callable[[DataFrame, Column], int],
) -> IngestResult:
    """Write each micro-batch under a unique batch id and sum the returned row counts.

    The id contains the batch's start time, the channel and the batch number, so ids sort by time
    and never collide across channels. In a stream, ``current_timestamp`` comes from the checkpoint,
    so a batch replayed after a restart gets the same id and overwrites its earlier output.
    """
    counts: dict[str, int] = {}

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_name = _batch_name(channel, batch_number)
        with cached(batch_df):
            counts[batch_name] = write_batch(
                batch_df,
                F.concat_ws("_", F.lit("batch"), "_started", F.lit(batch_name)),
            )

    now = F.current_timestamp()
    start_time = F.format_string(
        "%s_%06d", format_compact_timestamp(now), F.unix_micros(now) % 1_000_000
    )
    run_batches(
        arrivals_df.withColumn("_started", start_time),
        process_batch,
        lake.checkpoint(channel),
    )
    return IngestResult(sum(counts.values()), list(counts))
