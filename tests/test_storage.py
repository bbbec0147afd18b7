"""Test table storage, batch logs and scratch space."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from tests.helpers import list_parquet_files, make_df, session_conf, values
from wattlake import scratch, settings
from wattlake.sources.batches import BatchLog, BucketedLog, ChangeLog, content_hash
from wattlake.sources.tables import Table

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "day date, item string", records)


def test_empty_table_preserves_schema(spark, tmp_path, rows):
    stored = Table(spark, str(tmp_path), ["day"]).replace(rows())
    assert stored.dtypes == [("day", "date"), ("item", "string")]
    assert stored.isEmpty()


def test_replace_drops_stale_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ["day"])
    table.replace(rows((FIRST, "a")))
    assert values(table.replace(rows((SECOND, "b"))), "item") == ["b"]


def test_rebuild_with_empty_input_clears_only_target_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ["day"])
    table.replace(rows((FIRST, "a"), (SECOND, "b"), (None, "c")))
    files_before = list_parquet_files(table.folder(str(FIRST)))
    table.rebuild_partitions(rows(), [str(SECOND)])
    assert values(table.read(), "item") == ["a", "c"]
    assert values(table.read([str(FIRST), "2030-01-01"]), "day", "item") == [
        (FIRST, "a")
    ]
    assert list_parquet_files(table.folder(str(FIRST))) == files_before


def test_overwrite_partitions_rejects_schema_mismatch(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ["day"])
    table.overwrite_partitions(rows((FIRST, "a")))
    with pytest.raises(ValueError, match="thing"):
        table.overwrite_partitions(
            rows((SECOND, "b")).withColumnRenamed("item", "thing")
        )


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), "day")
    log.append(rows((FIRST, "a"), (None, "undated")), 0)
    for _ in range(2):
        assert log.append(rows((FIRST, "b"), (SECOND, "c")), 1) == [
            str(FIRST),
            str(SECOND),
        ]
    assert values(log.read(), "item") == ["a", "b", "c", "undated"]
    assert values(log.read([str(FIRST)]), "item") == ["a", "b"]


def test_bucketed_log_keeps_initial_bucket_count(spark, tmp_path, rows):
    batch = rows(*[(FIRST, str(number)) for number in range(40)])
    with session_conf(spark, {settings.MERGE_BUCKETS: "3"}):
        partitions = BucketedLog(spark, f"{tmp_path}/log", "day", "item").append(
            batch, 0
        )
    assert partitions == [f"{FIRST}/{bucket}" for bucket in range(3)]
    assert (
        BucketedLog(spark, f"{tmp_path}/log", "day", "item").append(batch, 1)
        == partitions
    )


def test_change_log_returns_latest_batch_per_key(spark, tmp_path, rows):
    table = ChangeLog(spark, str(tmp_path), ["day"])
    table.put(rows((FIRST, "old"), (SECOND, "kept")), 9)
    for _ in range(2):
        table.put(rows((FIRST, "new"), (FIRST, "newer")), 10)
    assert values(table.read(), "item") == ["kept", "new", "newer"]
    assert table.next_number() == 11


def test_content_hash_ignores_row_order_but_not_duplicates(rows):
    a, b = (FIRST, "a"), (SECOND, "b")
    assert content_hash(rows(a, b)) == content_hash(rows(b, a))
    assert (
        len(
            {
                content_hash(rows(*records))
                for records in [(), (a,), (a, a), (a, a, a), (a, b)]
            }
        )
        == 5
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    stored = scratch.materialize(rows((FIRST, "a")))
    assert values(stored, "item") == ["a"]
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in file for file in stored.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
