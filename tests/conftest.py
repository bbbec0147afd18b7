"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import inspect
import os
import shutil
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import RUN_TIME, SAMPLE_SECRET, STOP_MESSAGE, write_input_files
from tests.odd_tables import generate_edge_case_tables
from wattlake import settings
from wattlake.schemas import INPUT_TABLES
from wattlake.session import build_session
from wattlake.sources.tables import Table, partition_name

# The tests run many short jobs, so tune the JVM for startup time rather than peak throughput.
# They also use ASCII as the default charset, as on a host with no locale configured.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseParallelGC",
    "-Dfile.encoding=US-ASCII",
    # Without its native library, Hadoop spawns a process for every file it creates.
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
)
# The default checkpoint file manager spawns several extra processes per checkpoint file.
FAST_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Small local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "wattlake tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            settings.WEBHOOK_SECRET: SAMPLE_SECRET,
            settings.RUN_TIME: RUN_TIME.isoformat(),
            settings.MERGE_BUCKETS: "2",
            **FAST_CHECKPOINT_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Root directory of the sample datasets. Skips dependent tests if TEST_DATA_DIR is unset."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    """Directory of the smallest sample dataset."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples: str) -> str:
    """Directory of a sample dataset with enough facilities and days for model training."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of edge-case tables with nulls, ties, duplicates and malformed values."""
    return write_input_files(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty input tables."""
    return write_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture(scope="module")
def stop_while_writing() -> Iterator[Callable[[Table], None]]:
    """Yield a function that injects a one-time failure into the next write to a table.

    The partitions being written are deleted, simulating a commit that is interrupted after
    removing the old files but before moving the new ones into place.
    """
    pending_failures: dict[str, bool] = {}

    def inject_failure(write: Callable[..., object]) -> Callable[..., object]:
        def wrapper(table: Table, df: DataFrame, **options: bool) -> object:
            if not pending_failures.pop(table.path, False):
                return write(table, df, **options)
            partitions = (
                df.select(*map(partition_name, table.partition_by)).distinct().collect()
            )
            write(table, df, **options)
            for partition in partitions:
                shutil.rmtree(table.folder(*partition))
            raise RuntimeError(STOP_MESSAGE)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("append", "overwrite_partitions", "replace"):
            patch.setattr(Table, method, inject_failure(getattr(Table, method)))
        yield lambda table: pending_failures.update({table.path: True})


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[tuple, Future]]]:
    """Yield a function that submits a background task for each selected case of a test.

    The task is called with the test's parameters, and the futures are keyed by their values.
    Small jobs spend most of their time waiting, so four run concurrently.
    """

    def submit_cases(
        test: Callable[..., None], task: Callable[..., object]
    ) -> dict[tuple, Future]:
        param_names = inspect.signature(task).parameters
        items = [item for item in request.session.items if item.function is test]
        cases = [
            tuple(item.callspec.params[name] for name in param_names) for item in items
        ]
        return {case: pool.submit(task, *case) for case in cases}

    pool = ThreadPoolExecutor(4)
    yield submit_cases
    pool.shutdown(cancel_futures=True)
