"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs and micro-batches repeat the same plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each column expression's Python call site makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wattlake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the project defaults. Job results do not depend on them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def with_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> SparkSession:
    """Clone a session and apply config overrides. A value of ``None`` unsets the key."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        if value is None:
            cloned_session.conf.unset(key)
        else:
            cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Returns results in input order. An exception is re-raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that runs multiple actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
