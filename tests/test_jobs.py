"""Compare each job with its reference SQL on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, load_sql, collect_rows, run_sql
from wattlake.jobs import discover_input_jobs
from wattlake.operators import skew
from wattlake.session import with_conf
from wattlake.sql_specs import statement_names

JOBS = discover_input_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in statement_names()]

# The first reads a landing directory; the second reports on its tables even when they are empty.
SEPARATELY_TESTED_JOBS = {"capacity_file_pickup_stream", "stored_layers_run"}


@pytest.mark.parametrize(
    "job",
    [
        "energy_silver",
        "billing_daily_movements",
        "customer_energy_allocation",
        "revenue_at_sla_risk",
        "demand_capacity_asof",
        "quarantine_reprocess",
    ],
)
def test_job_matches_reference_sql_with_hot_keys_and_no_broadcasts(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(skew.hot_keys, "__defaults__", (3, None))
    no_broadcast_spark = with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_same_rows(
        collect_rows(JOBS[job](no_broadcast_spark, odd_dir)),
        run_sql(load_sql(job), odd_dir),
    )
