"""Tests for the CLI and settings."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tests.helpers import session_conf, values
from wattlake import cli, settings
from wattlake.jobs import discover_input_jobs


@pytest.fixture
def session(spark, monkeypatch):
    """Patch the CLI to use an isolated Spark session with no webhook secret."""
    cli_session = spark.newSession()
    cli_session.conf.unset(settings.WEBHOOK_SECRET)
    monkeypatch.delenv(settings.VARIABLES[settings.WEBHOOK_SECRET], raising=False)
    monkeypatch.setattr(cli, "build_session", lambda name, conf: cli_session)
    return cli_session


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    assert all(
        parser.parse_args([name, "data"]).job == name for name in discover_input_jobs()
    )
    args = parser.parse_args(
        "rfi_poll_stream data --project-ids 1 2 --lookback-hours 2.5".split()
    )
    assert (args.project_ids, args.lookback_hours) == (["1", "2"], 2.5)
    args = parser.parse_args("build_gold lake data".split())
    assert (args.lake_dir, args.data_dir) == ("lake", "data")


def test_job_applies_options_and_saves_result(session, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--run-time",
        "2030-01-02T03:04:05",
        "--usd-per-kwh",
        "0",
        "--save",
        output_path,
    ]
    cli.main(["regional_performance", sample_dir, *options])
    saved_rows = values(
        session.read.parquet(output_path),
        "_gold_build_timestamp",
        "estimated_daily_cost_usd",
    )
    assert set(saved_rows) == {("2030-01-02T03:04:05", 0)}


def test_missing_webhook_secret_raises(session, sample_dir):
    with pytest.raises(ValueError, match="secret is empty"):
        cli.main(["webhook_admission", sample_dir])


def test_run_time_with_offset_is_converted_to_utc(spark):
    with session_conf(spark, {settings.RUN_TIME: "2025-06-01T01:30:00+02:00"}):
        assert settings.Settings.of(spark).run_time == datetime(2025, 5, 31, 23, 30)


def test_run_time_defaults_to_current_time(session, monkeypatch):
    session.conf.unset(settings.RUN_TIME)
    monkeypatch.delenv(settings.VARIABLES[settings.RUN_TIME], raising=False)
    age = (
        datetime.now(UTC).replace(tzinfo=None) - settings.Settings.of(session).run_time
    )
    assert abs(age.total_seconds()) < 60
