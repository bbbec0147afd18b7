"""Streaming jobs that incrementally update Silver and Gold as Bronze data arrives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.times import parse_wall_clock
from wattlake.operators import gold, silver_capacity
from wattlake.operators.export_lines import add_bronze_audit
from wattlake.operators.joins import fits_broadcast
from wattlake.operators.silver_energy import cast_readings
from wattlake.operators.unions import union_all
from wattlake.plans import stages
from wattlake.schemas import CAPACITY_LINE
from wattlake.settings import Settings
from wattlake.sources import exports
from wattlake.sources.batches import Scope, content_hash
from wattlake.sources.inputs import read_input, stream_input
from wattlake.sources.lakehouse import Lakehouse
from wattlake.sources.tables import cluster_by
from wattlake.streaming.runner import run_batches

log = logging.getLogger(__name__)

# The layout without line ids comes first: its reader's session settings must apply to the union.
_CAPACITY_LAYOUTS = (exports.CAPACITY_EXPORTS, exports.NUMBERED_CAPACITY_EXPORTS)


def energy_gold_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge new Bronze readings into Silver, refresh the affected Gold dates and return KPIs."""
    lake = Lakehouse(spark, output_dir)
    run_time = Settings.of(spark).run_time
    facilities = read_input(spark, data_dir, "facilities")
    energy_log = stages.open_energy_log(lake)
    silver = energy_log.by_cell(lake.table("silver_energy"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_cells = stages.merge_silver_energy(
            lake, batch, batch_id, facilities, run_time
        )
        stages.refresh_energy_gold(
            lake, energy_log, affected_cells, silver.read, facilities, run_time
        )

    readings = cast_readings(stream_input(spark, data_dir, "energy_readings"))
    run_batches(readings, process_batch, lake.checkpoint("energy_gold"))
    return lake.table("gold_facility_energy_kpis").read().drop(*gold.AUDIT_COLUMNS)


def capacity_file_pickup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest capacity exports as they arrive in a landing directory; return line counts per export.

    The directory is ``export_dir``, by default ``capacity_exports`` under ``data_dir``; files from
    other feeds are ignored. A leading ``line_id`` column is optional. Files with any other header
    are recorded in ``capacity_pickup_rejects``. Each file is appended to Bronze once, and the
    affected cells are rebuilt in Silver.

    Silver rows written by a full run are preserved and counted as lines of their exports.
    """
    lake = Lakehouse(spark, output_dir)
    run_time = Settings.of(spark).run_time
    facilities = read_input(spark, data_dir, "facilities")
    silver = lake.table("silver_capacity")
    bronze = lake.cell_log("bronze_capacity_log", "report_date", "facility_id")
    baseline_log = lake.log("silver_capacity_adopted", "report_date")

    def read_typed_reports(cells: Scope) -> DataFrame:
        reports = silver_capacity.cast_reports(bronze.read(cells))
        if not baseline_log.exists():
            return reports
        if cells is None:
            return reports.union(baseline_log.read().select(*reports.columns))
        baseline_reports = baseline_log.read({cell.split("/")[0] for cell in cells})
        return reports.union(
            baseline_reports.filter(bronze.in_cells(cells)).select(*reports.columns)
        )

    def build_silver(cells: Scope) -> DataFrame:
        reports = bronze.with_bucket(read_typed_reports(cells))
        return silver_capacity.promote_reports(
            reports, facilities, run_time, bronze.layout
        )

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        if silver.exists() and not bronze.builds(silver):
            baseline_log.append(silver.read(), content_hash(silver.read()))
        lines = _read_capacity_files(lake, [row.path for row in new_files.collect()])
        dated_lines = lines.withColumn(
            "report_date", F.to_date(parse_wall_clock("report_timestamp"))
        )
        # Fingerprints compress poorly, so add them after the shuffle.
        clustered_lines = cluster_by(bronze.with_bucket(dated_lines), bronze.layout)
        audited_lines = add_bronze_audit(clustered_lines, CAPACITY_LINE, run_time)
        affected_cells = bronze.append(audited_lines, batch_id, clustered=True)
        bronze.refresh(
            silver, affected_cells, build_silver, clustered=fits_broadcast(facilities)
        )

    landing_dir = export_dir or f"{data_dir}/capacity_exports"
    path_stream = exports.stream_export_paths(
        spark, exports.CAPACITY_EXPORTS, landing_dir
    )
    run_batches(path_stream, process_batch, lake.checkpoint("capacity_pickup"))
    return silver_capacity.reconcile_exports(read_typed_reports(None), silver.read())


def _read_capacity_files(lake: Lakehouse, paths: list[str]) -> DataFrame:
    """Read each file with the schema matching its header; record unknown headers as rejects."""
    headers = {path: exports.read_csv_header(lake.spark, path) for path in paths}
    known_headers = [feed.schema.names for feed in _CAPACITY_LAYOUTS]
    if rejected_files := [
        (path, header)
        for path, header in headers.items()
        if header not in known_headers
    ]:
        log.warning(
            "%d dropped files have an unknown header and were not loaded",
            len(rejected_files),
        )
        rejects = lake.spark.createDataFrame(
            rejected_files, "path string, header array<string>"
        )
        lake.table("capacity_pickup_rejects").add_missing(rejects, ["path"])
    return union_all(
        exports.read_export_files(
            lake.spark, feed, [p for p in paths if headers[p] == columns]
        )
        for feed, columns in zip(_CAPACITY_LAYOUTS, known_headers)
    )
