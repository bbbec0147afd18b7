"""Pipeline stages that each write one layer, shared by the batch and streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.hashing import row_hash
from wattlake.operators import (
    demand_responses,
    gold,
    silver_capacity,
    silver_energy,
    suites,
)
from wattlake.operators.export_lines import add_bronze_audit
from wattlake.operators.joins import fits_broadcast
from wattlake.operators.promotion import COUNT_COLUMNS
from wattlake.operators.quality import add_suite_summary, run_checks
from wattlake.operators.quarantine import add_quarantine_audit
from wattlake.scratch import materialize
from wattlake.session import run_concurrently
from wattlake.sources.batches import BucketedLog, Scope, content_hash
from wattlake.sources.exports import ExportFeed, read_exports
from wattlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def store_bronze_energy(
    lake: Lakehouse, responses: DataFrame, grid_regions: DataFrame, days_back: int
) -> DataFrame:
    """Overwrite the Bronze energy snapshot and its rejects table, and return the snapshot."""
    readings = demand_responses.bronze_energy(responses, grid_regions, days_back)
    rejected_df = demand_responses.get_malformed_responses(responses)
    bronze, _ = run_concurrently(
        lake.spark,
        lambda: lake.table("bronze_energy").replace(readings),
        lambda: lake.table("energy_rejects").replace(rejected_df),
    )
    return bronze


def store_bronze_lines(
    lake: Lakehouse,
    table_name: str,
    feed: ExportFeed,
    export_dir: str,
    run_time: datetime,
    days_back: int | None = None,
) -> DataFrame:
    """Overwrite a Bronze table with a feed's CSV exports and return it.

    ``days_back`` limits the load to that many days, including the run date.
    """
    date_range = (date.min, date.max)
    if days_back is not None:
        date_range = (run_time.date() - timedelta(days=days_back - 1), run_time.date())
    df = read_exports(lake.spark, feed, export_dir, *date_range)
    return lake.table(table_name).replace(
        add_bronze_audit(df, feed.schema, run_time), clustered=True
    )


def store_quality(
    lake: Lakehouse, bronze: DataFrame, grid_regions: DataFrame, run_time: datetime
) -> DataFrame:
    """Validate Bronze energy, write the report and all invalid facility IDs; return the report."""
    metadata_cols = {
        "suite_name": F.lit(suites.ENERGY_SUITE_NAME),
        "run_timestamp": F.lit(run_time.isoformat()),
    }
    results = run_checks(bronze, suites.energy_checks(grid_regions, run_time))
    summary_df = add_suite_summary(
        results.drop("records_checked").withColumns(metadata_cols)
    )
    invalid_ids = suites.energy_facility_check(grid_regions).offenders(bronze)
    report, _ = run_concurrently(
        lake.spark,
        lambda: lake.table("energy_quality_report").replace(summary_df),
        lambda: lake.table(suites.INVALID_IDS_TABLE).replace(invalid_ids),
    )
    return report


def store_quarantine(
    lake: Lakehouse, rejected_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Quarantine rejected Bronze energy rows as one batch, skipping any already quarantined.

    Returns the quarantine records for all rejected rows, regardless of which batch wrote them.
    """
    quarantine = lake.table("quarantine_energy")
    fingerprint = row_hash(rejected_df.columns)

    def join_on_hash(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        hashed_df = left_df.withColumn("_fingerprint", fingerprint)
        right_hashes = right_df.select(fingerprint.alias("_fingerprint"))
        return hashed_df.join(right_hashes, "_fingerprint", how).drop("_fingerprint")

    is_first_batch = not quarantine.partitions()
    new_df = (
        rejected_df
        if is_first_batch
        else materialize(join_on_hash(rejected_df, quarantine.read(), "anti"))
    )
    batch_id = F.lit(content_hash(new_df))
    audited_df = add_quarantine_audit(new_df, run_time).withColumn(
        "quarantine_batch", batch_id
    )
    log.info("quarantined %d rows", quarantine.overwrite_partitions(audited_df).rows)
    quarantined_df = quarantine.read().drop("quarantine_batch")
    return (
        quarantined_df
        if is_first_batch
        else join_on_hash(quarantined_df, rejected_df, "semi")
    )


def promote_energy(
    lake: Lakehouse, typed_df: DataFrame, facilities: DataFrame, run_time: datetime
) -> DataFrame:
    """Write and log the promotion report for typed readings, and return the Silver rows."""
    table = lake.table("energy_promotion_report")
    report = _log_promotion_report(
        table.replace(silver_energy.promotion_report(typed_df, facilities))
    )
    return silver_energy.promote_readings(typed_df, facilities, report, run_time)


def store_silver_energy(
    lake: Lakehouse, bronze: DataFrame, facilities: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the Silver energy table with promoted Bronze rows and return it."""
    silver = promote_energy(
        lake, silver_energy.cast_readings(bronze), facilities, run_time
    )
    return lake.table("silver_energy").replace(
        silver, clustered=fits_broadcast(facilities)
    )


def open_energy_log(lake: Lakehouse, name: str = "silver_energy_log") -> BucketedLog:
    """Open a log of typed readings, partitioned into cells by date and facility bucket.

    Each facility-day falls in a single cell, so its daily mean can be computed from that cell.
    """
    return lake.cell_log(name, "measurement_date", "facility_id")


def to_log_schema(typed_df: DataFrame) -> DataFrame:
    """Add the date and any missing ingestion-order columns so all batches share one log schema."""
    missing_cols = {
        column: F.lit(None).cast("bigint")
        for column in silver_energy.LANDING_ORDER
        if column not in typed_df.columns
    }
    return typed_df.withColumns(
        {**missing_cols, "measurement_date": F.to_date("measurement_timestamp")}
    )


def merge_silver_energy(
    lake: Lakehouse,
    typed_df: DataFrame,
    batch_id: int | str,
    facilities: DataFrame,
    run_time: datetime,
) -> Scope:
    """Merge a batch of typed readings into the Silver energy table and return the rebuilt cells.

    Affected cells (date/bucket partitions) are recomputed from their full log history. Silver alone
    is insufficient because it omits invalid readings that supersede older values. A row's audit
    counts reflect the promotion that last wrote it. If Silver was written by a full refresh, its
    rows are first backfilled into the log to avoid data loss.
    """
    energy_log = open_energy_log(lake)
    batch_df = to_log_schema(typed_df)
    silver = lake.table("silver_energy")
    report = lake.table("energy_promotion_report")
    is_built_from_log = energy_log.builds(silver)
    if silver.exists() and not is_built_from_log:
        existing_df = to_log_schema(silver.read()).select(*batch_df.columns)
        energy_log.append(existing_df, f"stored_{content_hash(existing_df)}")
    needs_dedup = energy_log.exists()
    affected_cells = energy_log.append(batch_df, batch_id)

    def build_report(cells: Scope) -> DataFrame:
        history = energy_log.read(cells)
        # Deduplicate across batches so each row contributes once to the daily mean and counts.
        readings = (
            silver_energy.select_distinct_core_columns(history)
            if needs_dedup
            else history
        )
        return silver_energy.promotion_report(readings, facilities)

    def promote(cells: Scope) -> DataFrame:
        metrics = _log_promotion_report(energy_log.by_cell(report).read(cells))
        history = energy_log.read(cells)
        bucket = energy_log.bucket()
        return silver_energy.promote_readings(
            history, facilities, metrics, run_time, bucket
        )

    energy_log.refresh(
        report, affected_cells if is_built_from_log else None, build_report
    )
    return energy_log.refresh(
        silver, affected_cells, promote, clustered=fits_broadcast(facilities)
    )


def build_silver_capacity(
    bronze: DataFrame, facilities: DataFrame, run_time: datetime
) -> DataFrame:
    """Promote Bronze capacity records to Silver, adding the ``report_date`` partition column."""
    typed_df = silver_capacity.cast_reports(bronze)
    dated_df = typed_df.withColumn("report_date", F.to_date("report_timestamp"))
    silver = silver_capacity.promote_reports(
        dated_df, facilities, run_time, ["report_date"]
    )
    return silver.select(*silver.drop("report_date").columns, "report_date")


def store_silver_capacity(
    lake: Lakehouse, bronze: DataFrame, facilities: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the Silver capacity table with promoted Bronze rows and return it."""
    silver = build_silver_capacity(bronze, facilities, run_time)
    return lake.table("silver_capacity").replace(
        silver, clustered=fits_broadcast(facilities)
    )


def store_gold(
    lake: Lakehouse,
    energy_kpis: DataFrame,
    capacity_summary: DataFrame,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Overwrite the four Gold tables from energy KPIs and a capacity summary; return them by name.

    The regional and feature tables are derived from the written KPI and summary tables, so Silver
    is aggregated only once and all four tables are consistent.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return lake.table(f"gold_{name}").replace(
            gold.add_gold_audit(df, name, run_time)
        )

    kpis, summary = run_concurrently(
        lake.spark,
        lambda: write_table("facility_energy_kpis", energy_kpis),
        lambda: write_table("capacity_summary", capacity_summary),
    )
    sorted_features = gold.ml_features(kpis, summary).sortWithinPartitions(
        "facility_id", "date"
    )
    regional, features = run_concurrently(
        lake.spark,
        lambda: write_table("regional_performance", gold.regional_performance(kpis)),
        lambda: write_table("ml_features", sorted_features),
    )
    return {
        "facility_energy_kpis": kpis,
        "regional_performance": regional,
        "capacity_summary": summary,
        "ml_features": features,
    }


def refresh_energy_gold(
    lake: Lakehouse,
    received: BucketedLog,
    cells: Scope,
    readings_in: Callable[[Scope], DataFrame],
    facilities: DataFrame,
    run_time: datetime,
) -> None:
    """Rebuild facility KPIs for the given log cells, then regional performance for their dates."""
    kpi_table = lake.table("gold_facility_energy_kpis")
    regional_table = lake.table("gold_regional_performance")

    def build_facility_kpis(scope: Scope) -> DataFrame:
        kpis = gold.facility_energy_kpis(readings_in(scope), facilities)
        return gold.add_gold_audit(kpis, "facility_energy_kpis", run_time)

    rebuilt_cells = received.refresh(kpi_table, cells, build_facility_kpis)
    is_full_refresh = rebuilt_cells is None or not regional_table.exists()
    dates = None if is_full_refresh else {cell.split("/")[0] for cell in rebuilt_cells}
    regional_df = gold.regional_performance(kpi_table.read(dates))
    audited_df = gold.add_gold_audit(regional_df, "regional_performance", run_time)
    if dates is None:
        regional_table.replace(audited_df)
    elif dates:
        regional_table.rebuild_partitions(audited_df, dates)


def _log_promotion_report(report: DataFrame) -> DataFrame:
    if log.isEnabledFor(logging.INFO):
        unknown_count = (
            "count(DISTINCT facility_id) FILTER (WHERE NOT is_known_facility)"
        )
        sum_exprs = [f"sum({column}) AS {column}" for column in COUNT_COLUMNS]
        metrics = report.selectExpr(
            *sum_exprs, f"{unknown_count} AS unknown_facilities"
        ).first()
        log.info(
            "energy promotion: %s; details in energy_promotion_report", metrics.asDict()
        )
    return report
