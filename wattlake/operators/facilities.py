"""Lookups against the facility dimension, using an exact match on ``facility_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.joins import join_dimension


def add_facility(
    df: DataFrame, facilities: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add ``facility_metro`` and ``facility_region``, which are null for unknown facilities.

    ``spread_by`` is the column to salt by, usually a timestamp. It should vary within a facility.
    """
    return join_dimension(df, facilities, "facility_id", "left", spread_by)


def filter_known_facilities(
    df: DataFrame, facilities: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Like :func:`add_facility`, but drop rows with an unknown facility."""
    return join_dimension(df, facilities, "facility_id", "inner", spread_by)


def count_unknown_facilities(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return a ``row_count`` per ``facility_id`` missing from the dimension, including null."""
    counts_df = df.groupBy("facility_id").agg(F.count("*").alias("row_count"))
    return counts_df.join(facilities, "facility_id", "anti")
