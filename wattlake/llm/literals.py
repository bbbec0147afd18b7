"""Build small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str | None]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of string columns.

    Building it from Arrow embeds the data in the query plan, so Spark knows its size.
    """
    schema = pa.schema([(column, pa.string()) for column in columns])
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
