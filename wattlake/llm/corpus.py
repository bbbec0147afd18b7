"""Row keys and exact deduplication for a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def build_row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key from a row's ``id`` and a ``checksum`` of its content.

    The key is never null and distinguishes rows that share an id but differ in content, so results
    can be joined back to a corpus even if it has null or duplicate ids.
    """
    fields = {"id": F.col(id_col), "checksum": F.xxhash64(*content_cols)}
    # Make the fields nullable to match materialized data. Otherwise a join would cast the key and
    # reshuffle rows that are already partitioned by it.
    as_nullable = F.when(F.lit(False), None).otherwise
    return F.struct(*(as_nullable(value).alias(name) for name, value in fields.items()))


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add the ``row`` key and nest the input columns in ``document`` to avoid name collisions."""
    return docs.select(
        build_row_key(id_col, text_col).alias("row"), F.struct("*").alias("document")
    )


def deduplicate_content(df: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate on ``content_cols``, adding ``first_id``, a ``copies`` count and a ``node`` id.

    ``df`` must have an ``id`` column. Node ids are unique and increase with ``first_id``, nulls
    last. Materialize the result before reusing it so that every consumer sees the same node ids.
    """
    return (
        df.groupBy(*content_cols)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .orderBy(F.asc_nulls_last("first_id"), *content_cols)
        .withColumn("node", F.monotonically_increasing_id())
    )
