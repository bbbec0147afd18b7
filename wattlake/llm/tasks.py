"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow record batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BatchIterator = Iterator[pa.RecordBatch]

_TARGET_BATCH_BYTES = 4 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], Iterable[Sequence[Any]]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator; it must yield sequences of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for columns in func(_split_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def make_batch_udf(
    func: Callable[[pa.RecordBatch], Any], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a batch of arguments to one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate_batches(
        arg_batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for args in arg_batches:
            columns = args if isinstance(args, tuple) else (args,)
            batch = pa.record_batch(
                {str(i): column for i, column in enumerate(columns)}
            )
            for sub_batch in _split_batches([batch]):
                yield pa.array(func(sub_batch), arrow_type)

    return F.arrow_udf(evaluate_batches, spark_type)


def make_document_udf(
    func: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Like :func:`make_batch_udf`, but call ``func`` once per document."""
    return make_batch_udf(
        lambda batch: [func(*row) for row in iter_rows([batch])], result_type
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> BatchIterator:
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * _TARGET_BATCH_BYTES // max(batch.nbytes, 1)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)
