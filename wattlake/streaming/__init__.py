"""Streaming jobs. They are invoked like batch jobs and resume from their ``output_dir``.

Corrections can arrive days late and must still be applied, so no job uses a watermark. Without
one, keyed state would grow unbounded in Spark's state store. It is kept in date-partitioned tables
instead (see :mod:`wattlake.sources.batches`), where dates with no new data need no processing.
"""
