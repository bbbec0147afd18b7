"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that write tables also take an ``output_dir``, which defaults to a new scratch directory.
"""
