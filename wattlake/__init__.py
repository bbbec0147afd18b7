"""A Spark lakehouse for data-center operations: energy, capacity, billing and support events."""

__version__ = "0.1.0"
