"""Readers and writers for input tables, CSV exports, queues and lakehouse tables."""
