"""Spark jobs that turn messy short-stay rental snapshots into tables, reports and models."""

__version__ = "0.1.0"
