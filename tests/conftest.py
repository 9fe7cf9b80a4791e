"""Fixtures of all tests: one local Spark session and scratch folders."""

from table_checks import scratch_dir, spark

__all__ = ["scratch_dir", "spark"]
