"""Aggregations Spark has no single built-in for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_histogram(df: DataFrame, col: str, lo: int, hi: int,
                      count_out: str = "cantidad") -> DataFrame:
    """Row count per integer value in [lo, hi]; empty bins are absent."""
    return (df.where(F.col(col).between(lo, hi))
              .groupBy(col).agg(F.count(F.lit(1)).alias(count_out)))
