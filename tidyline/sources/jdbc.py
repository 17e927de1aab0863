"""Parallel reads of a relational table, split on a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                              properties=properties).first())
    return bounds["lo"], bounds["hi"]


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` concurrent range queries on ``column``.

    Spark's range split sends values below the first bound (and NULLs) to the
    first range and values above the last bound to the last one, so no row
    is dropped or read twice, even outside the measured bounds.
    """
    props = dict(properties or {})
    lo, hi = column_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
