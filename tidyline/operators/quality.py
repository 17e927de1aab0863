"""Integrity checks: key audits, duplicate rows, orphans and table census.

Each check returns a DataFrame of findings rather than raising, so it can be
stored, joined and trended. All are aggregates or anti joins: partial
aggregation runs map-side, and anti joins shuffle (or broadcast, when the
planner measures the parent side small) on the key only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyline.frames import union_all


def key_multiplicity(df: DataFrame, key: str, key_name: str = "primary_key",
                     count_name: str = "n_rows") -> DataFrame:
    """Rows per value of ``key`` (copies included)."""
    return df.groupBy(F.col(key).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct row that occurs more than once, with its number of occurrences.

    Grouping treats NULL as equal to NULL, as row identity requires.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def unique_violations(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Non-NULL key values held by more than one row."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` must name an existing ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


def fk_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                  ignore_empty: bool = False) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (one row per child row)."""
    keyed = child.where(F.col(column).isNotNull())
    if ignore_empty:
        keyed = keyed.where(F.col(column) != F.lit(""))
    parents = parent.select(F.col(parent_column).alias("__parent_key"))
    return keyed.join(parents, F.col(column) == F.col("__parent_key"), "left_anti")


def row_count(df: DataFrame, name: str, name_column: str = "table_name") -> DataFrame:
    """One row: ``name`` and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(name_column), F.col("row_count"))


def table_census(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """Row count of every table, as one result (a count needs no column reads)."""
    parts = [row_count(df, name, name_column) for name, df in tables.items()]
    return union_all(parts)


def duplicate_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and surplus copies of every table.

    One grouping per table over all its columns gives both numbers: the
    group sizes add up to the row count and the groups are the distinct rows.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                 (F.col("row_count") - F.col("distinct_rows")).alias("surplus_rows")))
    return union_all(parts)
