"""Relational building blocks whose SQL meaning needs care on Spark.

Most selections, joins and aggregates are single DataFrame calls and are
written directly in the jobs. What lives here are the forms where NULL rules,
ties or subqueries make the straightforward call wrong or unscalable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` where ``left_col NOT IN (SELECT right_col FROM right)``.

    SQL semantics: one NULL in the subquery empties the result; an empty
    subquery keeps every row, NULL keys included; otherwise a NULL key is
    dropped. Spark's own plan for ``NOT IN`` broadcasts the subquery; here the
    exclusion is a shuffle anti join and the two NULL rules are one scalar
    aggregate over the subquery, so neither side has to fit in memory.
    """
    # Deduplicated map-side first, so a value repeated by many subquery rows does
    # not land in one task; the NULL rules and the anti join then read the same
    # deduplicated values, which lets the planner compute them once.
    values = right.select(F.col(right_col).alias("__not_in_value")).distinct()
    # 0: subquery empty, 1: values without NULL, 2: holds a NULL.
    state = values.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(0))
        .when(F.max(F.col("__not_in_value").isNull().cast("int")) == 1, F.lit(2))
        .otherwise(F.lit(1))
    ).scalar()
    candidates = left.where((state == 0) | ((state == 1) & F.col(left_col).isNotNull()))
    return candidates.join(values, candidates[left_col] == values["__not_in_value"], "left_anti")


def exact(column: str) -> Column:
    """A number as a decimal, whose mean doesn't depend on the order of the rows."""
    return F.col(column).cast("decimal(28,14)")


def above_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is strictly above the table-wide mean (NULL ignored).

    The mean is an uncorrelated scalar subquery: computed once, then used as a
    literal in the filter, with no join.
    """
    value = exact(column)
    return df.where(value > df.select(F.avg(value)).scalar())


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row tied for the maximum of ``column`` (empty when all are NULL)."""
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order``: a per-partition top-k, then one small merge."""
    return df.orderBy(*order).limit(k)


def top_k_frequent(df: DataFrame, column: str, k: int, count_name: str = "count",
                   exclude: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most common non-NULL values, ties by value ascending."""
    values = df.where(F.col(column).isNotNull())
    if exclude:
        values = values.where(~F.col(column).isin(*exclude))
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.col(count_name).desc(), F.col(column).asc()], k)
