"""Relational-to-document nesting and document predicates.

Children are aggregated per parent key *before* the join to the parents, so
each parent meets one pre-built array (a parent without children gets NULL,
never an array holding one empty record). A whole document is put together in
one task; :func:`gather_in_parts` serves keys with more children than that allows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_first(order: str) -> Column:
    """A value to order by in ``max_by``, which would skip rows whose plain ``order`` is NULL."""
    return F.struct(F.col(order).isNotNull(), F.col(order))


def gather(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """One row per key with ``name`` = every ``value`` of the key's rows, copies and NULLs included."""
    # A struct around each value keeps NULLs, which collect_list leaves out.
    lists = df.groupBy(*keys).agg(F.collect_list(F.struct(value.alias("v"))).alias(name))
    return lists.withColumn(name, F.transform(name, lambda item: item["v"]))


def _children(child: DataFrame, child_key: str, parent_key: str, value: Column, name: str) -> DataFrame:
    keyed = child.where(F.col(child_key).isNotNull())
    if child_key != parent_key:
        keyed = keyed.withColumnRenamed(child_key, parent_key)
    return gather(keyed, [parent_key], value, name)


def embed_records(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                  fields: list[str], name: str) -> DataFrame:
    """Each parent row with ``name`` = array of its children's ``fields`` records (NULL if none)."""
    nested = _children(child, child_key, parent_key, F.struct(*[F.col(f) for f in fields]), name)
    return parent.join(nested, parent_key, "left")


def embed_values(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str, field: str,
                 name: str) -> DataFrame:
    """Each parent row with ``name`` = array of one child column (NULL if no children)."""
    return parent.join(_children(child, child_key, parent_key, F.col(field), name), parent_key, "left")


def gather_in_parts(df: DataFrame, key: str, value: str, name: str, most: int) -> DataFrame:
    """(key, part_no, n_parts, ``name``): each key's values in as few lists of at most ``most`` as it takes.

    Values are numbered in 64 slices a key, by their hash, and the slices are
    put one after the other, so no task numbers or gathers all values of a key.
    """
    if most < 1:
        raise ValueError("most must be at least 1")
    sliced = df.select(key, value, F.pmod(F.xxhash64(value), F.lit(64)).alias("_slice"))
    counts = sliced.groupBy(key, "_slice").agg(F.count("*").alias("_count"))
    ahead = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_count").over(ahead), F.lit(0))).withColumn(
        "n_parts", F.ceil(F.sum("_count").over(Window.partitionBy(key)) / most)).drop("_count")
    place = F.col("_start") + F.row_number().over(Window.partitionBy(key, "_slice").orderBy(value)) - 1
    numbered = sliced.join(starts, [key, "_slice"]).withColumn("part_no", F.floor(place / most) + 1)
    return gather(numbered, [key, "part_no", "n_parts"], F.col(value), name)


def keyed_documents(df: DataFrame, id_column: Column, order: str, id_name: str = "doc_id") -> DataFrame:
    """One document per id: the row with the greatest ``order`` wins (any one among ties; NULL is least).

    ``max_by`` is a mergeable aggregate, so winners are picked map-side first
    and only one candidate per id and task is shuffled.
    """
    cols = df.columns
    keyed = df.select(id_column.alias(id_name), *cols).where(F.col(id_name).isNotNull())
    best = keyed.groupBy(id_name).agg(F.max_by(F.struct(*cols), null_first(order)).alias("__doc"))
    return best.select(id_name, *[F.col("__doc")[c].alias(c) for c in cols])


def array_any(array: str, predicate: Callable[[Column], Column]) -> Column:
    """True when the array field is present and at least one element satisfies ``predicate``."""
    return F.col(array).isNotNull() & F.exists(F.col(array), predicate)


def array_has(array: str, value) -> Column:
    """Equality on an array field: true when any element equals ``value``."""
    return F.coalesce(F.array_contains(F.col(array), F.lit(value)), F.lit(False))


def not_equal_null_safe(field: str, value) -> Column:
    """Document ``$ne``: missing and NULL fields differ from any non-NULL value."""
    return ~F.col(field).eqNullSafe(F.lit(value))


def in_mixed(field: str, literals: list, patterns: list[str]) -> Column:
    """Membership in a list mixing literal values and (unanchored) regular expressions."""
    cond = F.col(field).isin(*literals) if literals else F.lit(False)
    for p in patterns:
        cond = cond | F.col(field).rlike(p)
    return F.coalesce(cond, F.lit(False))
