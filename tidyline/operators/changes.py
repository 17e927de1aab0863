"""Row changes as bulk transformations: insert, update, delete, replace, upsert.

Parquet tables are immutable, so a change computes the *new state* of each
table as a DataFrame, validates it, and the caller writes it to a new
location. Predicates are evaluated on the old row. There is no isolation or
atomic commit across tables: a change set is validated completely before
anything is written, and a failed validation writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyline.operators.documents import null_first


class ChangeRejected(ValueError):
    """A change set failed validation; nothing was written."""


def _false_if_null(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` plus ``rows``; omitted columns are NULL and values take the target's types."""
    aligned = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
    return target.unionByName(aligned)


def update_where(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is true; every expression reads the old row."""
    hit = _false_if_null(predicate)
    return target.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in target.columns])


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return target.where(~_false_if_null(predicate))


def replace_by_key(target: DataFrame, replacements: DataFrame, key: str) -> DataFrame:
    """Wholly replace the rows whose ``key`` appears in ``replacements``; unknown keys change nothing.

    Fields absent from a replacement become NULL.
    """
    aligned = insert_rows(target.limit(0), replacements)
    kept = target.join(aligned.select(key), key, "left_anti")
    replacing = aligned.join(target.select(key), key, "left_semi")
    return kept.unionByName(replacing)


def latest_per_key(changes: DataFrame, key: str, order: str) -> DataFrame:
    """The change with the greatest ``order`` value for each key (one row per key)."""
    cols = [c for c in changes.columns if c != key]
    best = changes.groupBy(key).agg(F.max_by(F.struct(*cols), null_first(order)).alias("__row"))
    return best.select(key, *[F.col("__row")[c].alias(c) for c in cols])


def upsert_by_key(target: DataFrame, changes: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Insert or wholly replace rows by ``key``; with several changes per key the latest wins.

    Applying the same changes twice gives the same result.
    """
    if order is not None:
        changes = latest_per_key(changes, key, order).drop(order)
    aligned = insert_rows(target.limit(0), changes)
    return target.join(aligned.select(key), key, "left_anti").unionByName(aligned)


@dataclass(frozen=True)
class Reference:
    """Rows of ``child`` point at ``parent`` through ``child_column`` = ``parent_column``."""

    child: str
    child_column: str
    parent: str
    parent_column: str


def validate_insert(states: dict[str, DataFrame], additions: dict[str, DataFrame],
                    unique_keys: dict[str, str], references: list[Reference]) -> None:
    """Check a change set on its final state, raising :class:`ChangeRejected` on any violation.

    * every added key of a unique column is new and appears once among the additions;
    * every added child row names a parent present in the final state; a NULL key names none.

    Only the added rows are probed against the (already valid) existing tables,
    so the cost grows with the change set, not with the tables.
    """
    problems = []
    for table, key in unique_keys.items():
        added = additions.get(table)
        if added is None:
            continue
        keys = added.select(key)
        clash = keys.join(states[table].select(key), key, "left_semi")
        repeated = keys.groupBy(key).count().where(F.col("count") > 1).select(key)
        nulls = keys.where(F.col(key).isNull())
        n = clash.unionByName(repeated).unionByName(nulls).count()
        if n:
            problems.append(f"{table}.{key}: {n} duplicate or NULL keys")
    for ref in references:
        added = additions.get(ref.child)
        if added is None:
            continue
        parents = states[ref.parent].select(F.col(ref.parent_column).alias("__p"))
        if ref.parent in additions:
            parents = parents.unionByName(additions[ref.parent].select(F.col(ref.parent_column).alias("__p")))
        orphans = added.join(parents, F.col(ref.child_column) == F.col("__p"), "left_anti").count()
        if orphans:
            problems.append(f"{ref.child}.{ref.child_column}: {orphans} rows name no {ref.parent}")
    if problems:
        raise ChangeRejected("; ".join(problems))


def delete_cascade(states: dict[str, DataFrame], root: str, root_key: str, keys: DataFrame,
                   references: list[Reference]) -> dict[str, DataFrame]:
    """Remove the ``root`` rows whose ``root_key`` is in ``keys`` and every row depending on them.

    ``keys`` is a one-column DataFrame of key values. Dependants of the root
    are matched on those values, so rows pointing at a removed key go even
    when the root row itself is missing. ``references`` are followed in
    order; each names as parent the root or a table reached before it.
    Removal is an anti join per table, so no table is collected.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(root_key))
    removed = {root: wanted}
    out = dict(states)
    out[root] = states[root].join(wanted, root_key, "left_anti")
    for ref in references:
        gone = removed[ref.parent].select(F.col(ref.parent_column).alias("__gone"))
        child = states[ref.child]
        match = child[ref.child_column] == gone["__gone"]
        out[ref.child] = child.join(gone, match, "left_anti")
        removed[ref.child] = child.join(gone, match, "left_semi")
    return out
