"""Sets that have the most in common with each other.

The pairs of sets with a common element grow with the square of how many sets
an element is in, so they are never stored. Sets are dealt into groups, and any
two groups meet in one task, which counts there and hands on the best of each set.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyline.session import fresh_path
from tidyline.sources.sinks import write_table

GROUP_ROWS = 1_000_000  # rows of all sets in a group, about


def _best_in_groups(mine: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The ``k`` sets of ``others`` most similar to each of ``mine``; both have ``item`` and ``element`` numbers."""
    found = []
    if len(mine) and len(others):
        items, elements = (mine[name].to_numpy() for name in ("item", "element"))
        order = np.argsort(items, kind="stable")
        items, elements = items[order], elements[order]
        names, place = np.unique(others["item"].to_numpy(), return_inverse=True)
        sizes = np.bincount(place)
        known = others["element"].to_numpy()
        order = np.argsort(known, kind="stable")
        known, place = known[order], place[order]
        starts, ends = np.searchsorted(known, elements), np.searchsorted(known, elements, "right")
        bounds = np.flatnonzero(np.r_[True, items[1:] != items[:-1], True])
        for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
            holders = np.concatenate([place[a:b] for a, b in zip(starts[first:last].tolist(), ends[first:last].tolist())])
            if 16 * len(holders) < len(names):
                other, shared = np.unique(holders, return_counts=True)
            else:
                counts = np.bincount(holders, minlength=len(names))
                other = np.flatnonzero(counts)
                shared = counts[other]
            different = names[other] != items[first]
            other, shared = other[different], shared[different]
            similarity = shared / (last - first + sizes[other] - shared)
            if len(other) > k:
                best = np.flatnonzero(similarity >= np.partition(similarity, -k)[-k])
                best = best[np.lexsort((other[best], -similarity[best]))][:k]
                other, shared, similarity = other[best], shared[best], similarity[best]
            found.append((np.full(len(other), items[first]), names[other], shared, similarity))
    columns = [np.concatenate(column) for column in zip(*found)] if found else [[]] * 4
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    names=["item", "other", "n_shared", "similarity"])


def most_similar_sets(members: DataFrame, k: int) -> DataFrame:
    """(item, position, other, n_shared, similarity): the ``k`` sets most similar to each, ties by their order.

    ``members`` has a row for every ``element`` of every ``item``, none twice.
    Similarity is what two sets share among all that either holds. Sets without
    a common element are not paired.
    """
    path = fresh_path(members.sparkSession, "overlaps")
    # Numbers that follow the order of the items.
    items = write_table(members.select("item").distinct().orderBy("item").select(
        "item", F.monotonically_increasing_id().alias("number")), path + "/items")
    elements = write_table(members.select("element").distinct().select(
        "element", F.monotonically_increasing_id().alias("element_number")), path + "/elements")
    coded = write_table(members.join(items, "item").join(elements, "element").select(
        F.col("number").alias("item"), F.col("element_number").alias("element")), path + "/coded")
    groups = max(1, math.ceil(coded.count() / GROUP_ROWS))
    own = F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    mine = coded.select("item", "element", own.alias("x"), every.alias("y"))
    others = coded.select("item", "element", every.alias("x"), own.alias("y"))
    mine, others = (x.repartition(groups * groups, "x", "y") for x in (mine, others))
    best = mine.groupBy("x", "y").cogroup(others.groupBy("x", "y")).applyInArrow(
        lambda left, right: _best_in_groups(left, right, k), "item long, other long, n_shared long, similarity double")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "other"))
    best = write_table(best.withColumn("position", place).where(F.col("position") <= k), path + "/best")
    for name in ("item", "other"):
        best = best.withColumnRenamed(name, "number").join(items.withColumnRenamed("item", name), "number").drop("number")
    return best.select("item", "position", "other", "n_shared", "similarity")
