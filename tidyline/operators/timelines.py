"""Looking back and ahead along the timeline of each key, however long one of them is.

A window over a whole key would put the busiest user into one task. Here the
rows are sorted by key and time and cut into slices of like size. Windows then
work within a slice, and what earlier slices leave behind is handed on as a few
context rows. A cut between two slices goes through one key at most, so there
are never more such rows than a small multiple of the slices.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyline.session import fresh_path
from tidyline.sources.sinks import write_table

SLICE = "slice"
BEFORE = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def in_slices(rows: DataFrame, key: str, at: str, slices: int | None = None) -> DataFrame:
    """``rows`` with the number of their ``slice``, stored so that it stays the same.

    Later slices hold later rows; rows equal in key and time share one. Without
    a number of slices, adaptive execution sizes them from the data.
    """
    by = [key, at]
    ranged = rows.repartitionByRange(slices, *by) if slices else rows.repartitionByRange(*by)
    return write_table(ranged.withColumn(SLICE, F.spark_partition_id()), fresh_path(rows.sparkSession, "timelines"))


def in_several_slices(rows: DataFrame, key: str) -> DataFrame:
    """The rows of keys that a cut between slices goes through."""
    edges = rows.groupBy(SLICE).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ends = edges.select(F.col("high").alias(key), F.col(SLICE).alias("end"))
    begins = edges.select(F.col("low").alias(key), F.col(SLICE).alias("begin"))
    cut = ends.join(begins, key).where("end != begin").select(key).distinct()
    return rows.join(F.broadcast(cut), key, "left_semi")  # fewer keys than slices


def _chained(intervals: DataFrame, gap: datetime.timedelta, by: list[str]) -> DataFrame:
    """Add ``chain``, the start of the first interval of those that follow each other at most ``gap`` apart."""
    along = Window.partitionBy(*by).orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(*BEFORE))
    opens = F.when(reached.isNull() | (F.col("start") > reached + F.lit(gap)), F.col("start"))
    return intervals.withColumn("opens", opens).withColumn(
        "chain", F.last("opens", ignorenulls=True).over(along.rowsBetween(*SO_FAR))).drop("opens")


def chain_intervals(intervals: DataFrame, key: str, gap: datetime.timedelta, slices: int | None = None) -> DataFrame:
    """Add ``chain``: the earliest ``start`` that an interval is linked to by pauses of at most ``gap``.

    ``intervals`` has ``key``, ``start`` and ``end``, none of them NULL, and may
    overlap, touch or repeat.
    """
    rows = in_slices(intervals, key, "start", slices)
    # Of a key's chains within a slice, only the first and the last can go on in another.
    parts = _chained(in_several_slices(rows, key), gap, [SLICE, key]).groupBy(key, SLICE, "chain").agg(
        F.max("end").alias("end")).select(key, SLICE, F.struct(F.col("chain").alias("start"), "end").alias("part"))
    outer = parts.groupBy(key, SLICE).agg(F.array_distinct(F.array(F.min("part"), F.max("part"))).alias("parts"))
    outer = _chained(outer.select(key, SLICE, F.inline("parts")), gap, [key])
    # The last chain of all earlier slices, as far as it has come.
    last = F.max(F.struct(F.col("chain").alias("start"), "end")).over(
        Window.partitionBy(key).orderBy(SLICE).rangeBetween(*BEFORE))
    context = outer.select(key, SLICE, last.alias("last")).where("last IS NOT NULL").distinct()
    context = context.select(key, SLICE, "last.*", F.lit(True).alias("is_context"))
    both = rows.unionByName(context, allowMissingColumns=True)
    return _chained(both, gap, [SLICE, key]).where("is_context IS NULL").drop("is_context", SLICE)


def _before(rows: DataFrame, by: list[str], group: str) -> DataFrame:
    """Add ``before``: the last row ahead of the row's ``group``, and the last of another type than that one's.

    ``rows`` has a struct ``item`` whose order is that of time and whose field ``type`` is never NULL.
    """
    along = Window.partitionBy(*by).orderBy("item")
    turn = F.when(F.col("item.type") != F.lead("item.type").over(along), F.col("item"))
    other = F.last("turn", ignorenulls=True).over(along.rowsBetween(*BEFORE))
    rows = rows.withColumn("turn", turn).withColumn("other", other)
    rows = rows.withColumn("before", F.lag(F.struct("item", "other")).over(along))
    ahead = F.first("before").over(Window.partitionBy(*by, group).orderBy("item"))
    return rows.withColumn("before", ahead).drop("turn", "other")


def previous_of_other_type(rows: DataFrame, key: str, at: str, kind: str, rank: str,
                           slices: int | None = None) -> DataFrame:
    """(key, at, kind, previous): for every moment and type of a key, the latest earlier row of another type.

    Among rows of one moment the highest ``rank`` counts, then the last type.
    ``previous`` has the fields ``at``, ``rank`` and ``type`` and is NULL where
    nothing came before. Rows with a NULL key, time or type take no part, and
    repeated rows are one, so every key, time and type has one row.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull() & F.col(kind).isNotNull())
    known = known.groupBy(key, at, kind).agg(F.max(rank).alias("rank")).select(
        key, at, F.struct(F.col(at).alias("at"), "rank", F.col(kind).alias("type")).alias("item"))
    known = in_slices(known, key, at, slices)
    # What a slice hands on: its last row, and the last one of another type.
    latest = in_several_slices(known, key).groupBy(key, SLICE, "item.type").agg(F.max("item").alias("item"))
    place = F.row_number().over(Window.partitionBy(key, SLICE).orderBy(F.desc("item")))
    latest = latest.withColumn("place", place).where("place <= 2").drop("place")
    handed = _before(latest, [key], SLICE).select(key, SLICE, F.explode(F.array("before.item", "before.other")).alias("item"))
    context = handed.where("item IS NOT NULL").distinct().withColumn(at, F.col("item.at"))
    both = known.withColumn("is_context", F.lit(False)).unionByName(context.withColumn("is_context", F.lit(True)))
    found = _before(both, [SLICE, key], at).where("NOT is_context")
    previous = F.when(F.col("before.item.type") != F.col("item.type"), F.col("before.item")).otherwise(F.col("before.other"))
    return found.select(key, at, F.col("item.type").alias(kind), previous.alias("previous"))


def beside(rows: DataFrame, key: str, at: str, value: str, step: int) -> DataFrame:
    """Add ``beside``: ``value`` of the key's next row (``step`` 1) or the one before (-1), in a struct; NULL at the end.

    ``rows`` come from ``in_slices`` and have one row for each key and time.
    """
    held = F.struct(F.col(value).alias("value"))
    here = F.lead(held, step) if step > 0 else F.lag(held, -step)
    nearest = F.min_by(held, at) if step > 0 else F.max_by(held, at)
    edges = in_several_slices(rows, key).groupBy(key, SLICE).agg(nearest.alias("edge"))
    over = Window.partitionBy(key).orderBy(SLICE)
    edges = edges.select(key, SLICE, (F.lead("edge") if step > 0 else F.lag("edge")).over(over).alias("edge"))
    found = rows.withColumn("beside", here.over(Window.partitionBy(SLICE, key).orderBy(at)))
    found = found.join(F.broadcast(edges), [key, SLICE], "left")  # at most two rows a slice
    return found.withColumn("beside", F.coalesce("beside", "edge")).drop("edge")


def counted_up_to(rows: DataFrame, at: str, counts: list[str], slices: int | None = None) -> DataFrame:
    """(at, counts...): running totals of ``counts`` up to and including each moment, one row for each.

    ``<count>_here`` is what the moment itself adds to a total.
    """
    rows = rows.groupBy(at).agg(*[F.sum(c).alias(c) for c in counts])
    ranged = rows.repartitionByRange(slices, at) if slices else rows.repartitionByRange(at)
    rows = write_table(ranged.withColumn(SLICE, F.spark_partition_id()), fresh_path(rows.sparkSession, "timelines"))
    totals = rows.groupBy(SLICE).agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.orderBy(SLICE).rowsBetween(*BEFORE)  # one row for each slice
    totals = totals.select(SLICE, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("before_" + c) for c in counts])
    within = Window.partitionBy(SLICE).orderBy(at).rowsBetween(*SO_FAR)
    return rows.join(F.broadcast(totals), SLICE).select(
        at, *[(F.sum(c).over(within) + F.col("before_" + c)).alias(c) for c in counts],
        *[F.col(c).alias(c + "_here") for c in counts])
