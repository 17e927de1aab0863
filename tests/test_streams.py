"""Review streams: no loss or repeats across restarts, late rows still counted."""

import datetime

from tidyline.session import fresh_path
from tidyline.streaming import reviews as streams

DDL = "app_id STRING, author STRING, rating INT, posted_at DATE"
D = datetime.date
# Made-up review rows: a copy inside the first drop, a copy across drops, a late row, NULLs.
FIRST = [("a", "u", 5, D(2021, 5, 1)), ("a", "u", 5, D(2021, 5, 1)), ("b", None, None, D(2021, 6, 1))]
SECOND = [("a", "u", 5, D(2021, 5, 1)), ("b", None, None, D(2021, 6, 1)), ("a", "v", 2, D(2019, 1, 1)),
          ("a", "w", None, D(2021, 5, 1))]


def _run(spark, start):
    base = fresh_path(spark, "test", "stream")
    landing, out, checkpoint = base + "/landing", base + "/out", base + "/cp"
    for drop in (FIRST, SECOND):
        spark.createDataFrame(drop, DDL).repartition(2).write.mode("append").parquet(landing)
        start(spark, landing, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        # A restart with nothing new must change nothing.
        start(spark, landing, out, checkpoint).awaitTermination()
    return out


def test_ingest_keeps_each_distinct_row_once(spark):
    out = _run(spark, streams.start_review_ingest)
    got = sorted(map(tuple, streams.read_reviews_table(spark, out).collect()), key=repr)
    assert got == sorted(set(FIRST + SECOND), key=repr)


def test_ingest_with_day_partitions_gives_the_same_rows(spark):
    from functools import partial
    out = _run(spark, partial(streams.start_review_ingest, grain="day"))
    got = sorted(map(tuple, streams.read_reviews_table(spark, out).collect()), key=repr)
    assert got == sorted(set(FIRST + SECOND), key=repr)


def test_daily_counts_include_late_rows_and_copies(spark):
    out = _run(spark, streams.start_daily_review_counts)
    got = {(r.app_id, r.posted_at): (r.n_reviews, r.n_rated) for r in streams.daily_review_counts(spark, out).collect()}
    assert got == {("a", D(2021, 5, 1)): (4, 3), ("b", D(2021, 6, 1)): (2, 0), ("a", D(2019, 1, 1)): (1, 1)}


def test_compaction_gives_the_same_counts(spark):
    base = fresh_path(spark, "test", "stream")
    landing, out, checkpoint = base + "/landing", base + "/out", base + "/cp"
    compactions = []
    for i, drop in enumerate((FIRST, SECOND)):
        spark.createDataFrame(drop, DDL).repartition(2).write.mode("append").parquet(landing)
        streams.start_daily_review_counts(spark, landing, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        previous = compactions[-1] if compactions else None
        compactions.append(base + f"/compacted{i}")
        streams.compact_daily_review_counts(spark, out, compactions[-1], previous)
    # One more drop after the last compaction is read from its partials.
    spark.createDataFrame([("c", "z", 4, D(2020, 2, 2))], DDL).write.mode("append").parquet(landing)
    streams.start_daily_review_counts(spark, landing, out, checkpoint).awaitTermination()
    plain = sorted(map(tuple, streams.daily_review_counts(spark, out).collect()))
    compacted = sorted(map(tuple, streams.daily_review_counts(spark, out, compactions[-1]).collect()))
    assert compacted == plain
    assert ("c", D(2020, 2, 2), 1, 1) in plain


def test_what_a_stopped_attempt_left_behind_does_not_count(spark):
    base = fresh_path(spark, "test", "stream")
    landing, out = base + "/landing", base + "/out"
    spark.createDataFrame(FIRST, DDL).write.parquet(landing)
    half = spark.createDataFrame([("a", D(2021, 5, 1), 1, 1, 0, "stopped")], streams.PARTIALS_DDL)
    half.write.partitionBy("batch_id", "attempt").parquet(out + "/counts")
    streams.start_daily_review_counts(spark, landing, out, base + "/cp").awaitTermination()
    got = sorted(map(tuple, streams.daily_review_counts(spark, out).collect()))
    assert got == [("a", D(2021, 5, 1), 2, 2), ("b", D(2021, 6, 1), 1, 0)]
