"""Timelines of events: made-up ones with a busy user, cut into many slices, against plain loops; and event streams."""

import datetime
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, assert_same_rows
from tidyline.operators import timelines
from tidyline.plans import events as jobs
from tidyline.session import fresh_path
from tidyline.streaming import events as streams
from tidyline.streaming.batches import BatchTable

DDL = "event_id long, ts timestamp_ntz, user_id long, event_type string"
START = datetime.datetime(2024, 3, 30, 20)
HOUR = datetime.timedelta(hours=1)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    found = []
    for i in range(600):
        user = 3 if i % 3 else draw.choice([1, 2, 4, 5, None])
        ts = None if i % 97 == 0 else START + HOUR * draw.randint(0, 900 if user == 3 else 300)
        found.append((i, ts, user, draw.choice(["view", "click", "purchase", "Click", None])))
    return found + found[:60] + [(7, START, 3, "view")] * 20


def reference(rows, sql):
    con = duckdb.connect()
    con.execute("CREATE TABLE events (event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type VARCHAR)")
    con.executemany("INSERT INTO events VALUES (?, ?, ?, ?)", rows)
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job, sql", [
    (jobs.events_with_previous_other_type, jobs.EVENTS_WITH_PREVIOUS_OTHER_TYPE_SQL),
    (jobs.concurrent_sessions, jobs.CONCURRENT_SESSIONS_SQL)])
def test_jobs_match_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_a_timeline_cut_into_slices_gives_the_same_rows(spark, rows, slices):
    events = spark.createDataFrame(rows, DDL)
    previous = timelines.previous_of_other_type(events, "user_id", "ts", "event_type", "event_id", slices)
    found = events.join(previous, ["user_id", "ts", "event_type"], "left").select(
        "event_id", "user_id", "ts", "event_type", "previous.rank", "previous.at", "previous.type")
    assert_same_rows(found.collect(), reference(rows, jobs.EVENTS_WITH_PREVIOUS_OTHER_TYPE_SQL))

    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    moments = known.select("user_id", F.col("ts").alias("start"), F.col("ts").alias("end"), "event_type", F.lit(1).alias("n"))
    sessions = jobs.whole_sessions(jobs.merged_parts(moments, slices=slices))
    assert_same_rows(sessions.collect(), reference(rows, jobs.USER_SESSIONS_SQL))

    settings = jobs._one_setting_each(known.withColumnRenamed("event_type", "status"))
    periods = jobs.status_periods(settings, slices)
    assert_same_rows(periods.collect(), reference(rows, jobs.USER_STATUS_HISTORY_SQL))

    totals = timelines.counted_up_to(known.select("ts", F.lit(1).alias("n")), "ts", ["n"], slices)
    assert_same_rows(totals.collect(), reference(rows, """
        SELECT ts, (sum(count(*)) OVER (ORDER BY ts))::BIGINT, count(*) FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ts"""))


def test_busy_users_are_spread_over_slices(spark, rows):
    events = spark.createDataFrame(rows, DDL).where("user_id IS NOT NULL AND ts IS NOT NULL")
    sliced = timelines.in_slices(events, "user_id", "ts", 20)
    largest = sliced.groupBy("slice").count().agg(F.max("count")).first()[0]
    assert largest < events.where("user_id = 3").count() / 4


def test_status_history_does_not_depend_on_deliveries(spark, rows):
    events = spark.createDataFrame(rows, DDL)
    wanted = reference(rows, jobs.USER_STATUS_HISTORY_SQL)
    late = F.col("event_id") % 3 == 0
    for deliveries in ([events], [events.where(~late), events.where(late), events.where(~late)],
                       [events.where(late), events.limit(0), events]):
        history = None
        for delivery in deliveries:
            history = jobs.add_to_status_history(spark, delivery, history)
        assert_same_rows(jobs.status_history(spark, history).collect(), wanted)


def _deliver(spark, rows, start, between=lambda base: None):
    """Three deliveries in a mixed order, read one file at a time; after each the job starts again with nothing new."""
    base = fresh_path(spark, "test", "event-stream")
    mixed = random.Random(1).sample(rows, len(rows))
    for part in range(3):
        spark.createDataFrame(mixed[part::3], DDL).repartition(2).write.mode("append").parquet(base + "/landing")
        for files in (1, None):
            start(base + "/landing", base + "/out", base + "/checkpoint", files).awaitTermination()
        between(base)
    return base


def test_sessions_of_a_stream_take_in_late_events(spark, rows):
    tables = []

    def fold(base):
        tables.append(f"{base}/table{len(tables)}")
        streams.fold_user_sessions(spark, base + "/out", tables[-1], tables[-2] if len(tables) > 1 else None)

    base = _deliver(spark, rows, lambda source, out, checkpoint, files: streams.start_user_sessions(
        spark, source, out, checkpoint, max_files_per_trigger=files), fold)
    wanted = reference(rows, jobs.USER_SESSIONS_SQL)
    assert_same_rows(jobs.whole_sessions(spark.read.parquet(tables[-1])).collect(), wanted)
    assert_same_rows(streams.fold_user_sessions(spark, base + "/out", base + "/at_once").collect(), wanted)


def test_purchases_find_clicks_of_earlier_and_later_batches(spark, rows):
    def start(source, out, checkpoint, files):
        purchases, clicks = (streams.event_stream(spark, source, files).where(F.col("event_type") == kind)
                             for kind in ("purchase", "click"))
        return streams.start_clicks_to_purchases(spark, purchases, clicks, out, checkpoint)

    base = _deliver(spark, rows, start)
    assert_same_rows(streams.clicks_to_purchases(spark, base + "/out").collect(),
                     reference(rows, streams.CLICKS_TO_PURCHASES_SQL))


def test_a_repeated_or_broken_batch_adds_nothing(spark):
    table = BatchTable(fresh_path(spark, "test", "batches"), "a long")
    table.create(spark)
    table.add(spark.createDataFrame([(1,)], "a long"), 0)
    table.add(spark.createDataFrame([(1,)], "a long"), 0)
    table._write(spark.createDataFrame([(2, 1, "stopped")], "a long, batch_id long, attempt string"))
    assert [tuple(r) for r in table.read(spark).select("a", "batch_id").collect()] == [(1, 0)]
