"""Jobs over the event log: what led to an event, sessions, how many of them were open at once, and user status.

An event sets its user's status to its type. The status history is kept next to
the settings it follows from, one for each user and moment: a setting that
changes nothing today may begin a period once a late event comes before it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.operators.timelines import beside, chain_intervals, counted_up_to, in_slices, previous_of_other_type
from tidyline.session import fresh_path
from tidyline.sources.sinks import write_table
from tidyline.tables import Tables

SESSION_PAUSE = datetime.timedelta(hours=6)

EVENTS_WITH_PREVIOUS_OTHER_TYPE_SQL = """
SELECT e.event_id, e.user_id, e.ts, e.event_type, p.event_id, p.ts, p.event_type
FROM events e LEFT JOIN LATERAL (
  SELECT o.event_id, o.ts, o.event_type FROM events o
  WHERE o.user_id = e.user_id AND o.ts < e.ts AND o.event_type <> e.event_type
  ORDER BY o.ts DESC, o.event_id DESC, o.event_type DESC LIMIT 1) p ON TRUE
"""


def events_with_previous_other_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the latest earlier event of another type by the same user."""
    events = Tables(spark, data_dir).events.select("event_id", "user_id", "ts", "event_type")
    found = previous_of_other_type(events, "user_id", "ts", "event_type", "event_id")
    # Stored, so that the join can split a moment that very many rows share.
    found = write_table(found, fresh_path(spark, "timelines"))
    return events.join(found, ["user_id", "ts", "event_type"], "left").select(
        "event_id", "user_id", "ts", "event_type", F.col("previous.rank").alias("previous_id"),
        F.col("previous.at").alias("previous_ts"), F.col("previous.type").alias("previous_type"))


def session_parts(events: DataFrame, pause: datetime.timedelta = SESSION_PAUSE) -> DataFrame:
    """(user_id, start, end, event_type, n): sessions among ``events``, a row for each type of event in them.

    Rows without a user or a time belong to no session.
    """
    moments = events.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", "ts", "event_type").agg(
        F.count("*").alias("n"))
    return merged_parts(moments.select("user_id", F.col("ts").alias("start"), F.col("ts").alias("end"), "event_type", "n"),
                        pause)


def merged_parts(parts: DataFrame, pause: datetime.timedelta = SESSION_PAUSE, slices: int | None = None) -> DataFrame:
    """The same for the parts of several deliveries: those at most a pause apart become one session."""
    chained = chain_intervals(parts, "user_id", pause, slices)
    ends = F.max("end").alias("end")
    return chained.groupBy("user_id", F.col("chain").alias("start"), "event_type").agg(ends, F.sum("n").alias("n"))


def whole_sessions(parts: DataFrame) -> DataFrame:
    """One row for each session from its parts by type."""
    return parts.groupBy("user_id", F.col("start").alias("session_start")).agg(
        F.max("end").alias("session_end"), F.sum("n").alias("n_events"), F.count("event_type").alias("n_types"))


USER_SESSIONS_SQL = """
WITH known AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS opens FROM known
           WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(DISTINCT event_type) AS n_types FROM numbered GROUP BY user_id, session
"""

CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS ({USER_SESSIONS_SQL})
SELECT a.user_id, a.session_start, a.session_end, count(*) - 1
FROM sessions a JOIN sessions b ON b.session_start <= a.session_end AND b.session_end >= a.session_start
GROUP BY ALL
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user session, how many others were open at some moment of it.

    Those are all that started by its end, without those that ended before its
    start. Both are running totals over moments, so no two sessions are compared.
    """
    sessions = whole_sessions(session_parts(Tables(spark, data_dir).events)).select("user_id", "session_start", "session_end")
    sessions = write_table(sessions, fresh_path(spark, "timelines"))
    one, none = F.lit(1), F.lit(0)
    moments = sessions.select(F.col("session_start").alias("at"), one.alias("started"), none.alias("ended")).union(
        sessions.select("session_end", none, one))
    totals = write_table(counted_up_to(moments, "at", ["started", "ended"]), fresh_path(spark, "timelines"))
    started = totals.select(F.col("at").alias("session_end"), "started")
    ended = totals.select(F.col("at").alias("session_start"), (F.col("ended") - F.col("ended_here")).alias("gone"))
    return sessions.join(started, "session_end").join(ended, "session_start").select(
        "user_id", "session_start", "session_end", (F.col("started") - F.col("gone") - 1).alias("n_concurrent"))


USER_STATUS_HISTORY_SQL = """
WITH settings AS (SELECT user_id, ts, event_type AS status FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC, event_type DESC NULLS LAST) = 1),
changes AS (SELECT *, lag(status) OVER w IS DISTINCT FROM status OR row_number() OVER w = 1 AS changed FROM settings
            WINDOW w AS (PARTITION BY user_id ORDER BY ts))
SELECT user_id, status, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to
FROM changes WHERE changed
"""


def _one_setting_each(settings: DataFrame) -> DataFrame:
    """Of the settings of one user and moment, that of the highest event, then of the last status (NULL first)."""
    best = F.max(F.struct("event_id", "status")).alias("best")
    return settings.groupBy("user_id", "ts").agg(best).select("user_id", "ts", "best.*")


def status_periods(settings: DataFrame, slices: int | None = None) -> DataFrame:
    """(user_id, status, valid_from, valid_to): the longest periods without a change of status."""
    rows = beside(in_slices(settings, "user_id", "ts", slices), "user_id", "ts", "status", -1)
    changes = rows.where(F.col("beside").isNull() | ~F.col("beside.value").eqNullSafe(F.col("status"))).drop("beside")
    return beside(changes, "user_id", "ts", "ts", 1).select(
        "user_id", "status", F.col("ts").alias("valid_from"), F.col("beside.value").alias("valid_to"))


def add_to_status_history(spark: SparkSession, events: DataFrame, previous: str | None = None) -> str:
    """Write the history that ``events`` change into a new folder, which is returned.

    ``previous`` is the folder of the history so far. Only users whom the events
    name are worked out again; late events split or shorten their periods, and
    events that were delivered before change nothing.
    """
    folder = fresh_path(spark, "status_history")
    settings = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "ts", "event_id", F.col("event_type").alias("status"))
    if previous is None:
        settings = write_table(_one_setting_each(settings), folder + "/settings")
        write_table(status_periods(settings), folder + "/periods")
        return folder
    named = write_table(settings.select("user_id").distinct(), folder + "/named_users")
    before, periods = (spark.read.parquet(f"{previous}/{part}") for part in ("settings", "periods"))
    renewed = _one_setting_each(before.join(named, "user_id", "left_semi").unionByName(settings))
    renewed = write_table(renewed, folder + "/renewed_settings")
    write_table(before.join(named, "user_id", "left_anti").unionByName(renewed), folder + "/settings")
    write_table(periods.join(named, "user_id", "left_anti").unionByName(status_periods(renewed)), folder + "/periods")
    return folder


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods of a history that ``add_to_status_history`` wrote."""
    return spark.read.parquet(folder + "/periods")
