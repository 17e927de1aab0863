"""Event streams: user sessions, and purchases matched with the clicks before them.

Events count however late they come, so neither job may forget by a watermark.
Sessions are kept as parts: each batch adds the sessions within it, and reading
joins parts that lie close enough. Matching keeps both sides on disk by day, and
a batch reads only the days that its own events can reach.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidyline.plans.events import SESSION_PAUSE, merged_parts, session_parts, whole_sessions
from tidyline.streaming.batches import BatchTable

EVENTS_DDL = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"
PARTS_DDL = "user_id BIGINT, start TIMESTAMP_NTZ, `end` TIMESTAMP_NTZ, event_type STRING, n BIGINT"
SIDES_DDL = "side STRING, user_id BIGINT, event_id BIGINT, ts TIMESTAMP_NTZ, day DATE"
MATCHES_DDL = "user_id BIGINT, purchase_id BIGINT, purchase_ts TIMESTAMP_NTZ, click_id BIGINT, click_ts TIMESTAMP_NTZ"
MATCH_WITHIN = datetime.timedelta(hours=24)


def event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event files of ``landing_dir`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(StructType.fromDDL(EVENTS_DDL))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, write, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_user_sessions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, *,
                        pause: datetime.timedelta = SESSION_PAUSE, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start grouping each user's events into sessions that end after a ``pause``."""
    parts = BatchTable(out_dir, PARTS_DDL)
    parts.create(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        parts.add(session_parts(batch, pause), batch_id)

    return _start(event_stream(spark, landing_dir, max_files_per_trigger), write, checkpoint_dir, available_now)


def fold_user_sessions(spark: SparkSession, out_dir: str, table_dir: str, previous_dir: str | None = None, *,
                       pause: datetime.timedelta = SESSION_PAUSE) -> DataFrame:
    """Write the sessions of all batches so far to the new folder ``table_dir`` and return them.

    With ``previous_dir``, an earlier such table, only the batches since then are
    read. ``pause`` must be that of the stream.
    """
    parts = BatchTable(out_dir, PARTS_DDL).read(spark)
    upto = parts.agg(F.max("batch_id")).first()[0]
    upto = -1 if upto is None else upto
    parts = parts.where(F.col("batch_id") <= upto)
    columns = ["user_id", "start", "end", "event_type", "n"]
    if previous_dir:
        previous = spark.read.parquet(previous_dir)
        done = previous.agg(F.coalesce(F.max("upto_batch"), F.lit(-1))).first()[0]
        parts = previous.select(columns).unionByName(parts.where(F.col("batch_id") > done).select(columns))
    merged_parts(parts.select(columns), pause).withColumn("upto_batch", F.lit(upto).cast("bigint")).write.parquet(table_dir)
    return whole_sessions(spark.read.parquet(table_dir))


def _matches(purchases: DataFrame, clicks: DataFrame, within: datetime.timedelta) -> DataFrame:
    """Pairs of one user with the click at most ``within`` before the purchase.

    Time is cut into windows of that length, so a click meets purchases of its own window and the next.
    """
    length = f"{int(within.total_seconds() * 1_000_000)} microseconds"
    window = F.window("ts", length)["start"]
    purchases = purchases.select("user_id", F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts"),
                                 window.alias("window"))
    clicks = clicks.select("user_id", F.col("event_id").alias("click_id"), F.col("ts").alias("click_ts"),
                           F.explode(F.array(window, window + F.lit(within))).alias("window"))
    near = (F.col("purchase_ts") >= F.col("click_ts")) & (F.col("purchase_ts") <= F.col("click_ts") + F.lit(within))
    return purchases.join(clicks, ["user_id", "window"]).where(near).drop("window")


def start_clicks_to_purchases(spark: SparkSession, purchases: DataFrame, clicks: DataFrame, out_dir: str,
                              checkpoint_dir: str, *, within: datetime.timedelta = MATCH_WITHIN,
                              available_now: bool = True) -> StreamingQuery:
    """Start matching two event streams: each purchase with the same user's clicks ``within`` the time before it."""
    sides = BatchTable(out_dir + "/sides", SIDES_DDL, periods="day")
    matches = BatchTable(out_dir + "/matches", MATCHES_DDL)
    sides.create(spark)
    matches.create(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn("day", F.to_date("ts"))
        first, last = new.agg(F.min("day"), F.max("day")).first()
        day = datetime.timedelta(days=1)
        old = sides.read(spark).where(F.col("batch_id") < batch_id).drop("batch_id")
        if first is not None:
            old = old.where(F.col("day").between(first - within - day, last + within + day))
        old_purchases, old_clicks, new_purchases, new_clicks = (
            side.where(F.col("side") == name) for side in (old, new) for name in ("purchase", "click"))
        found = _matches(new_purchases, new_clicks.unionByName(old_clicks), within).unionByName(
            _matches(old_purchases, new_clicks, within))
        # Matches first: if the job stops in between, they are found again from the same old rows and not added twice.
        matches.add(found, batch_id)
        sides.add(new, batch_id)

    columns = ["user_id", "event_id", "ts"]
    both = purchases.select(F.lit("purchase").alias("side"), *columns).unionByName(
        clicks.select(F.lit("click").alias("side"), *columns))
    return _start(both, write, checkpoint_dir, available_now)


def clicks_to_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    """All matches so far, and what has none yet: purchases with NULL for the click, clicks with NULL for the purchase."""
    sides = BatchTable(out_dir + "/sides", SIDES_DDL, periods="day").read(spark)
    matches = BatchTable(out_dir + "/matches", MATCHES_DDL).read(spark).drop("batch_id")
    found = matches
    for side in ("purchase", "click"):
        alone = sides.where(F.col("side") == side).select(
            "user_id", F.col("event_id").alias(f"{side}_id"), F.col("ts").alias(f"{side}_ts"))
        matched = matches.select("user_id", f"{side}_id", f"{side}_ts").distinct()
        same = [alone[c].eqNullSafe(matched[c]) for c in matched.columns]
        found = found.unionByName(alone.join(matched, same, "left_anti"), allowMissingColumns=True)
    return found


CLICKS_TO_PURCHASES_SQL = """
WITH purchases AS (SELECT row_number() OVER () AS row, * FROM events WHERE event_type = 'purchase'),
clicks AS (SELECT row_number() OVER () AS row, * FROM events WHERE event_type = 'click')
SELECT coalesce(p.user_id, c.user_id) AS user_id, p.event_id, p.ts, c.event_id, c.ts
FROM purchases p FULL JOIN clicks c ON c.user_id = p.user_id AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
"""
