"""Review streams: idempotent ingestion and per-day counts that accept late rows.

Both jobs read a folder of review files as a stream under the declared review
schema and keep their progress in a checkpoint folder, so a stopped job
resumes where it left off. Each micro-batch is written so that re-running
it (after a failure between the write and the progress commit) changes
nothing:

* ingestion drops whole-row copies within the batch and against rows already
  stored, looking only at the stored posting periods (months by default)
  the batch touches (partition pruning), then appends;
* daily counts are written as partial counts of each batch. Every attempt at
  a batch writes a partition of its own, and one small file then commits it;
  readers see committed attempts only, so what a stopped attempt left behind
  doesn't count. The counts table is the partials' sum, so a row arriving
  months late simply adds to its day. No unbounded streaming state is kept in
  either job, and no stored file is ever rewritten.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

REVIEWS_DDL = "app_id STRING, author STRING, rating INT, posted_at DATE"
REVIEW_COLUMNS = ("app_id", "author", "rating", "posted_at")
PERIOD = "posted_period"


def review_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review files of ``landing_dir`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(StructType.fromDDL(REVIEWS_DDL))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _stored_schema() -> StructType:
    return StructType.fromDDL(REVIEWS_DDL + f", {PERIOD} DATE")


def read_reviews_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested reviews (without the period partition column)."""
    return spark.read.schema(_stored_schema()).parquet(table_dir).select(*REVIEW_COLUMNS)


def _append_new_rows(table_dir: str, grain: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        period = F.col("posted_at") if grain == "day" else F.trunc("posted_at", "month")
        rows = batch.select(*REVIEW_COLUMNS).dropDuplicates().withColumn(PERIOD, period)
        # A few hundred periods at most; as a list of values they choose the folders to read.
        periods = [row[PERIOD] for row in rows.select(PERIOD).distinct().collect()]
        touched = F.col(PERIOD).isin([p for p in periods if p]) | (F.lit(None in periods) & F.col(PERIOD).isNull())
        stored = spark.read.schema(_stored_schema()).parquet(table_dir).where(touched)
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in (*REVIEW_COLUMNS, PERIOD)])
        fresh = rows.join(stored, same, "left_anti")
        fresh.write.mode("append").partitionBy(PERIOD).parquet(table_dir)
    return write


def start_review_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, *,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        grain: str = "month") -> StreamingQuery:
    """Start ingesting review files into the reviews table at ``table_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the landing folder. ``grain`` (``month`` or
    ``day``) sets the partitioning of the stored table: finer periods make each
    batch read less history but create more, smaller folders.
    """
    if grain not in {"month", "day"}:
        raise ValueError("grain must be 'month' or 'day'")
    spark.createDataFrame([], _stored_schema()).write.mode("append").partitionBy(PERIOD).parquet(table_dir)
    writer = (review_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(_append_new_rows(table_dir, grain)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_partials(partials_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _commits(spark, partials_dir).where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = uuid.uuid4().hex
        counts = batch.groupBy("app_id", "posted_at").agg(
            F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"))
        (counts.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)})
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{partials_dir}/counts"))
        spark.createDataFrame([(batch_id, attempt)], COMMITS_DDL).coalesce(1).write.mode("append").parquet(
            f"{partials_dir}/commits")
    return write


def _commits(spark: SparkSession, partials_dir: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(COMMITS_DDL)).parquet(f"{partials_dir}/commits")


def committed_partials(spark: SparkSession, partials_dir: str) -> DataFrame:
    """The partial counts of every finished batch."""
    partials = spark.read.schema(StructType.fromDDL(PARTIALS_DDL)).parquet(f"{partials_dir}/counts")
    return partials.join(_commits(spark, partials_dir), ["batch_id", "attempt"], "left_semi")


def start_daily_review_counts(spark: SparkSession, landing_dir: str, partials_dir: str, checkpoint_dir: str, *,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start maintaining per-batch partial review counts per (app, day)."""
    spark.createDataFrame([], StructType.fromDDL(PARTIALS_DDL)).write.mode("append") \
        .partitionBy("batch_id", "attempt").parquet(f"{partials_dir}/counts")
    spark.createDataFrame([], StructType.fromDDL(COMMITS_DDL)).write.mode("append").parquet(f"{partials_dir}/commits")
    writer = (review_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(_write_partials(partials_dir)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


PARTIALS_DDL = "app_id STRING, posted_at DATE, n_reviews BIGINT, n_rated BIGINT, batch_id BIGINT, attempt STRING"
COMMITS_DDL = "batch_id BIGINT, attempt STRING"


COMPACTED_DDL = "app_id STRING, posted_at DATE, n_reviews BIGINT, n_rated BIGINT, upto_batch BIGINT"


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("app_id", "posted_at").agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"), F.sum("n_rated").cast("bigint").alias("n_rated"))


def daily_review_counts(spark: SparkSession, partials_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """Review rows and rated rows per (app, day): the sum of all partial counts.

    With ``compacted_dir`` (written by :func:`compact_daily_review_counts`),
    the totals stored there are combined with only the partials of later
    batches; the batch-id filter prunes the older partitions at read time.
    """
    partials = committed_partials(spark, partials_dir)
    counts = partials.select("app_id", "posted_at", "n_reviews", "n_rated")
    if compacted_dir:
        compacted = spark.read.schema(StructType.fromDDL(COMPACTED_DDL)).parquet(compacted_dir)
        upto = compacted.select(F.max("upto_batch")).scalar()
        newer = partials.where(F.col("batch_id") > F.coalesce(upto, F.lit(-1)))
        counts = compacted.select("app_id", "posted_at", "n_reviews", "n_rated").unionByName(
            newer.select("app_id", "posted_at", "n_reviews", "n_rated"))
    return _totals(counts)


def compact_daily_review_counts(spark: SparkSession, partials_dir: str, compacted_dir: str,
                                previous_dir: str | None = None) -> DataFrame:
    """Fold the partial counts into one totals table written to the new folder ``compacted_dir``.

    The last stored batch id is read once, and only batches up to it are
    folded in, so a batch the stream commits meanwhile is left for the next
    compaction. The totals record that id, so readers add only newer
    partials. ``previous_dir`` continues from an earlier compaction. Nothing
    is deleted: older folders stay until a retention job removes them.
    """
    partials = committed_partials(spark, partials_dir)
    upto = partials.select(F.max("batch_id")).first()[0]
    upto = -1 if upto is None else upto
    included = partials.where(F.col("batch_id") <= upto)
    counts = included.select("app_id", "posted_at", "n_reviews", "n_rated")
    if previous_dir:
        previous = spark.read.schema(StructType.fromDDL(COMPACTED_DDL)).parquet(previous_dir)
        done = previous.select(F.max("upto_batch")).scalar()
        counts = previous.select("app_id", "posted_at", "n_reviews", "n_rated").unionByName(
            included.where(F.col("batch_id") > F.coalesce(done, F.lit(-1)))
            .select("app_id", "posted_at", "n_reviews", "n_rated"))
    (_totals(counts).withColumn("upto_batch", F.lit(upto).cast("bigint"))
     .write.mode("errorifexists").parquet(compacted_dir))
    return spark.read.schema(StructType.fromDDL(COMPACTED_DDL)).parquet(compacted_dir)
