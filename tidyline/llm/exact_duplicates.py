"""Exact duplicates, found by a stream with disk-backed state.

Every document reaches the stream as a digest, its id and a content locator
(file and row). The state keeps one entry a digest and never expires: the
copy to keep, where its content lies, and how many copies were seen. Copies
are combined before the shuffle, so a text that fills a third of the corpus
costs each task one row. Digests met more than once are then checked on the
full text behind the locators; different texts under one digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import join_by_common_key, read_table, stored
from tidyline.session import fresh_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# State on disk; without preallocation, which would take megabytes for each of many small partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame) -> DataFrame:
    """Add ``_at``, the file and row that hold each document; tables not read from files are stored first."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias("_at"))
    except AnalysisException:
        return stored(docs, "content").select("*", place.alias("_at"))


def remember(feed: DataFrame, state_dir: str, out_dir: str) -> None:
    """Run the digests that ``feed`` (a stream) has to offer through the state.

    Each micro-batch writes the entries it changed to a folder of its own, which
    a repeated batch overwrites. Starting again with the same folders continues
    where the last run stopped.
    """
    spark = feed.sparkSession
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_at"))
    entries = feed.groupBy("digest").agg(first.alias("keeper"), F.count("*").alias("copies"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (entries.writeStream.outputMode("update").option("checkpointLocation", state_dir)
                 .trigger(availableNow=True).foreachBatch(write).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def latest_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest entry of every digest."""
    entries = spark.read.parquet(out_dir)
    newest = F.max_by(F.struct("keeper", "copies"), "batch")
    return entries.groupBy("digest").agg(newest.alias("entry")).select("digest", "entry.*")


def texts_behind(content: DataFrame, digests: DataFrame) -> DataFrame:
    """Every different full text under the given digests, with its keeper and number of copies."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_at"))
    return (content.join(digests, "digest", "left_semi").groupBy("text")
            .agg(F.first("digest").alias("digest"), first.alias("keeper"), F.count("*").alias("copies")))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each document: ``_at``, doc_id, digest, ``keeper`` (its doc_id and place) and ``copies``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when they are so after white space is normalised; null counts as empty.
    The copy with the smallest doc_id is the keeper (null ids last, then by
    place), so of fully repeated rows exactly one is. An empty table gives no rows.
    """
    spark = docs.sparkSession
    content = located(docs.select("doc_id", "text")).select("doc_id", "_at", normalised(F.col("text")).alias("text"))
    content = content.withColumn("digest", digest(F.col("text")))
    feed = stored(content.select("doc_id", "digest", "_at"), "digests")
    state = fresh_path(spark, "llm", "digest-state")
    remember(spark.readStream.schema(feed.schema).parquet(feed.inputFiles()[0].rpartition("/")[0])
             if feed.inputFiles() else feed, f"{state}/progress", f"{state}/entries")
    entries = stored(latest_entries(spark, f"{state}/entries"), "digest-entries")
    hits = entries.where("copies > 1").select("digest")
    texts = stored(texts_behind(content, hits).drop("text"), "checked-texts")
    clashes = texts.groupBy("digest").count().where("count > 1").select("digest")
    found = join_by_common_key(feed, entries, "digest")
    if clashes.isEmpty():
        return found
    rows = content.join(clashes, "digest", "left_semi")
    apart = rows.join(texts_behind(content, clashes).drop("digest"), "text").drop("text")
    return found.join(clashes, "digest", "left_anti").unionByName(apart)


def without_copies(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents but for those whose place (``_at``) ``find`` returns; columns, whatever their names, unchanged."""
    held = located(docs.select(F.struct("*").alias("document")))
    copies = find(held.select("document.doc_id", "document.text"))
    return held.join(copies, "_at", "left_anti").select("document.*")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, columns unchanged."""
    return without_copies(docs, lambda held: find_copies(held).where("_at != keeper._at").select("_at"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal one that stays, how many are equal, and the SHA-256 of its text."""
    return find_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("_at") == F.col("keeper._at")).alias("kept"), F.col("digest").alias("text_sha256"))
