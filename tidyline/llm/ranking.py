"""Ranked search for words, over posting lists that are read in two ways.

Documents are cut into shards, each searched in the task that holds it. For a
query, the short posting lists of a shard are added up first, document by
document in one array. From then on these sums are one more list, with a
largest value like any other. That list and the long ones are then read side by
side in the order of documents: lists that together can't lift a document into
the results so far propose none, and are only looked into, by binary search, for
documents that others propose and that can still get there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, stored

RESULTS = 50
QUERIES_TOGETHER = 2000  # queries whose words travel to every task; more are searched in turn
SHARD_POSTINGS = 2_000_000  # most postings in a shard, but for a document that has more
SHORT_LIST = 16  # a list is short if at most every 16th document of the shard is in it
DOCUMENTS_TOGETHER = 4096  # documents after which the entry score of the results is renewed

# Every ASCII character but letters and digits separates words; upper-case letters are lowered before.
SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z lowered."""
    return (text or "").encode().lower().translate(SEPARATORS).split()


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, words, counts): how long each text is, and how often it has each word of ``vocabulary``.

    Texts without any word are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, words, counts = [], [], []
            for text in batch.column(1):
                found = words_of(text.as_py())
                times = Counter(found)
                held = times.keys() & known.keys()
                lengths.append(len(found))
                words.append([known[word] for word in held])
                counts.append([times[word] for word in held])
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(words, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "length", "words", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, length long, words array<int>, counts array<long>").where("length > 0")


class Best:
    """The highest-scoring documents so far, equal scores by smaller id."""

    def __init__(self) -> None:
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def entry(self) -> int:
        """The least score that a further document needs."""
        return max(1, int(self.scores[-1])) if len(self.scores) == RESULTS else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        high = scores >= self.entry
        scores, ids = np.r_[self.scores, scores[high]], np.r_[self.ids, ids[high]]
        order = np.lexsort((ids, -scores))[:RESULTS]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Posting lists of some documents: for each word the places of its documents, rising, and their scores."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, places: np.ndarray, words: np.ndarray):
        self.ids = ids
        order = np.argsort(words, kind="stable")
        present, starts = np.unique(words[order], return_index=True)
        places, impacts = places[order], impacts[order]
        self.lists = {word: (places[a:b], impacts[a:b])
                      for word, a, b in zip(present.tolist(), starts, [*starts[1:], len(order)])}

    def search(self, query: list[int], best: Best) -> None:
        """Add the documents of this shard that belong to the ``best`` for a query."""
        lists = [self.lists[word] for word in query if word in self.lists]
        short = [x for x in lists if len(x[0]) * SHORT_LIST <= len(self.ids)]
        readers = [x for x in lists if len(x[0]) * SHORT_LIST > len(self.ids)]
        if short:
            # Sums stay far below 2^53, so floating point adds them exactly.
            sums = np.bincount(np.concatenate([x[0] for x in short]), np.concatenate([x[1] for x in short]))
            places = np.flatnonzero(sums)
            if len(places):
                readers.append((places, sums[places].astype(np.int64)))
        readers = sorted(readers, key=lambda x: -x[1].max())
        # What the lists from each on can add together.
        reach = np.cumsum([0, *[x[1].max() for x in reversed(readers)]])[::-1]
        for start in range(0, len(self.ids), DOCUMENTS_TOGETHER):
            entry = best.entry
            proposing = int((reach[:-1] >= entry).sum())
            if not proposing:
                return
            parts = [slice(*np.searchsorted(x[0], (start, start + DOCUMENTS_TOGETHER))) for x in readers]
            places = np.unique(np.concatenate([x[0][part] for x, part in zip(readers[:proposing], parts)]))
            scores = np.zeros(len(places), np.int64)
            for number, ((listed, impacts), part) in enumerate(zip(readers, parts)):
                if number >= proposing:
                    alive = scores + reach[number] >= entry
                    places, scores = places[alive], scores[alive]
                listed, impacts = listed[part], impacts[part]
                if not len(places) or not len(listed):
                    continue
                at = np.minimum(np.searchsorted(listed, places), len(listed) - 1)
                scores += np.where(listed[at] == places, impacts[at], 0)
            best.add(scores, self.ids[places])


def shards(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> Iterator[Shard]:
    """Posting lists of a batch of counted documents, in parts that fit in memory."""
    ends = np.cumsum(batch.column("words").value_lengths().to_numpy())
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SHARD_POSTINGS, side="right")))
        part = batch.slice(start, end - start)
        length = part.column("length").to_numpy()
        words, times = (part.column(name).flatten().to_numpy() for name in ("words", "counts"))
        places = np.repeat(np.arange(len(part)), part.column("words").value_lengths().to_numpy())
        damping = 50 + 50 * length * documents // total
        impacts = weights[words] * (1_000_000_000 * times // (1000 * times + 20 * damping[places]))
        yield Shard(part.column("doc_id").to_numpy(), impacts, places, words)
        start = end


def search_together(docs: DataFrame, queries: dict[int | None, set[bytes]]) -> DataFrame:
    """``search`` for queries that fit in memory, given as their words."""
    spark = docs.sparkSession
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*queries.values())))}
    counted = stored(count_words(docs, vocabulary), "counted-words")
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for word, holding in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    shared = spark.sparkContext.broadcast(
        (weights, [(item, sorted(vocabulary[word] for word in words)) for item, words in queries.items()]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        best = defaultdict(Best)
        for batch in batches:
            for shard in shards(batch, weights, documents, total):
                for item, words in queries:
                    shard.search(words, best[item])
        for item, found in best.items():
            yield pa.record_batch([pa.array([item] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)],
                                  names=["item_id", "doc_id", "score"])

    # Documents without an id count in the statistics, but can't be named in a result.
    return counted.where("doc_id IS NOT NULL").mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the documents that match each item best, at most ``RESULTS``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Item rows that share an id are one query. An item
    without words, or whose words no document has, has no rows; repeated
    documents are ranked once each, equal scores by id.
    """
    parts = math.ceil(items.count() / QUERIES_TOGETHER)
    found = None
    for part in range(max(parts, 1)):
        chosen = F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1))) == part
        queries = defaultdict(set)
        for item, text in items.where(chosen).select(F.col("item_id").cast("long"), "text").collect():
            queries[item].update(words_of(text))
        ranked = search_together(docs, queries)
        found = ranked if found is None else found.unionByName(ranked)
    place: Column = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= RESULTS).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents whose words match each benchmark passage best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
