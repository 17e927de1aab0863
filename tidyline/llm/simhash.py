"""Near duplicates by SimHash fingerprints and BK-trees.

Fingerprints at most three bits apart agree on at least two of five blocks of
bits, so every pair of blocks deals the fingerprints into small shards without
losing a link. Each shard becomes a BK-tree, whose children hang on edges
numbered by their distance to the parent, and a search follows only the edges
within the radius of its own distance. Trees are built where their shard lies:
together they grow with the corpus, so they are not broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.components import connected_components
from tidyline.llm.exact_duplicates import located, without_copies
from tidyline.llm.storage import read_table, schema_with, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# First bit and width of the blocks; one more than MAX_DISTANCE may touch, and another.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
# Pairs of a query and a tree node that a search holds at a time.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles, repeats included: a bit is set if it is in over half the hashes.

    Texts with fewer words than a shingle hash as a whole; those without words give 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[start:start + 8192].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and ``_at``) with the text replaced by ``print``, its fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(prints.view(np.int64))],
                                             names=[*kept.schema.names, "print"])

    return docs.mapInArrow(each, schema_with(docs.drop("text"), "print long"))


class BKForest:
    """BK-trees over the fingerprints of many shards, built and searched a level at a time."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        """``shards`` is sorted; the first fingerprint of each shard is the root of its tree."""
        self.prints = prints
        first = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
        self.roots = np.repeat(first, np.diff(np.r_[first, len(shards)]))
        parent, edge = np.full(len(prints), -1), np.zeros(len(prints), dtype=np.int64)
        waiting, at = np.arange(len(prints)), self.roots.copy()
        waiting = waiting[at != waiting]
        while len(waiting):
            distance = np.bitwise_count(prints[waiting] ^ prints[at[waiting]]).astype(np.int64)
            # The first to reach an edge becomes the child there; the others go on below it.
            _, place, which = np.unique(at[waiting] * 65 + distance, return_index=True, return_inverse=True)
            child = waiting[place]
            parent[child], edge[child] = at[child], distance[place]
            at[waiting] = child[which]
            waiting = waiting[at[waiting] != waiting]
        linked = np.flatnonzero(parent >= 0)
        key = parent[linked] * 65 + edge[linked]
        order = np.argsort(key, kind="stable")
        self.edges, self.children = key[order], linked[order]

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (a, b), a < b, of one shard at most ``radius`` apart, in parts."""
        step = max(1, PAIRS_AT_ONCE // 16)
        for start in range(0, len(self.prints), step):
            query = np.arange(start, min(start + step, len(self.prints)))
            stack = [(query, self.roots[query])]
            while stack:
                query, node = stack.pop()
                if len(query) > PAIRS_AT_ONCE:
                    half = len(query) // 2
                    stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                    continue
                distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = (distance <= radius) & (query < node)
                if near.any():
                    yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
                total = int(count.sum())
                if total:
                    within = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                    stack.append((np.repeat(query, count), self.children[np.repeat(low, count) + within]))


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a`` and ``b``; ``roots`` leads every item to the smallest of its group."""
    while True:
        high, low = np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        if (high == low).all():
            return
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def links_in_shards(shards: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within the radius in each shard: one for each fingerprint at most."""
    roots = np.arange(len(prints))
    for a, b in BKForest(shards, prints).within(radius):
        join_roots(roots, a, b)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[linked], prints[roots[linked]]


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``print`` at most ``radius`` bits apart."""
    if radius > len(BLOCKS) - 2:
        raise ValueError(f"radius may be {len(BLOCKS) - 2} at most")
    masks = [sum(((1 << width) - 1) << first for first, width in pair) for pair in combinations(BLOCKS, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    shard = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask)))
                                for i, mask in enumerate(signed)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in batches:
            shards = np.r_[held[0], batch.column(0).to_numpy()]
            prints = np.r_[held[1], batch.column(1).to_numpy().view(np.uint64)]
            # The last shard may go on in the next batch.
            ready = int(np.searchsorted(shards, shards[-1]))
            yield from found(shards[:ready], prints[:ready])
            held = shards[ready:], prints[ready:]
        yield from found(*held)

    def found(shards: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(shards):
            shared = np.zeros(len(shards), dtype=bool)
            shared[1:] = shards[1:] == shards[:-1]
            shared[:-1] |= shared[1:]
            if shared.any():
                a, b = links_in_shards(shards[shared], prints[shared], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    dealt = prints.select(shard.alias("shard"), "print").repartition("shard").sortWithinPartitions("shard", "print")
    return dealt.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: ``_at``, doc_id, ``print`` and ``component``, the document its group is named by.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have fingerprint 0 and are linked like any other. A group is
    named by its smallest doc_id (null ids last); fully repeated rows share it.
    """
    found = stored(fingerprints(located(docs.select("doc_id", "text"))), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_at"))
    distinct = found.groupBy("print").agg(first.alias("component"))
    roots = connected_components(near_links(distinct.select("print")))
    named = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
    named = named.withColumn("root", F.coalesce("root", "print"))
    groups = named.groupBy("root").agg(F.min("component").alias("component"))
    return found.join(named.select("print", "root").join(groups, "root").drop("root"), "print")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, columns unchanged."""
    return without_copies(docs, lambda held: near_duplicates(held).where("_at != component._at").select("_at"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id among those it is linked to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"))
