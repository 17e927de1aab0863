"""Approximate nearest neighbours from balanced posting lists.

Centroids are fitted to a bounded sample, splitting groups until they are alike
in size. Every vector goes to the list of its nearest centroid; those near a
boundary, where the next centroid is hardly farther, go to several. Centroids
are searched through a graph held in memory. A query reads the lists whose
centroids are at most so many times as far as its nearest one; how many times
follows from the true neighbours of some queries, found by brute force over the
whole table. What this finds says how near a better neighbour would have to be.
Every other list that reaches so near a query is then compared with it too, so
no neighbour is missed however the vectors are spread.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, schema_with, stored

NEIGHBOURS = 10
SAMPLE = 20_000  # vectors to fit centroids to, at most
LIST_LENGTH = 200  # vectors a list is meant to hold, as long as MAX_LISTS allows
MAX_LISTS = 4096
REPLICAS = 4  # lists a vector may be in
BOUNDARY = 0.25  # part of the vectors that counts as near a boundary
RECALL = 0.95  # part of the true neighbours that the lists read must hold
CHECKED = 100  # queries whose true neighbours are looked up to measure that
CELL = 4000  # vectors, and queries, that meet in one cell
BUNDLE = 20_000  # vectors, and queries, that meet in one bundle of lists
COMPARED = 4_000_000  # distances worked out together


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of those with an id that are neither null nor zero and hold finite numbers only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite
                      & F.exists("vector", lambda x: x != 0))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Split the largest group in two until there are ``lists``; equal vectors stay together."""
    groups, done = [sample], []
    while groups and len(groups) + len(done) < lists:
        groups.sort(key=len)
        group = groups.pop()
        spread = group - group.mean(axis=0)
        # Along the direction of a far point, at the median: both halves are alike in size.
        along = spread @ spread[np.argmax((spread ** 2).sum(axis=1))]
        for _ in range(3):
            along = spread @ (spread.T @ along / max(np.abs(along).max(), 1e-300))
        upper = along > np.median(along)
        if not upper.any() or np.ptp(along) < 1e-12:
            done.append(group)
        else:
            groups += [group[upper], group[~upper]]
    centres = np.array([group.mean(axis=0) for group in groups + done])
    for _ in range(4):  # settle
        own = _nearest(sample, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class CentroidGraph:
    """Each centroid linked to its nearest others and a few at random, for best-first search."""

    def __init__(self, centres: np.ndarray, links: int = 24, entries: int = 16):
        self.centres = centres
        squares = (centres ** 2).sum(axis=1)
        near = np.array([np.argsort(squares - 2 * centres @ centre)[1:links + 1] for centre in centres])
        far = np.random.default_rng(0).integers(0, len(centres), (len(centres), 8))
        self.links = np.concatenate([near.reshape(len(centres), -1), far], axis=1)
        self.entries = np.linspace(0, len(centres) - 1, min(entries, len(centres))).astype(int)
        # Distances to the nearest centroid count as this much at least, so that ratios to them stay finite.
        apart = np.sqrt(((centres - centres[self.links[:, 0]]) ** 2).sum(axis=1))
        self.floor = max(float(np.median(apart)) / 4, 1e-100)

    def search(self, point: np.ndarray, want: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``want`` nearest centroids, nearest first, and their distances."""
        if want >= len(self.centres):
            distances = np.sqrt(((self.centres - point) ** 2).sum(axis=1))
            found = np.argsort(distances, kind="stable")
            return found, distances[found]
        seen = np.zeros(len(self.centres), dtype=bool)
        found = self.entries
        seen[found] = True
        distances = ((self.centres[found] - point) ** 2).sum(axis=1)
        opened = np.zeros(len(found), dtype=bool)
        while not opened.all():
            best = np.flatnonzero(~opened)[:8]
            opened[best] = True
            new = np.unique(self.links[found[best]])
            new = new[~seen[new]]
            seen[new] = True
            found = np.r_[found, new]
            distances = np.r_[distances, ((self.centres[new] - point) ** 2).sum(axis=1)]
            opened = np.r_[opened, np.zeros(len(new), dtype=bool)]
            order = np.argsort(distances, kind="stable")[:want + 8]
            found, distances, opened = found[order], distances[order], opened[order]
        return found[:want], np.sqrt(distances[:want])


    def ratios(self, distances: np.ndarray) -> np.ndarray:
        """How many times as far as the nearest centroid others are."""
        return distances / max(distances[0], self.floor)


def boundary_ratio(graph: CentroidGraph, sample: np.ndarray) -> float:
    """The ratio up to which ``BOUNDARY`` of the vectors have a second centroid."""
    if len(graph.centres) < 2:
        return 1.0
    return float(np.quantile([graph.ratios(graph.search(point, 2)[1])[1] for point in sample[:2000]], BOUNDARY))


def own_lists(graph: CentroidGraph, vector: np.ndarray, boundary: float) -> np.ndarray:
    """The lists that hold a vector: its nearest centroid's, and near a boundary the next ones' too."""
    found, distances = graph.search(vector, REPLICAS)
    near = graph.ratios(distances) <= boundary
    near[0] = True
    return found[near][:REPLICAS]


def lists_to_read(graph: CentroidGraph, query: np.ndarray, ratio: float, sizes: np.ndarray) -> np.ndarray:
    """The lists up to a distance ratio, and farther ones while these can't be sure to hold enough vectors."""
    want = 32
    while True:
        found, distances = graph.search(query, want)
        before = np.cumsum(sizes[found]) - sizes[found]
        needed = (graph.ratios(distances) <= ratio) | (before < (NEIGHBOURS + 1) * REPLICAS)
        if not needed[-1] or want >= len(graph.centres):
            return found[needed]
        want *= 2


def assign_lists(vectors: DataFrame, centres: np.ndarray,
                 choose: Callable[[CentroidGraph, np.ndarray], np.ndarray]) -> DataFrame:
    """Add ``list``: a row for each list that is chosen for a vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)  # at most MAX_LISTS rows

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(shared.value)
        for batch in batches:
            rows, lists = [], []
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                kept = choose(graph, np.array(vector))
                rows += [row] * len(kept)
                lists += kept.tolist()
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns,
                                              pa.array(lists, pa.int32())], names=[*batch.schema.names, "list"])

    return vectors.mapInArrow(assign, schema_with(vectors, "list int"))


def _in_cell(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of a cell to each of its queries."""
    found = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("vec_id")
        points = np.stack(vectors["vector"])
        ids, first = np.unique(vectors["vec_id"].to_numpy(), return_index=True)
        for query_id, query in zip(queries["vec_id"], queries["vector"]):
            # An id that several rows have is as near as the nearest of them.
            distance = np.minimum.reduceat(np.sqrt(((points - query) ** 2).sum(axis=1)), first)
            distance[ids == query_id] = np.inf
            if len(distance) > NEIGHBOURS:
                close = np.flatnonzero(distance <= np.partition(distance, NEIGHBOURS - 1)[NEIGHBOURS - 1])
            else:
                close = np.arange(len(distance))
            close = close[np.lexsort((ids[close], distance[close]))][:NEIGHBOURS]
            found += [(query_id, ids[i], distance[i]) for i in close if distance[i] < np.inf]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
        {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _nearer_in_bundle(centres: np.ndarray, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The vectors of some lists that are within ``reach`` of a query."""
    endless = np.isinf(queries["reach"])
    found = [_in_cell((), vectors, queries[endless])]
    queries = queries[~endless]
    if len(queries):
        asking, names, reach = np.stack(queries["vector"]), queries["vec_id"].to_numpy(), queries["reach"].to_numpy()
        for number, members in vectors.groupby("list"):
            points, ids = np.stack(members["vector"]), members["vec_id"].to_numpy()
            # Seen from the centroid, numbers are small and products exact enough to choose what is measured.
            inner, outer = points - centres[number], asking - centres[number]
            sizes, far = (inner ** 2).sum(axis=1), (outer ** 2).sum(axis=1)
            away = np.sqrt(far)
            hit = np.flatnonzero(_within(away, np.sqrt(sizes.min()), np.sqrt(sizes.max()), reach))
            step = max(1, COMPARED // len(points))
            for some in (hit[start:start + step] for start in range(0, len(hit), step)):
                squares = far[some, None] + sizes - 2 * outer[some] @ inner.T
                slack = 1e-12 * (far[some, None] + sizes)
                row, column = np.nonzero(squares <= reach[some, None] ** 2 + slack)
                row = some[row]
                other = names[row] != ids[column]
                row, column = row[other], column[other]
                score = np.sqrt(((points[column] - asking[row]) ** 2).sum(axis=1))
                near = score <= reach[row]
                found.append(pd.DataFrame({"query_id": names[row[near]], "vec_id": ids[column[near]], "score": score[near]}))
    return pd.concat(found)


def _within(away: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Whether a list may hold vectors within ``reach`` of a point that is ``away`` from its centroid.

    Its vectors are between ``nearest`` and ``farthest`` from that centroid.
    """
    slack = 1e-9 * (away + farthest)
    return (away - farthest <= reach + slack) & (nearest - away <= reach + slack)


def nearer_ones(postings: DataFrame, queries: DataFrame, near: DataFrame, centres: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """(query_id, vec_id, score): all vectors at least as near to a query as the last of those found for it."""
    shared = postings.sparkSession.sparkContext.broadcast(centres)  # at most MAX_LISTS rows

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                away = np.sqrt(((np.stack(frame["vector"]) - shared.value[frame["list"]]) ** 2).sum(axis=1))
                yield pd.DataFrame({"list": frame["list"], "away": away})

    nearest, farthest = np.full(len(centres), np.inf), np.full(len(centres), -np.inf)
    for row in postings.select("list", "vector").mapInPandas(measure, "list int, away double").groupBy("list").agg(
            F.min("away").alias("nearest"), F.max("away").alias("farthest")).collect():  # at most MAX_LISTS rows
        nearest[row["list"]], farthest[row["list"]] = row["nearest"], row["farthest"]
    bundle_of = (np.cumsum(sizes) - sizes) // BUNDLE
    parts_of = {int(bundle): math.ceil(sizes[bundle_of == bundle].sum() / (2 * BUNDLE)) for bundle in np.unique(bundle_of)}

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = np.flatnonzero(sizes)
        for frame in frames:
            rows, bundles, parts = [], [], []
            for row, (query, reach) in enumerate(zip(frame["vector"], frame["reach"])):
                away = np.sqrt(((shared.value[filled] - query) ** 2).sum(axis=1))
                hit = _within(away, nearest[filled], farthest[filled], reach) | np.isinf(reach)
                for bundle in np.unique(bundle_of[filled[hit]]).tolist():
                    for part in range(parts_of[bundle]):
                        rows.append(row)
                        bundles.append(bundle)
                        parts.append(part)
            yield frame.iloc[rows].assign(bundle=bundles, part=parts)

    last = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == NEIGHBOURS, F.max("score")).otherwise(float("inf")).alias("reach"))
    asking = queries.select("vec_id", "vector").join(last, "vec_id", "left").fillna(float("inf"), "reach")
    asking = asking.mapInPandas(choose, "vec_id long, vector array<double>, reach double, bundle int, part int")
    blocks = math.ceil(queries.count() / BUNDLE)
    asking = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    places = postings.sparkSession.createDataFrame(
        [(number, int(bundle), parts_of[int(bundle)]) for number, bundle in enumerate(bundle_of)], "list int, bundle int, parts int")
    held = postings.join(F.broadcast(places), "list").select(
        "list", "vec_id", "vector", "bundle", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    together = ["bundle", "part", "block"]
    return held.groupBy(together).cogroup(asking.groupBy(together)).applyInPandas(
        lambda vectors, queries: _nearer_in_bundle(shared.value, vectors, queries), "query_id long, vec_id long, score double")


def _ranked(near: DataFrame) -> DataFrame:
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select(
        "query_id", "rank", "vec_id", "score")


def reading_ratio(vectors: DataFrame, queries: DataFrame, graph: CentroidGraph, boundary: float) -> float:
    """The distance ratio up to which queries must read lists for ``RECALL``.

    Measured on ``CHECKED`` queries, which are compared with every vector.
    """
    checked = queries.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(CHECKED).toPandas()
    if checked.empty:
        return 1.0

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _in_cell((), frame, checked)

    near = _ranked(vectors.select("vec_id", "vector").mapInPandas(compare, "query_id long, vec_id long, score double"))
    ratios = {}
    for query_id, query in zip(checked["vec_id"], checked["vector"]):
        found, distances = graph.search(np.array(query), len(graph.centres))
        ratios[query_id] = np.empty(len(found))
        ratios[query_id][found] = graph.ratios(distances)
    # One row for each neighbour, however often the table repeats it.
    true = vectors.join(F.broadcast(near), "vec_id").groupBy("query_id", "vec_id").agg(F.first("vector").alias("vector"))
    needed = sorted(ratios[row["query_id"]][own_lists(graph, np.array(row["vector"]), boundary)].min()
                    for row in true.collect())
    return float(needed[math.ceil(RECALL * len(needed)) - 1]) if needed else 1.0


def search(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors to each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``vector`` as ``usable`` returns them; a
    query never finds its own id. Vectors of another length than the most common
    one take no part. Fewer rows come back only where there are fewer vectors.
    """
    common = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0.0).alias("score")).limit(0)
    vectors, queries = (x.where(F.size("vector") == common["length"]) for x in (vectors, queries))
    # Of equal vectors only the smallest ids can be among the nearest, and one may be the query itself.
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = stored(vectors.select("vec_id", "vector", copy.alias("copy")).where(F.col("copy") <= NEIGHBOURS + 1).select(
        "vec_id", "vector").distinct(), "vectors")
    queries = stored(queries.select("vec_id", "vector").distinct(), "queries")
    size = vectors.count()
    share = min(1.0, SAMPLE / size)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    points = np.array([row["vector"] for row in sample.select("vec_id", "vector").orderBy("vec_id").collect()])
    centres = fit_centroids(points, max(1, min(MAX_LISTS, len(points) // 4, size // LIST_LENGTH)))
    graph = CentroidGraph(centres)
    boundary = boundary_ratio(graph, points)
    postings = stored(assign_lists(vectors, centres, lambda graph, x: own_lists(graph, x, boundary)), "postings")
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in postings.groupBy("list").count().collect():  # at most MAX_LISTS rows
        sizes[row["list"]] = row["count"]
    ratio = reading_ratio(vectors, queries, graph, boundary)
    probes = stored(assign_lists(queries, centres, lambda graph, x: lists_to_read(graph, x, ratio, sizes)), "probes")

    def cells(table: DataFrame, name: str) -> DataFrame:
        """Into how many parts each list is cut: one row a list."""
        return table.groupBy("list").agg(F.ceil(F.count("*") / CELL).cast("int").alias(name))

    parts = F.broadcast(cells(postings, "wide").join(cells(probes, "high"), "list"))  # at most MAX_LISTS rows

    def part(of: str) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(of)).cast("int")

    def everywhere(of: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    left = postings.join(parts, "list").select("list", part("wide").alias("x"), everywhere("high").alias("y"),
                                               "vec_id", "vector")
    right = probes.join(parts, "list").select("list", everywhere("wide").alias("x"), part("high").alias("y"),
                                              "vec_id", "vector")
    cell = ["list", "x", "y"]
    near = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInPandas(
        _in_cell, "query_id long, vec_id long, score double")
    near = stored(_ranked(near), "near")
    if queries.isEmpty():
        return near
    return _ranked(near.select("query_id", "vec_id", "score").union(nearer_ones(postings, queries, near, centres, sizes)))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    return search(vectors, vectors.where("vec_id % 100 = 0"))
