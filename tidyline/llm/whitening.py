"""Whitening vectors along their principal components, by shifted Cholesky QR.

The vectors, centred, form a tall matrix X whose rows stay where Spark holds
them. A pass adds up X'X; its Cholesky factor R, found on the driver, makes the
columns of X R^-1 nearly orthogonal. A small shift before the first factor
keeps it from failing on columns that nearly depend on each other, and
repeating the pass on X R^-1 removes the error that this and rounding leave.
The product of all R has the singular values and right vectors of X itself,
without the squared condition number that a covariance matrix would bring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, stored

COMPONENTS = 32
STEPS = 64  # whole numbers that a difference of 1.0 spans
OFFSET = 1_000_000
PASSES = 3
NO_VARIANCE = 1e-12  # of the largest; components below have no direction of their own
ADDERS = 16  # tasks that add up the sums of all others


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, whole): vectors that hold finite numbers only, as whole numbers, ``STEPS`` to the unit.

    Left out are null and empty vectors, those with null, infinite or undefined
    entries, and entries whose whole number would not fit. Where lengths differ,
    only vectors of the most common length (the shortest of these) remain.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0 ** 40))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")).cast("long") + OFFSET)
    rows = stored(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("whole")), "whole-vectors")
    common = rows.groupBy(F.size("whole").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("whole") == common["length"]) if common else rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``part`` returns for a matrix of some of them; zero if there are none.

    Tasks add up their own rows, a few others add up these sums one after the
    other, and what those few return, no larger than a square of the vector
    length each, reaches the driver.
    """
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["sum", "kind"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(_matrix(batch.column(0))).ravel() for batch in batches if len(batch))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(_array(row) for batch in batches for row in batch.to_pylist())

    sums = vectors.select("whole").mapInArrow(own, "sum binary, kind string").repartition(ADDERS)
    return sum(_array(row) for row in sums.mapInArrow(others, "sum binary, kind string").collect())


def _array(row) -> np.ndarray:
    return np.frombuffer(row["sum"], row["kind"])


@dataclass(frozen=True)
class Whitening:
    """What turns whole-number vectors into whitened ones.

    ``count`` vectors have the entry sums ``sums``. Column k of ``directions``
    leads to component k, which has the ``explained`` share of all variance.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean; its whole part goes first, so that no digits are lost."""
        whole = self.sums // self.count
        return (rows - whole) - (self.sums - self.count * whole) / self.count

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance of each row from the mean, times ``count`` squared, exactly; None beyond 64 bits."""
        estimate = self.count ** 2 * (self.centred(rows) ** 2).sum(axis=1)
        whole = self.sums // self.count
        exact = ((self.count * (rows - whole) - (self.sums - self.count * whole)) ** 2).sum(axis=1)
        return [int(x) if near < 2.0 ** 63 * (1 - 1e-9) else None for x, near in zip(exact, estimate)]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of all ``vectors`` (as ``usable`` returns them), by falling variance; None without vectors.

    Directions along which the vectors hardly differ are no components, so
    there may be fewer than asked for: none for a single vector or equal ones.
    """
    totals = summed(vectors, lambda rows: np.r_[len(rows), rows.sum(axis=0)])
    if np.ndim(totals) == 0:
        return None
    count, sums = int(totals[0]), totals[1:]
    size = len(sums)
    mean = Whitening(count, sums, np.eye(size), np.ones(size))
    factor = np.eye(size)
    for number in range(PASSES):
        def gram(rows: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            orthogonal = np.linalg.solve(factor.T, mean.centred(rows).T)
            return orthogonal @ orthogonal.T

        products = summed(vectors, gram).reshape(size, size)
        if not products.any():
            break
        shift = 11 * size * (count + size + 1) * np.finfo(float).eps / 2 * np.trace(products) * np.eye(size)
        try:
            upper = np.linalg.cholesky(products + shift * (number == 0)).T
        except np.linalg.LinAlgError:  # some columns depend on each other
            upper = np.linalg.cholesky(products + shift).T
        factor = upper @ factor
    else:
        _, singular, directions = np.linalg.svd(factor)
        variance = singular ** 2
        kept = np.flatnonzero(variance > NO_VARIANCE * variance[0])[:components]
        return Whitening(count, sums, directions[kept].T * (count ** 0.5 / singular[kept]), variance[kept] / variance.sum())
    return Whitening(count, sums, np.zeros((size, 0)), np.zeros(0))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of all whitened vectors, whose mean is zero, is from the identity at most."""
    size = len(whitening.explained)

    def gram(rows: np.ndarray) -> np.ndarray:
        white = whitening.centred(rows) @ whitening.directions
        return white.T @ white

    products = summed(vectors, gram)
    return float(np.abs(products.reshape(size, size) / whitening.count - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): every vector along each component, in units of its standard deviation."""
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)  # at most the square of the vector length

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column("whole"))
                white = shared.value.centred(rows) @ shared.value.directions
                yield pa.record_batch([batch.column("vec_id"), pa.array(shared.value.deviations(rows), pa.int64()),
                                       pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "whole").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which embeddings vary most, a row for each."""
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    whitening = fit(vectors)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if whitening is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, whitening.explained.tolist())).cast("array<double>")
    rows = whiten(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.withColumns({
        "component": F.col("place") + 1, "n": F.lit(whitening.count).cast("long"), "explained": explained[F.col("place")],
        "identity_error": F.lit(identity_error(vectors, whitening))}).select(columns)
