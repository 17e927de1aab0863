"""Quality scores by regularised quadratic discriminant analysis.

Every document becomes a short vector of transformed text statistics. For each
class, a mean and a covariance matrix come from sums that Spark adds up over all
labelled documents; the covariance is shrunk towards the pooled one and towards
its own diagonal. A score compares the two Gaussian log-densities, with
Mahalanobis distances taken through Cholesky factors that are computed once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, remainder_of_id, schema_with

THRESHOLD = 0.3
# Weight of the pooled covariance, and then of the plain diagonal, in each class's own.
POOLED, DIAGONAL = 0.1, 0.1
# Least variance of a statistic, so that one that is constant within a class doesn't decide alone.
FLOOR = 0.05

_signs = re.compile(r"[^\w\s]")
_capitals = re.compile(r"[^\W\d_a-z]")


def _logit(share: float) -> float:
    return math.log((share + 0.01) / (1.01 - share))


def statistics(text: str | None) -> list[float]:
    """Statistics of a text on scales that are roughly normal; an empty text gives those of no words."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    total, length = max(len(words), 1), max(len(text), 1)
    repeated = sum(map(str.__eq__, words, words[1:]))
    signs = len(_signs.findall(text))
    with_sign = sum(count for word, count in counts.items() if not word[-1].isalnum())
    return [
        math.log1p(len(words)),
        math.log(length / total),
        _logit(len(counts) / total),
        _logit(max(counts.values(), default=0) / total),
        _logit(repeated / total),
        _logit(min(signs / length, 1.0)),
        _logit(with_sign / total),
        _logit(sum(map(str.isupper, words)) / total),
        _logit(len(_capitals.findall(text)) / length),
        _logit(sum(count for word, count in counts.items() if not any(map(str.isalpha, word))) / total),
        _logit(1 - len(set(lines)) / max(len(lines), 1)),
        math.log1p(len(words) / max(len(lines), 1)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``statistics``, an array of doubles."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py()) for text in batch.column("text")]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.list_(pa.float64()))],
                                             names=[*kept.schema.names, "statistics"])

    return docs.mapInArrow(each, schema_with(docs.drop("text"), "statistics array<double>"))


class Discriminant:
    """Two Gaussian classes, from their sizes, sums and sums of products."""

    def __init__(self, sums: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        sizes = {label: max(size, 1.0) for label, (size, _, _) in sums.items()}
        self.means = {label: total / sizes[label] for label, (_, total, _) in sums.items()}
        own = {label: products / sizes[label] - np.outer(self.means[label], self.means[label])
               for label, (_, _, products) in sums.items()}
        pooled = sum(sizes[label] * own[label] for label in sums) / sum(sizes.values())
        self.priors = {label: math.log(size / sum(sizes.values())) for label, size in sizes.items()}
        self.factors = {}
        for label, covariance in own.items():
            mixed = (1 - POOLED) * covariance + POOLED * pooled
            mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(mixed)) + FLOOR * np.eye(len(mixed))
            lower = np.linalg.cholesky(mixed)
            self.factors[label] = np.linalg.inv(lower), 2 * np.log(np.diag(lower)).sum()

    def _log_density(self, label: int, x: np.ndarray) -> np.ndarray:
        whiten, log_determinant = self.factors[label]
        return self.priors[label] - 0.5 * ((((x - self.means[label]) @ whiten.T) ** 2).sum(axis=1) + log_determinant)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        difference = self._log_density(1, x) - self._log_density(0, x)
        # Softened, as the statistics depend on each other more than a Gaussian allows for.
        return 1 / (1 + np.exp(-np.clip(difference / 4, -500, 500)))


def learn(labelled: DataFrame) -> Discriminant | None:
    """Fit to documents (text, quality 0 or 1), all of them; None unless both labels occur."""
    return fit(with_statistics(labelled.select("quality", "text")))


def fit(rows: DataFrame) -> Discriminant | None:
    """Fit to rows of (statistics, quality 0 or 1); None unless both labels occur."""
    rows = rows.where("quality in (0, 1)")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("quality").to_numpy()
            x = np.array(batch.column("statistics").to_pylist())
            for label in np.unique(labels):
                one = np.column_stack([np.ones((labels == label).sum()), x[labels == label]])
                products = (one.T @ one).ravel()
                yield pa.record_batch({"quality": pa.array([int(label)] * len(products), pa.int32()),
                                       "cell": pa.array(range(len(products)), pa.int32()), "value": products})

    cells = rows.select(F.col("quality").cast("int").alias("quality"), "statistics").mapInArrow(
        sums, "quality int, cell int, value double").groupBy("quality", "cell").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, float]] = {}
    for row in cells.collect():  # one row for each pair of statistics and class
        found.setdefault(row["quality"], {})[row["cell"]] = row["value"]
    if len(found) < 2:
        return None
    moments = {}
    for label, values in found.items():
        side = math.isqrt(len(values))
        table = np.array([values[i] for i in range(side * side)]).reshape(side, side)
        moments[label] = table[0, 0], table[0, 1:], table[1:, 1:]
    return Discriminant(moments)


def score(docs: DataFrame, model: Discriminant | None) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``score``, from 0 to 1; 0.5 where there is no model."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(text.as_py()) for text in batch.column("text")])
            found = np.full(len(x), 0.5) if model is None or not len(x) else model.probability(x)
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found)], names=[*kept.schema.names, "score"])

    return docs.mapInArrow(scores, schema_with(docs.drop("text"), "score double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a model that learns from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Joined by their statistics, so that no text is shuffled.
    model = fit(with_statistics(docs.where(remainder_of_id("doc_id", 5) != 0)).join(labels, "doc_id"))
    held_out = F.coalesce(remainder_of_id("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return score(docs.select("doc_id", held_out, "text"), model).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
