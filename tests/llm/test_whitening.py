"""Whitened vectors compared with the eigenvectors of their covariance matrix."""

import math

import numpy as np
import pytest

from tidyline.llm import whitening


def whole_vectors(rows):
    """Those that take part, as whole numbers, by the definition."""
    return {vec_id: [math.floor(64 * x) + 1_000_000 for x in vector] for vec_id, vector in rows
            if vector and all(x is not None and math.isfinite(x) for x in vector)}


def check(found, rows, components):
    held = whole_vectors(rows)
    table = np.array(list(held.values()), dtype=object)
    count, sums = len(table), table.sum(axis=0)
    centred = ((count * table - sums) / count).astype(float)
    variances, directions = np.linalg.eigh(centred.T @ centred / count)
    variances, directions = variances[::-1], directions[:, ::-1]
    assert len(found) == count * components and all(r.n == count for r in found)
    deviations = dict(zip(held, ((count * table - sums) ** 2).sum(axis=1)))
    assert all(r.deviation == deviations[r.vec_id] for r in found)
    place = {vec_id: i for i, vec_id in enumerate(held)}
    white = np.zeros((count, components))
    for r in found:
        white[place[r.vec_id], r.component - 1] = r.whitened
        assert math.isclose(r.explained, variances[r.component - 1] / variances.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    wanted = centred @ directions[:, :components] / np.sqrt(variances[:components])
    signs = np.sign((white * wanted).sum(axis=0))
    assert np.abs(white * signs - wanted).max() < 1e-6


def result(spark, tmp_path, rows):
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, whole string")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(tmp_path)).collect()


def test_components_are_those_of_the_covariance_matrix(spark, tmp_path):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(700, 40)) * 1.1 ** -np.arange(40.0) * 50 + 300
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1001, None), (1002, []), (1003, [None] * 40), (1004, [float("nan")] * 40), (1005, [float("inf")] * 40),
             (1006, [0.0] * 40)]
    check(result(spark, tmp_path, rows), rows, 32)


def test_directions_without_variance_are_no_components(spark, tmp_path):
    draw = np.random.default_rng(2)
    points = draw.integers(0, 9, (300, 3)) @ draw.integers(-4, 5, (3, 10)) / 64
    points[:, 4] = 7.0
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    check(result(spark, tmp_path, rows), rows, 3)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)]])
def test_without_differing_vectors_there_is_nothing_to_whiten(spark, tmp_path, rows):
    assert result(spark, tmp_path, rows) == []


def test_embeddings_are_whitened(spark, odd_dir):
    rows = list(map(tuple, spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()))
    check(whitening.whitened_embeddings(spark, odd_dir).collect(), rows, 32)
