"""Neighbours found through lists against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sparkprep.operators import neighbours

SCHEMA = "vec_id long, embedding array<double>"


def clustered(rng, n):
    return rng.normal(size=(40, 16))[rng.integers(0, 40, n)] + 0.3 * rng.normal(size=(n, 16))


def shapeless(rng, n):
    return rng.normal(size=(n, 16))


@pytest.mark.parametrize("make", [clustered, shapeless])
def test_most_true_neighbours_are_found(spark, make, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(1)
    v = make(rng, 1200)
    v[300:340] = v[7]  # copies: more of them than neighbours are asked for
    v[340:343] = v[8] * 5
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], SCHEMA)
    got = neighbours.nearest_neighbours(spark, frame, "vec_id", "embedding", list_rows=60).toPandas()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    true = unit @ unit.T
    np.fill_diagonal(true, -2)
    tenth = np.sort(true, axis=1)[:, -10]
    assert len(got) == 12_000 and not got.duplicated(["vec_id", "neighbour_id"]).any()
    assert (got["vec_id"] != got["neighbour_id"]).all()
    assert np.allclose(got["similarity"], true[got["vec_id"], got["neighbour_id"]])
    hits = got["similarity"] >= tenth[got["vec_id"]] - 1e-9
    assert hits.mean() >= 0.9
    assert hits[got["vec_id"].between(300, 339)].all()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0]), (2, [1e200, 1e200]), (3, [0.0, 3.0]), (4, [1.0]), (5, [-2.0]), (6, None), (7, []), (8, [0.0, 0.0]),
        (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [None, 1.0]), (12, [1.0, 2.0, 3.0]),
    ]
    got = neighbours.nearest_neighbours(spark, spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()
    half = 0.5**0.5
    want = {(1, 2): half, (1, 3): 0, (2, 1): half, (2, 3): half, (3, 1): 0, (3, 2): half, (4, 5): -1, (5, 4): -1}
    assert {(r.vec_id, r.neighbour_id): r.similarity for r in got} == pytest.approx(want)


def test_no_vectors(spark):
    assert neighbours.nearest_neighbours(spark, spark.createDataFrame([], SCHEMA), "vec_id", "embedding").count() == 0
