"""Clusters against a plain comparison of every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from strata.llm.clustering import Centroids, assigned, cluster_vectors, with_inertia

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, scale=64):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    places = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for c, members in groups.items():
            places[c] = [sum(column) // len(members) for column in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept}, places


@pytest.mark.parametrize("clusters, components", [(5, 3), (1, 3), (16, 2), (40, 4)])
def test_equals_comparing_all_centroids(spark, clusters, components):
    draw = np.random.default_rng(clusters)
    rows = [(i, (draw.integers(-3, 4, components) / 4).tolist()) for i in range(120)]  # coarse, so that ties occur
    odd = [(900, None), (901, []), (902, [0.5] * (components + 1)), (903, [None] + [0.5] * (components - 1)),
           (904, [float("nan")] * components), (905, [float("inf")] * components), (906, [1e30] * components)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(3)
    found, places = cluster_vectors(table, clusters, 3, components)
    expected, expected_places = plain_clusters(rows, clusters, 3)
    result = with_inertia(found, places).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in result} == expected
    assert places.tolist() == expected_places
    assert {r.inertia for r in result} == {sum(d for _, d in expected.values())}
    for r in result:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()


def test_bounds_stay_right_over_many_moves():
    draw = np.random.default_rng(3)
    x = draw.integers(-60, 60, (500, 6))
    centroids = Centroids(x[:20].copy(), np.zeros(20))
    state = [np.zeros(500, int), np.ones(500, int), np.full(500, np.inf), np.zeros(500)]
    for _ in range(12):
        state = list(assigned(x, centroids, *state))
        distances = ((x[:, None] - centroids.places[None]) ** 2).sum(2)
        assert (state[0] == distances.argmin(1)).all()
        sums = {int(c): (int((state[0] == c).sum()), x[state[0] == c].sum(0).tolist()) for c in set(state[0])}
        centroids = centroids.moved(sums)


def test_empty_table_and_repeated_rows(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), 4, 2, 3)[0].collect() == []
    found, places = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.25], "x")] * 3 + [(None, [0.0, 0.0], "x")], SCHEMA), 4, 2, 2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 3, 0), (1, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert len(places) == 4
