import hashlib
import math
import random

import numpy as np
import pytest

from slotwise.llm.centroids import cluster_vectors, nearest, walsh_hadamard


def by_hand(rows, clusters, rounds, scale, width):
    """Every distance in plain integers; rows are (id, vector)."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, found, strict=True) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for (i, _), (d, c) in zip(kept, found, strict=True))


def made_up(count, width, rng):
    middles = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)]) for i in range(count)]
    rows += [(i + count, list(rows[i][1])) for i in range(5)] + [rows[7], rows[7]]
    odd = [None, [], [0.5] * (width - 1), [0.5] * (width + 1), [math.nan] * width, [None] * width, [math.inf] * width]
    return rows + [(5000 + i, v) for i, v in enumerate(odd)]


def test_clusters_equal_those_of_all_distances(spark):
    rows = made_up(400, 16, random.Random(5))
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = cluster_vectors(df.repartition(5), clusters=7, scale=16, width=16).collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 7, 3, 16, 16)


def test_ties_go_to_the_first_centroid_and_unused_ones_stay():
    rows = np.array([[0, 0, 0, 0], [4, 0, 0, 0], [2, 0, 0, 0]])
    cluster, distance = nearest(rows, np.array([[0, 0, 0, 0], [4, 0, 0, 0], [0, 0, 0, 0], [90, 0, 0, 0]]))
    assert cluster.tolist() == [0, 1, 0]
    assert distance.tolist() == [0, 0, 4]


@pytest.mark.parametrize("width", [1, 2, 8, 64])
def test_the_transform_keeps_distances_and_starts_with_the_sum(width):
    rows = np.random.default_rng(1).integers(-99, 99, (3, width))
    out = walsh_hadamard(rows)
    assert (out[:, 0] == rows.sum(axis=1)).all()
    assert ((out[0] - out[1]) ** 2).sum() == width * ((rows[0] - rows[1]) ** 2).sum()
    signs = walsh_hadamard(np.eye(width, dtype=int)).T
    assert [(np.diff(x) != 0).sum() for x in signs] == list(range(width))


def test_few_huge_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], kind), width=4).collect() == []
    few = cluster_vectors(spark.createDataFrame([(1, [1e30] * 4), (None, [-1e30] * 4)], kind), width=4).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in few} == {(1, 0, 0), (None, 0, 0)}
