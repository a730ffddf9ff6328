"""Integer clustering against a plain version of the same rules."""

import hashlib
import math
import random

import pytest

from sensorlake.llm.vector_clusters import cluster_vectors


def plain_clusters(rows, clusters, rounds, width, scale):
    kept = []
    for i, v in rows:
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x * scale) < 2**27 for x in v):
            kept.append((i, [math.floor(scale * x) for x in v]))

    def first(row):
        digest = "~" if row[0] is None else hashlib.sha256(f"3:{row[0]}".encode()).hexdigest()
        return digest, row[1]

    centroids = [list(v) for _, v in sorted(kept, key=first)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return [(i, k, d, sum(e for _, e, j in found if j == k), total,
             hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in found]


def key(row):
    return tuple((v is None, v) for v in row)


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_equals_plain_clustering(spark, rounds):
    draw = random.Random(rounds)
    centres = [[draw.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [c + draw.gauss(0, 0.4) for c in centres[i % 6]]) for i in range(300)]
    rows += [(7, rows[7][1])] * 20 + [(None, rows[3][1]), (None, rows[4][1]), (900, None), (901, []), (902, [1.0] * 4), (903, [0.0] * 5)]
    rows += [(904, [1.0, None, 1.0, 1.0, 1.0]), (905, [math.nan] * 5), (906, [math.inf] * 5), (907, [1e300] * 5)]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, x int, cluster int")
    got = cluster_vectors(df, clusters=6, rounds=rounds, width=5, scale=64).collect()
    assert sorted(map(tuple, got), key=key) == sorted(plain_clusters(rows, 6, rounds, 5, 64), key=key)


def test_few_equal_and_no_vectors(spark):
    schema = "name string, v array<float>"
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0])], schema)
    got = cluster_vectors(df, width=2, id_col="name", vector_col="v").collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in got] == [(0, 0, 0)] * 2
    none = cluster_vectors(df.limit(0), width=2, id_col="name", vector_col="v")
    assert none.count() == 0 and none.columns[0] == "name"
