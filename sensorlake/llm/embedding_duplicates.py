"""Near-duplicate vectors by cross-polytope hashing with verified cosine.

A fast random rotation (random signs and a Hadamard transform, three times)
makes the largest coordinate of a vector a hash: close vectors mostly share it.
Several such hashes name a bucket of one table. Each vector also enters the
buckets that its second-largest coordinates name, so fewer tables are needed.
Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.storage import stored

BLOCK_ROWS = 1024
BATCH_ROWS = 16 * BLOCK_ROWS


def rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Pseudo-random rotation of the rows of ``x``, whose width is a power of two."""
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
            half *= 2
        x = x / math.sqrt(x.shape[1])
    return x


def bucket_keys(x: np.ndarray, tables: int, hashes: int, seed: int = 11) -> np.ndarray:
    """Bucket numbers of each row: per table its own bucket and one for each second choice."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, :x.shape[1]] = x
    rng, row, keys = np.random.default_rng([seed, x.shape[1]]), np.arange(len(x)), []
    for table in range(tables):
        choices = []
        for _ in range(hashes):
            turned = rotate(padded, rng)
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[row, order[:, 0]]) < np.abs(turned[row, order[:, 1]])
            order[swap] = order[swap, ::-1]
            choices.append(2 * order + (turned[row[:, None], order] < 0))
        for second in range(-1, hashes):
            key = np.full(len(x), table * 1_000_003 + x.shape[1], np.uint64)
            for i, choice in enumerate(choices):
                key = (key ^ choice[:, int(i == second)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1) if keys else np.zeros((len(x), 0), np.int64)


def plan_tables(n: int, width: int, cosine: float, missed: float = 0.001) -> tuple[int, int]:
    """Tables and hashes per table for ``n`` vectors, so that a pair at ``cosine`` is missed that rarely.

    Hashes are added as the vectors grow in number, to keep buckets small; the
    chance that such a pair meets in one table is measured on random pairs.
    """
    hashes = max(1, math.ceil(math.log(max(n, 16) / 8) / math.log(2 << max(1, (width - 1).bit_length()))))
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 4000, max(width, 2)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = (bucket_keys(a, 1, hashes)[:, :, None] == bucket_keys(b, 1, hashes)[:, None, :]).any(axis=(1, 2)).mean()
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(met, 0.999)))), hashes


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _with_keys(vectors: DataFrame, tables: int, hashes: int) -> DataFrame:
    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), index=batch.index, dtype=object)
        for _, same in batch.groupby(batch.map(len)):
            out[same.index] = list(bucket_keys(_unit(same), tables, hashes))
        return out

    return vectors.withColumn("keys", F.array_distinct(keys("vector")))


def _compare_all(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within each block pair of ``rows``."""
    rows = rows.sort_values(["key", "a", "b"], ignore_index=True)
    group = rows[["key", "a", "b"]].to_numpy()
    cuts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
    lengths, unit = rows["vector"].map(len), np.zeros((len(rows), rows["vector"].map(len).max()))
    for width, same in rows["vector"].groupby(lengths):
        unit[same.index, :width] = _unit(same)
    found = [rows.iloc[:0][["id"]].assign(links=0, low=0)]
    for low, high in zip(cuts, cuts[1:]):
        linked = unit[low:high] @ unit[low:high].T >= cosine
        np.fill_diagonal(linked, False)
        if linked.any():
            found.append(_links(rows.iloc[low:high], linked, group[low]))
    return pd.concat(found)


def _links(block: pd.DataFrame, linked: np.ndarray, group: np.ndarray) -> pd.DataFrame:
    """Number of links and smallest reachable id; each pair counts only in the first bucket that it shares."""
    key, diagonal = group[0], group[1] == group[2]
    if not diagonal:
        side = block["part"].to_numpy()
        linked &= side[:, None] != side[None, :]
    if linked.any():
        row = np.repeat(np.arange(len(block)), block["keys"].map(len))
        other = np.concatenate(block["keys"].to_numpy())
        earlier = other < key
        names, column = np.unique(other[earlier], return_inverse=True)
        has = np.zeros((len(block), len(names)), np.float32)
        has[row[earlier], column] = 1
        has = has[:, has.sum(axis=0) > 1]
        linked &= has @ has.T == 0
    copies, ids = block["copies"].to_numpy(), block["id"].to_numpy()
    low = ids.copy()
    while True:
        least = np.where(linked, low[None, :], low[:, None]).min(axis=1, initial=np.iinfo(np.int64).max)
        least = np.minimum(low, least)
        if (least == low).all():
            break
        low = least
    return pd.DataFrame({"id": ids, "links": linked @ copies, "low": low})[linked.any(axis=1)]


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   cosine: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``cosine`` or more, and
    ``component_id`` is the smallest id reachable over such links. Unusable
    vectors (see :func:`usable`) link with nothing, nor do vectors of different
    lengths. Equal vectors are searched once and counted as often as they
    occur. Buckets beyond a thousand vectors are compared in pairs of blocks,
    so no task holds a whole bucket and no pair is written out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")))
    distinct = stored(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).where("id is not null"))
    size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    tables, hashes = plan_tables(size[0], size[1] or 1, cosine)
    keyed = stored(_with_keys(distinct, tables, hashes))
    members = keyed.select("id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"), F.count("*").alias("n"))
    members = members.join(shared.where("n > 1"), "key")
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    members = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("id", "key", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare_all(rows, cosine)

    members = stored(members)
    batch = F.pmod(F.xxhash64("key", "a", "b"), F.lit(members.count() // BATCH_ROWS + 1))
    found = stored(members.join(keyed, "id").groupBy(batch.alias("batch"))
                   .applyInPandas(compare, "id long, links long, low long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    groups = (
        distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "id").alias("component_id"))
    )
    linked = good.join(groups, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                        F.coalesce("component_id", "id").alias("component_id"))
    alone = rows.where(~usable(F.col("vector"))).select("id", F.lit(0).cast("long").alias("n_links"),
                                                        F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", id_col)
