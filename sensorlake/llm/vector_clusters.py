"""Clusters of vectors around centroids, computed in exact integers.

A squared distance is the vector's own square sum, less twice its dot product
with the centroid, plus the centroid's square sum. The dot products are kept
with every vector from round to round. When a centroid moves, only its changed
components are multiplied again, so late rounds, in which little moves, cost
little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

# Components beyond this give squared distances that a 64-bit integer may not hold.
LARGEST_COMPONENT = 1 << 27


def whole_components(vector: Column, width: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless all ``width`` are present, finite and in range."""
    scaled = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) * scale < LARGEST_COMPONENT, F.lit(False)))
    return F.when((F.size(vector) == width) & fits, scaled.cast("array<int>"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _nearest(rows: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``rows`` with ``dots`` brought from the centroids ``old`` to ``new``, and the nearest of these."""
    moved = [(k, np.flatnonzero(change), change[change != 0]) for k, change in enumerate(new - old)]
    squares = (new * new).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, dots = _matrix(batch["x"], new.shape[1]), _matrix(batch["dots"], len(new))
            for k, at, change in moved:
                dots[:, k] += x[:, at] @ change
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + squares
            cluster = distances.argmin(axis=1)  # the smallest number among equally near ones
            starts = np.arange(0, dots.size + 1, len(new), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["x"], pa.ListArray.from_arrays(starts, dots.ravel()),
                pa.array(cluster, pa.int32()), pa.array(distances[np.arange(len(x)), cluster]),
            ], ["id", "x", "dots", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(update, f"id {kind}, x array<int>, dots array<long>, cluster int, distance long")


def _totals(rows: DataFrame, clusters: int, width: int) -> dict[int, list[int]]:
    """Per cluster with vectors: their number, their summed distance and the sum of each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, inverse = np.unique(batch["cluster"].to_numpy(), return_inverse=True)
            member = (np.arange(len(cluster))[:, None] == inverse).astype(np.int64)
            sums = np.column_stack([np.bincount(inverse), member @ batch["distance"].to_numpy(), member @ _matrix(batch["x"], width)])
            starts = np.arange(0, sums.size + 1, width + 2, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.ListArray.from_arrays(starts, sums.ravel())], ["cluster", "sums"])

    parts = rows.select("x", "cluster", "distance").mapInArrow(add, "cluster int, sums array<long>")
    sums = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum"))
    found = {(r["cluster"], r["pos"]): r["sum"] for r in sums.collect()}
    return {k: [found[k, i] for i in range(width + 2)] for k in range(clusters) if (k, 0) in found}


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per usable vector.

    Components become integers, ``scale`` times their value rounded down.
    Vectors of another length than ``width`` and those with null, non-finite
    or huge components (:data:`LARGEST_COMPONENT`) are left out. The first
    centroids are the vectors whose id has the smallest SHA-256 behind
    ``seed:``; ids that are null come last, and equal ids are ordered by their
    components. Each round assigns every vector to its nearest centroid, the
    lowest number winning ties, and moves the centroids to the means of their
    vectors, rounded down. A centroid without vectors stays. Fewer vectors than
    ``clusters`` give as many clusters as there are vectors; repeated rows
    count as often as they occur, and an empty table gives an empty result.

    Only centroids and their sums pass through Spark's driver.
    """
    x = whole_components(F.col(vector_col), width, scale)
    rows = stored(vectors.select(F.col(id_col).alias("id"), x.alias("x")).where("x is not null"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    new = np.array([r["x"] for r in first], np.int64).reshape(-1, width)
    old = np.zeros_like(new)
    state = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(new)))
    state = state.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")})
    totals: dict[int, int] = {}
    for left in range(rounds, -1, -1):
        if not len(new) or (old == new).all() and totals:
            break  # no centroid moved, so nothing would change in later rounds either
        before, state = state, _nearest(state, old, new).persist()
        sums = _totals(state, len(new), width)
        before.unpersist()
        totals = {k: inertia for k, (_, inertia, *_) in sums.items()}
        if left:
            old, new = new, new.copy()
            for k, (n, _, *components) in sums.items():
                new[k] = [total // n for total in components]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in new.tolist()]
    about = [F.struct(F.lit(totals.get(k, 0)).cast("long").alias("inertia"), F.lit(d).alias("digest")) for k, d in enumerate(digests)]
    own = F.get(F.array(*about), F.col("cluster")) if about else F.struct(
        F.lit(None).cast("long").alias("inertia"), F.lit(None).cast("string").alias("digest"))
    result = stored(state.select(
        F.col("id").alias(id_col), "cluster", "distance", own["inertia"].alias("cluster_inertia"),
        F.lit(sum(totals.values())).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256")))
    state.unpersist()
    return result
