"""Clusters of vectors around centroids, in whole numbers.

Vectors and centroids go through the same Walsh-Hadamard transform, which keeps squared
distances up to a constant factor and gathers most of a vector's energy in a few coarse
coefficients. For every vector the squared differences are added up from coarse to fine.
The sum so far never exceeds the full distance, so a centroid whose sum is already above
the full distance of another one is out. The remaining ones are added up to the end,
which makes every distance and every tie exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import materialize

#: Coefficients after which centroids are compared and the worse ones left out.
STEPS = (4, 16)
#: Largest size of a whole-number component times the vectors' width, so that the sums
#: of squared coefficients fit 64 bits.
LARGEST = 1 << 30


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Exact transform of each row of integers, coefficients in order of their sign changes."""
    count, width = rows.shape
    out, half = rows.astype(np.int64), 1
    while half < width:
        pairs = out.reshape(count, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        half *= 2
    index = np.arange(width)
    gray = np.array([int(f"{i ^ (i >> 1):0{width.bit_length() - 1}b}"[::-1], 2) for i in index])
    return out[:, gray]


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each row's nearest centroid; ties: the first."""
    width, count = rows.shape[1], len(centroids)
    rows, centroids = walsh_hadamard(rows), walsh_hadamard(centroids)
    cuts = [0, *(x for x in STEPS if x < width), width]

    def added(row: np.ndarray, centroid: np.ndarray, low: int, high: int) -> np.ndarray:
        apart = rows[row, low:high] - centroids[centroid, low:high]
        return np.einsum("ij,ij->i", apart, apart)

    row, centroid = np.repeat(np.arange(len(rows)), count), np.tile(np.arange(count), len(rows))
    sums = np.zeros(len(row), dtype=np.int64)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        sums += added(row, centroid, low, high)
        if high < width:
            # The centroid that leads so far bounds the distance of the nearest one.
            order = np.lexsort((sums, row))
            leads = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
            bound = sums[leads] + added(row[leads], centroid[leads], high, width)
            stay = sums <= bound[row]
            row, centroid, sums = row[stay], centroid[stay], sums[stay]
    order = np.lexsort((centroid, sums, row))
    best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return centroid[best], sums[best] // width


def _integers(batch: pa.RecordBatch, width: int) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(-1, width)


def _sums(centroids: np.ndarray):
    """Adds up the vectors of each cluster inside a task: one row per cluster and component."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            rows = _integers(batch, width)
            cluster = nearest(rows, centroids)[0]
            np.add.at(total, cluster, rows)
            members += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(members)
        columns = [np.repeat(used, width), np.tile(np.arange(width), len(used)), total[used].ravel(), np.repeat(members[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["cluster", "component", "total", "members"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_integers(batch, centroids.shape[1]), centroids)
            columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    width: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assign vectors to ``clusters`` centroids that are moved ``rounds`` times.

    Components become whole numbers, ``floor(scale * x)``. The vectors with the smallest
    SHA-256 of ``seed:id`` are the first centroids. Each round assigns every vector to the
    nearest centroid by squared distance (ties: the smaller number) and moves centroids to
    the rounded-down mean of their vectors; one without vectors stays where it is.

    Returns ``(id_column, cluster, distance, cluster_inertia, inertia, centroid_sha256)``:
    the squared distance, its sums over the cluster and over all vectors, and a digest of
    the centroid. Only vectors of exactly ``width`` components (a power of two), all finite
    and not null, take part; others give no row. Repeated rows count each. Whole numbers
    beyond ``LARGEST / width`` (2**24 for 64 components) count as that limit. With fewer vectors than clusters
    each is a centroid; an empty table gives no rows.
    """
    if width < 1 or width & (width - 1):
        raise ValueError("width must be a power of two")
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    most = LARGEST // width
    whole = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(most)), F.lit(-most)).cast("int"))
    # Kept once as whole numbers, since every round reads all of them.
    rows = materialize(
        vectors.where((F.size(vector) == width) & finite).select(F.col(id_column).alias("id"), whole.alias("vector"))
    )
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(key, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([x.vector for x in first], dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        sums = rows.mapInArrow(_sums(centroids), "cluster bigint, component bigint, total bigint, members bigint")
        # One row per cluster and component, whatever the number of vectors.
        means = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        centroids = centroids.copy()
        for mean in means.collect():
            centroids[mean.cluster, mean.component] = mean.total // mean.members
    kind = rows.schema["id"].dataType.simpleString()
    assigned = materialize(rows.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance bigint"))
    digests = [(i, hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest()) for i, x in enumerate(centroids)]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    # At most one row per cluster on the broadcast side.
    return assigned.join(F.broadcast(inertia.join(named, "cluster")), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), "centroid_sha256"
    )
