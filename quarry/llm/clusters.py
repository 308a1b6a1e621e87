"""Group embedding vectors around centroids, skipping most distance computations.

Vectors are turned into whole numbers first, so sums, means and distances are
exact and do not depend on how the rows are spread over tasks.

Between two rounds a vector keeps its cluster, an upper bound on the distance to
its own centroid and a lower bound on the distance to every other one.  When
centroids move, the bounds are loosened.  The plain way takes the full drift of
the farthest moved centroid off the lower bound.  But all vectors of a cluster lie
in a sphere around its centroid, and another centroid only comes closer to them by
as much as it moves in their direction.  In the plane through the sphere's centre
and the two places of the moved centroid, that is the drift times the cosine of
the angle at which the sphere's nearest edge is seen.  Only vectors whose bounds
then overlap are compared with all centroids.

Each round writes the vectors with their bounds to shared storage and deletes the
round before, so a lost executor costs one round at most.  Only counts and sums
per cluster are shuffled and reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm.wordhash import text_bytes
from quarry.sources.tables import read_table

STATE = "vec_id long, vector binary, was int, cluster int, upper double, lower double"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
#: Room for rounding when two bounds are compared, as a factor and as a distance.
SLACK, LEAST_GAP = 1e-9, 1e-6


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, cut off where squared distances leave 64 bits."""
    limit = isqrt(2**61 // vectors.shape[1])
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -limit, limit).astype(np.int32)


def squared_distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances from each point to one centroid, or to one each."""
    apart = points.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much closer any other moved centroid can come to a vector of each cluster.

    ``radius`` bounds the distance of a cluster's vectors to its ``old`` centroid.
    For a vector x, the distance to a centroid that moves from p to q shrinks by at
    most ``|q - p| * cos(angle)``, where the angle lies at the midpoint of p and q
    between the way to q and the way to x.  The sphere is seen from there under a
    certain angle, so the smallest angle to any x in it is known.
    """
    move = (new - old).astype(np.float64)
    drift = np.linalg.norm(move, axis=1)
    ahead = move / np.where(drift > 0, drift, 1)[:, None]
    to_sphere = old[:, None, :] - (old + new)[None, :, :] / 2
    away = np.linalg.norm(to_sphere, axis=2)
    outside = away > radius[:, None]
    safe = np.where(outside, away, 1)
    angle = np.arccos(np.clip(np.einsum("ijk,jk->ij", to_sphere, ahead) / safe, -1, 1))
    edge = np.arcsin(np.where(outside, radius[:, None] / safe, 0))
    closer = np.where(outside, np.maximum(0, np.cos(np.maximum(0, angle - edge))), 1) * drift
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a binary column as a matrix; NULLs take up no row."""
    return text_bytes(column)[0].view(np.int32).reshape(-1, dims)


def _assign(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that moves vectors to their nearest centroid in ``new``."""
    loosened = approach(old, new, radius)
    drift = np.linalg.norm((new - old).astype(np.float64), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), new.shape[1])
            was = batch.column("cluster").to_numpy()
            upper = batch.column("upper").to_numpy() + drift[was]
            lower = batch.column("lower").to_numpy() - loosened[was]
            cluster = was.copy()
            # A new row has the bounds infinity and 0, so it is compared with all centroids.
            unsure = np.flatnonzero(~(upper * (1 + SLACK) + LEAST_GAP < lower))
            if len(unsure):
                near = np.stack([squared_distances(points[unsure], c) for c in new], 1)
                own = near.argmin(1)
                cluster[unsure] = own
                upper[unsure] = np.sqrt(near[np.arange(len(own)), own])
                near[np.arange(len(own)), own] = np.iinfo(np.int64).max
                lower[unsure] = np.sqrt(near.min(1))
            fresh = np.isinf(batch.column("upper").to_numpy())
            before = np.where(fresh, -1, was).astype(np.int32)
            columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (before, cluster, upper, lower))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "was", "cluster", "upper", "lower"])

    return run


def _moves(k: int, dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds up what each cluster gained and lost in a task.

    The first ``dims`` numbers of a cluster are sums of components, the last one
    is the number of vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gained, radius = np.zeros((k, dims + 1), np.int64), np.zeros(k)
        for batch in batches:
            was, cluster = batch.column("was").to_numpy(), batch.column("cluster").to_numpy()
            np.maximum.at(radius, cluster, batch.column("upper").to_numpy())
            moved = was != cluster
            points = _matrix(batch.column("vector"), dims)
            for own in range(k):
                for sign, there in ((1, cluster[moved] == own), (-1, was[moved] == own)):
                    gained[own, :dims] += sign * points[there].sum(0, dtype=np.int64)
                    gained[own, dims] += sign * there.sum()
        sums = pa.ListArray.from_arrays(pa.array(np.arange(k + 1, dtype=np.int32) * (dims + 1)), pa.array(gained.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(radius), sums], ["cluster", "radius", "gained"])

    return run


def _own_distance(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` with each vector's squared distance to its centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("cluster")
            distance = squared_distances(_matrix(batch.column("vector"), centroids.shape[1]), centroids[own.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), own, pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def complete(column: str, dims: int) -> Column:
    """Whether a vector has ``dims`` components, none of them NULL or non-finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) == dims) & finite, F.lit(False))


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Lloyd's method on whole numbers: each vector's nearest of ``k`` centroids.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Vectors take
    part if they have ``dims`` components, none NULL or non-finite; other rows do not
    appear in the result.  A component x counts as ``floor(scale * x)``.  The first
    centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``.
    Each of the ``rounds`` assigns every vector to the nearest centroid (of equally near
    ones the first) and then moves each centroid to the mean of its vectors,
    rounded down; a centroid without vectors stays.  A last assignment follows.

    Returns one row per vector: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distance summed over the cluster and over all) and
    centroid_sha256 (of the centroid's components, joined by commas).  Repeated
    rows count each time.  With fewer than ``k`` vectors there are as many clusters
    as vectors; an empty table gives an empty result.
    """
    spark = vectors.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), _binary(whole_numbers(flat.reshape(-1, dims), scale))], ["vec_id", "vector"]
            )

    usable = vectors.select("vec_id", "embedding").where(complete("embedding", dims))
    packed = usable.mapInArrow(pack, "vec_id long, vector binary")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.stack([np.frombuffer(row["vector"], np.int32) for row in first]).astype(np.int64)
    k = len(centroids)

    start = packed.select(
        "*", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")
    )
    folder = None

    def assign(state: DataFrame, old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> DataFrame:
        """Write the next state and delete the one that it was made from."""
        nonlocal folder
        before, folder = folder, workspace.fresh_dir(spark, "vector-clusters")
        state.mapInArrow(_assign(old, new, radius), STATE).write.parquet(folder)
        if before:
            workspace.discard(spark, before)
        return spark.read.parquet(folder)

    state = assign(start, centroids, centroids, np.zeros(k))
    totals = np.zeros((k, dims + 1), np.int64)
    for _ in range(rounds):
        # The vectors of rows that stay are not needed for the sums.
        moved = state.select("was", "cluster", "upper", F.when(F.col("was") != F.col("cluster"), F.col("vector")).alias("vector"))
        parts = moved.mapInArrow(_moves(k, dims), "cluster int, radius double, gained array<long>")
        sums = parts.select("cluster", "radius", F.posexplode("gained").alias("place", "gained")).groupBy("cluster", "place")
        radius = np.zeros(k)
        for row in sums.agg(F.sum("gained").alias("gained"), F.max("radius").alias("radius")).collect():
            totals[row["cluster"], row["place"]] += row["gained"]
            radius[row["cluster"]] = row["radius"]
        size = totals[:, dims:]
        old, centroids = centroids, np.where(size > 0, totals[:, :dims] // np.maximum(size, 1), centroids)
        if (old == centroids).all():
            break
        state = assign(state, old, centroids, radius)

    found = workspace.materialize(
        state.mapInArrow(_own_distance(centroids), "vec_id long, cluster int, distance long"), "vector-distances"
    )
    workspace.discard(spark, folder)
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(own, total, sum(inertia.values()), digests[own]) for own, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(*[part.split()[0] for part in RESULT.split(", ")])


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
