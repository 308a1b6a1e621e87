"""Find near copies among embedding vectors with product quantisation.

Coarse centroids split the vectors into inverted lists.  In its list a vector is
stored as a short code: the residual to the centroid is cut into subspaces, and
each piece is replaced by the nearest of up to 256 codewords.  A query looks into
its own list and every other one that is nearly as close.  There it adds up
distances from a table of query-to-codeword distances.  Each code's own error is
known, so a vector is only passed over when it cannot be close enough; the
rest are compared exactly, in double precision.

Two near vectors can lie on either side of the border between two lists.  Looking
into many lists would find them, but at the cost of comparing nearly everything.
Instead there are two indexes with centroids of their own, whose borders run
elsewhere, and few lists are searched in each.  A pair that the first index
covers is not counted again in the second.

Vectors of each length have indexes and lists of their own.  Centroids and codewords
are fitted on a bounded sample; all vectors are indexed and searched.  Equal vectors
are searched once.  Long lists are dealt into pieces, and a task returns counts and
joined groups, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm.components import by_group, components, local_roots
from quarry.sources.tables import read_table

#: Least cosine of a link.
LEAST_COSINE = 0.95
#: Vectors that the centroids and codewords are fitted on, about; at most twice
#: as many where lengths differ.
SAMPLE = 50_000
#: Vectors per inverted list, and the largest number of lists.
LIST_SIZE, MOST_LISTS = 500, 4096
SUBSPACES, CODES = 8, 256
#: Indexes with centroids of their own.
INDEXES = 2
#: A list is searched if its squared distance exceeds the closest one's by no more.
PROBE_SLACK = 0.05
#: Points whose distances to all centres are held at a time.
BLOCK = 4096
#: Vectors of one list, and queries to it, that a task compares at a time.
PIECE = 1024
#: Pairs that are compared exactly at a time.
PAIRS = 50_000


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each centre."""
    cross = points @ centres.T
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * cross + (centres**2).sum(1)[None, :])


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    blocks = [nearest(points[i : i + BLOCK], centres).argmin(1) for i in range(0, len(points), BLOCK)]
    return np.concatenate([np.empty(0, np.int64), *blocks])


def fit_centres(points: np.ndarray, k: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Centres of ``k`` groups by Lloyd's method; fewer if there are fewer points."""
    points = np.unique(points, axis=0)
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = closest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


@dataclass
class Index:
    """Coarse centroids and, per subspace, its columns and codewords.

    ``first`` is the number of the first list among those of all indexes.
    """

    first: int
    lists: np.ndarray
    columns: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, first: int, seed: int) -> Index:
        coarse = fit_centres(sample, lists, seed=seed)
        residuals = sample - coarse[closest(sample, coarse)]
        columns = [c for c in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(c)]
        return cls(first, coarse, columns, [fit_centres(residuals[:, c], CODES) for c in columns])

    def probed(self, distance: np.ndarray) -> np.ndarray:
        """Which lists are searched, from the squared distances to all of them."""
        return distance <= distance.min(1, keepdims=True) + PROBE_SLACK

    def covers(self, vectors: np.ndarray, query: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Whether each query searches the list that holds the vector beside it.

        ``query`` and ``found`` are rows of ``vectors``.
        """
        distance = nearest(vectors, self.lists)
        return self.probed(distance)[query, distance.argmin(1)[found]]

    def encode(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals and the distance between each vector and its code."""
        residuals = vectors - self.lists[own]
        distances = [nearest(residuals[:, c], w) for c, w in zip(self.columns, self.words, strict=True)]
        codes = np.stack([d.argmin(1) for d in distances], 1).astype(np.uint8)
        found = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], 1)
        return codes, np.sqrt(((residuals - found) ** 2).sum(1))

    def lookup(self, queries: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded vectors of list ``own``, by table lookup."""
        residuals = queries - self.lists[own]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for i, (c, w) in enumerate(zip(self.columns, self.words, strict=True)):
            total += nearest(residuals[:, c], w)[:, codes[:, i]]
        return np.sqrt(total)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as unit vectors in double precision."""
    flat = pa.chunked_array(column.chunks if isinstance(column, pa.ChunkedArray) else [column]).combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def by_length(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each length in a list column with the rows that have it."""
    lengths = np.asarray(pc.list_value_length(column))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def fit_indexes(classes: DataFrame) -> dict[int, list[Index]]:
    """For each vector length, its indexes.

    Every length gives its share of the sample by rows or an equal share,
    whichever is larger, and one vector at least.
    """
    length = F.size("embedding")
    sizes = classes.groupBy(length.alias("length")).agg(F.count("*").alias("n"), F.min("vec_id").alias("one"))
    sizes = workspace.materialize(sizes, "vector-lengths")
    found = {row["length"]: row["n"] for row in sizes.collect()}
    if not found:
        return {}
    share = SAMPLE * F.greatest(F.lit(1 / sum(found.values())), 1 / (len(found) * F.col("n")))
    drawn = (F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * share) | (F.col("vec_id") == F.col("one"))
    sample = classes.join(F.broadcast(sizes), length == F.col("length")).where(drawn).select("embedding").toArrow().column(0)
    indexes, first = {}, 0
    for size, rows in by_length(sample):
        points = matrix(sample.take(pa.array(rows)))
        indexes[size] = []
        for seed in range(INDEXES):
            indexes[size].append(Index.fit(points, min(MOST_LISTS, found[size] // LIST_SIZE + 1), first, seed))
            first += len(indexes[size][-1].lists)
    return indexes


def _usable(column: str = "embedding") -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of one length whose cosine is at least 0.95.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Returns one
    row per input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links can reach) and kept (whether
    it is that one).  NULL, empty and zero vectors and those with NULL or
    non-finite components link with nothing.  Vectors of different lengths have no
    cosine and are not linked.  Equal vectors are linked with each other.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").where(_usable())
    classes = workspace.materialize(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector-classes"
    )
    fitted = fit_indexes(classes)
    if not fitted:
        return vectors.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    indexes = spark.sparkContext.broadcast(fitted)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in by_length(batch.column("embedding")):
                alike = batch.take(pa.array(rows))
                unit = matrix(alike.column("embedding"))
                for index in indexes.value[length]:
                    for start in range(0, len(unit), BLOCK):
                        distance = nearest(unit[start : start + BLOCK], index.lists)
                        row, near = np.nonzero(index.probed(distance))
                        found = alike.take(pa.array(start + row))
                        stored = pa.array(distance.argmin(1)[row] == near)
                        yield pa.RecordBatch.from_arrays(
                            [*found.columns, pa.array(index.first + near), stored], [*found.schema.names, "list", "stored"]
                        )

    probes = classes.mapInArrow(probe, "embedding array<float>, vec_id long, copies long, list long, stored boolean")
    probes = workspace.materialize(probes, "vector-probes")

    def compare(piece: pa.Table) -> pa.RecordBatch | None:
        stored = piece.column("stored").to_numpy(zero_copy_only=False)
        if not stored.any() or stored.all():
            return None
        ids, copies = piece.column("vec_id").to_numpy(), piece.column("copies").to_numpy()
        unit = matrix(piece.column("embedding"))
        number = piece.column("list")[0].as_py()
        *earlier, index = [index for index in indexes.value[unit.shape[1]] if index.first <= number]
        own = number - index.first
        held, asking = np.flatnonzero(stored), np.flatnonzero(~stored)
        codes, error = index.encode(unit[held], np.full(len(held), own))
        reach = np.sqrt(2 - 2 * LEAST_COSINE) + error + 1e-3
        query, found = np.nonzero(index.lookup(unit[asking], own, codes) <= reach[None, :])
        query, found = asking[query], held[found]
        cosine = [(unit[query[i : i + PAIRS]] * unit[found[i : i + PAIRS]]).sum(1) for i in range(0, len(query), PAIRS)]
        linked = (np.concatenate([np.empty(0), *cosine]) >= LEAST_COSINE) & (ids[query] != ids[found])
        query, found = query[linked], found[linked]
        for other in earlier:
            if len(query):
                new = ~other.covers(unit, query, found)
                query, found = query[new], found[new]
        if not len(query):
            return None
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order)
        roots = local_roots(len(ids), place[query], place[found])
        links = np.bincount(query, copies[found], len(ids)).astype(np.int64)
        joined = np.unique(np.concatenate([query, found]))
        low = ids[order[roots[place[joined]]]]
        return pa.RecordBatch.from_pydict({"a": pa.array(ids[joined]), "b": pa.array(low), "links": pa.array(links[joined])})

    # Each piece of a list meets each piece of the queries to it in one task.
    stored, asking = F.sum(F.col("stored").cast("long")), F.count("*")
    pieces = probes.groupBy(F.col("list").alias("_list")).agg(
        F.ceil(stored / PIECE).alias("held"), F.ceil(asking / PIECE).alias("asked")
    )
    placed = probes.join(F.broadcast(pieces), F.col("list") == F.col("_list"))
    dealt = F.xxhash64("vec_id")

    def to_all(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.col(count) - 1)))

    rows = ["embedding", "vec_id", "copies", "list"]
    vectors_held = placed.where("stored").select(
        *rows, F.lit(True).alias("stored"), F.pmod(dealt, "held").alias("p"), to_all("asked").alias("q")
    )
    queries = placed.where("held > 0").select(
        *rows, F.lit(False).alias("stored"), to_all("held").alias("p"), F.pmod(dealt, "asked").alias("q")
    )
    keys = ["list", "p", "q"]
    met = vectors_held.union(queries).repartition(*keys).sortWithinPartitions(*keys)
    found = workspace.materialize(met.mapInArrow(by_group(keys, compare), "a long, b long, links long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    joined = components(found).withColumnRenamed("id", "vec_id")
    result = classes.join(counts, "vec_id", "left").join(joined, "vec_id", "left").select(
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    every = vectors.select("vec_id", F.when(_usable(), F.col("embedding")).alias("embedding"))
    component = F.coalesce("component", "vec_id")
    return every.join(result, F.col("embedding") == F.col("_embedding"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
