"""Connected components: a union-find for one task and one over tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import workspace


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links between them, the smallest node each can reach."""
    roots = np.arange(n)
    while len(left):
        low = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, roots[left], low)
        np.minimum.at(roots, roots[right], low)
        while (shorter := roots[roots]).tolist() != roots.tolist():
            roots = shorter
        apart = roots[left] != roots[right]
        left, right = left[apart], right[apart]
    return roots


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (``a``, ``b``).

    The component is the smallest id that links can reach.  Each step hands the
    smallest label to all neighbours and then lets labels point to their own
    labels, which halves long chains.  The steps are written to shared storage,
    so a lost executor costs one step at most.
    """
    both = workspace.materialize(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links"
    )
    labels = workspace.materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select(
        "id", F.least("id", "low").alias("component")), "components")
    while True:
        heard = both.join(labels, F.col("a") == F.col("id")).groupBy("b").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, F.col("id") == F.col("b")).select(
            "id", F.col("component").alias("old"), F.least("component", "heard").alias("low")
        )
        nearer = workspace.materialize(nearer, "components")
        ends = nearer.select(F.col("id").alias("low"), F.col("low").alias("end"))
        moved = nearer.join(ends, "low")
        labels = workspace.materialize(moved.select("id", F.col("end").alias("component"), "old"), "components")
        if labels.where("component != old").isEmpty():
            return labels.select("id", "component")


def by_group(
    keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that calls ``work`` once for each run of equal keys.

    The input must be partitioned and sorted by ``keys``.  One group at a time
    is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                key = tuple(c[start] for c in columns)
                if held and key != last:
                    yield from filter(None, [work(pa.Table.from_batches(held))])
                    held = []
                held.append(batch.slice(start, stop - start))
                last = key
        if held:
            yield from filter(None, [work(pa.Table.from_batches(held))])

    return run
