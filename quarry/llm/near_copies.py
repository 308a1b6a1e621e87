"""Find near copies of texts with SuperMinHash signatures.

1. Every text becomes the set of its five-word shingles and a signature.  In a
   SuperMinHash signature each shingle ranks the slots in a random order of its
   own, which makes estimates more exact than independent hashes, and work on a
   text stops once later ranks cannot lower any slot.
2. Texts with equal sets form a class, and one member stands for it.
3. Bands of the signature put similar texts into common buckets.  Inside a bucket
   the signatures tell which texts are similar enough to be worth a closer look;
   these form families.
4. Inside a family every pair is compared on the full shingle sets.

Large buckets and large families are dealt into pieces that all meet, and only links
that join two groups leave a task, never all pairs.  Texts outside families are read once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm.arrow_rows import slices
from quarry.llm.components import by_group, components, local_roots
from quarry.llm.wordhash import mix, window_hashes, word_hashes
from quarry.operators.relational import broadcast_if_small
from quarry.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Least similarity of a link, in hundredths of intersection over union, unless
#: the caller names another.
LEAST_PERCENT = 85
#: Slots of a signature, and the chance at most that a pair at the least
#: similarity shares no band.
SLOTS, MISSED = 256, 5e-5
#: Slots whose low bytes travel with a bucket's rows, and how far below the least
#: similarity, in hundredths, an estimate still makes two texts a family.
SKETCH, SKETCH_SLACK = 64, 25
#: Texts in a piece of a family, and how many times more a piece of a bucket holds,
#: where only sketches are compared.  A task compares two pieces at a time.
PIECE, SKETCHES = 512, 8
#: Text that is hashed at a time, in bytes, and shingles that are ranked at a time.
HASH_BYTES, ELEMENTS = 1 << 20, 1 << 18
#: Columns of the shingle matrix that are multiplied at a time.
COLUMNS = 4096


def band_slots(least_percent: int) -> int:
    """Slots in a band: the most that let at most ``MISSED`` of the pairs slip.

    Longer bands put fewer unlike texts together, shorter ones find more pairs.
    """
    chance = least_percent / 100
    fitting = [n for n in range(1, SLOTS + 1) if (1 - chance**n) ** (SLOTS // n) <= MISSED]
    return max(fitting, default=1)


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as one;
    a text without words has none.
    """
    words, first = word_hashes(texts, lower=True)
    windows, found = window_hashes(words, SHINGLE), []
    for start, stop in zip(first[:-1], first[1:], strict=True):
        if stop - start >= SHINGLE:
            found.append(np.unique(windows[start : stop - SHINGLE + 1]))
        else:
            found.append(window_hashes(words[start:stop], stop - start) + np.uint64(stop - start) if stop > start else words[:0])
    return found


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row per set.

    In step j every element draws the next slot of its random permutation and a
    random fraction; the slot keeps the smallest j + fraction.  A set is finished
    when all its slots hold less than j + 1.  Large sets are worked through in parts,
    because the smallest value of a slot is the smallest of all parts.
    """
    lowest = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    parts = [(own, s[i : i + ELEMENTS]) for own, s in enumerate(sets) for i in range(0, len(s), ELEMENTS)]
    held, size = [], 0
    for part in [*parts, None]:
        if held and (part is None or size + len(part[1]) > ELEMENTS):
            owners, elements = zip(*held, strict=True)
            np.minimum.at(lowest, np.array(owners), _part_signatures(elements, slots))
            held, size = [], 0
        if part is not None:
            held.append(part)
            size += len(part[1])
    return lowest


def _part_signatures(sets: Sequence[np.ndarray], slots: int) -> np.ndarray:
    """Signatures of sets that are held in memory together."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    lowest = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(elements), 1))
    flat, half = lowest.ravel(), np.uint64(32)
    rows = np.arange(len(elements))
    for step in range(slots):
        if not len(rows):
            break
        draw = mix(elements[rows] + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        chosen = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> half).astype(np.int64)
        slot = order[rows, chosen].astype(np.int64)
        order[rows, chosen] = order[rows, step]
        np.minimum.at(flat, owner[rows] * slots + slot, (np.uint64(step) << half) | (draw >> half))
        open_sets = (lowest.max(axis=1) >> half) > np.uint64(step)
        rows = rows[open_sets[owner[rows]]]
    return lowest


def _sketch_schema() -> str:
    return "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def _sketch(band: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that makes sketches with bands of ``band`` slots."""
    bands = SLOTS // band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HASH_BYTES):
                sets = shingle_sets(part.column("text"))
                signed = signatures(sets)
                keys = np.zeros((len(sets), bands), np.uint64)
                for i in range(band):
                    keys = mix(keys + signed[:, i : bands * band : band] + np.arange(bands, dtype=np.uint64))
                low = mix(signed[:, :SKETCH]).astype(np.uint8)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_a": pa.array([int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                        "set_b": pa.array([int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                        "bands": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(keys.astype(np.int64).ravel())
                        ),
                        "sketch": pa.array([row.tobytes() for row in low], pa.binary()),
                    }
                )

    return run


def _links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch | None:
    """Links (a, b) from each node to the smallest one that it can reach."""
    joined = np.flatnonzero(roots != np.arange(len(ids)))
    if not len(joined):
        return None
    return pa.RecordBatch.from_pydict({"a": pa.array(ids[joined]), "b": pa.array(ids[roots[joined]])})


def _alike_in_bucket(bucket: pa.Table, least_percent: int) -> pa.RecordBatch | None:
    """Links between texts of a bucket whose sketches agree in enough slots.

    A text that has been reached is not compared with others that have been, so many
    copies of one text take a single pass.
    """
    ids = bucket.column("doc_id").to_numpy()
    order = np.argsort(ids)
    sketches = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)[order]
    least = (least_percent - SKETCH_SLACK) / 100 * SKETCH
    roots, apart = np.arange(len(ids)), np.arange(len(ids))
    while len(apart):
        root, apart = apart[0], apart[1:]
        reached = [root]
        while reached and len(apart):
            near = (sketches[apart] == sketches[reached.pop()]).sum(axis=1) >= least
            roots[apart[near]] = root
            reached.extend(apart[near])
            apart = apart[~near]
    return _links(ids[order], roots)


def _linked_in_family(family: pa.Table, least_percent: int) -> pa.RecordBatch | None:
    """Links between texts whose full shingle sets are similar enough."""
    order = np.argsort(family.column("doc_id").to_numpy())
    ids = family.column("doc_id").to_numpy()[order]
    sets = [s for text in family.column("text").take(pa.array(order)).chunks for s in shingle_sets(text)]
    size = np.array([len(s) for s in sets])
    shingles, places, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(often > 1)
    column = np.full(len(shingles), -1)
    column[common] = np.arange(len(common))
    row, place = np.repeat(np.arange(len(sets)), size), column[places]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, len(common), COLUMNS):
        here = (place >= start) & (place < start + COLUMNS)
        matrix = np.zeros((len(sets), COLUMNS), np.float32)
        matrix[row[here], place[here] - start] = 1
        shared += matrix @ matrix.T
    union = size[:, None] + size[None, :] - shared
    left, right = np.nonzero(np.triu(100 * shared >= least_percent * union, 1))
    return _links(ids, local_roots(len(ids), left, right))


def _meeting(rows: DataFrame) -> DataFrame:
    """Deal the rows of each group into ``pieces``, so that every two pieces meet.

    ``p`` and ``q`` name the two pieces.  A row comes once for each other piece of its
    group, and once if there is no other.
    """
    dealt = rows.withColumn("piece", F.pmod(F.hash("doc_id"), F.col("pieces")))
    partner = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("pieces") - 1)))
    met = dealt.withColumn("other", partner).where((F.col("pieces") == 1) | (F.col("other") != F.col("piece")))
    pair = {"p": F.least("piece", "other"), "q": F.greatest("piece", "other")}
    return met.withColumns(pair).drop("pieces", "piece", "other")


def _families(texts: DataFrame, least_percent: int) -> DataFrame:
    """(doc_id, family) of the texts that are likely to have a near copy.

    Only ids travel with the bands.  Sketches join the few rows whose bucket holds
    another text.  In a bucket of any size every two texts are compared, or known to
    belong together.
    """
    bands = texts.select("doc_id", F.explode("bands").alias("band"))
    pieces = F.ceil(F.count("*") / (PIECE * SKETCHES)).cast("int")
    sizes = bands.groupBy(F.col("band").alias("_band")).agg(F.count("*").alias("texts"), pieces.alias("pieces")).where("texts > 1")
    common, _ = broadcast_if_small(workspace.materialize(sizes, "copy-buckets"))
    met = bands.join(common, F.col("band") == F.col("_band")).select("doc_id", "band", "pieces")
    sketched = _meeting(met.join(texts.select("doc_id", "sketch"), "doc_id"))
    keys = ["band", "p", "q"]
    sorted_rows = sketched.repartition(*keys).sortWithinPartitions(*keys)
    compare = partial(_alike_in_bucket, least_percent=least_percent)
    alike = sorted_rows.mapInArrow(by_group(keys, compare), "a long, b long")
    return components(alike).withColumnRenamed("component", "family").withColumnRenamed("id", "doc_id")


def _confirmed(docs: DataFrame, families: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) between texts of a family that pass on their full sets.

    A family of more than ``PIECE`` texts is dealt into pieces, and every two
    pieces meet in one task.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    placed = _meeting(families.join(sizes, "family")).withColumnRenamed("doc_id", "_doc")
    small, _ = broadcast_if_small(workspace.materialize(placed, "copy-families"))
    texts = docs.select("doc_id", "text").join(small, F.col("doc_id") == F.col("_doc")).drop("_doc")
    keys = ["family", "p", "q"]
    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        by_group(keys, partial(_linked_in_family, least_percent=least_percent)), "a long, b long"
    )


def near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents that are near copies of each other.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id that links can reach) and kept
    (whether the document is that one).  Two documents are linked when their
    sets of five-word shingles, A-Z lower-cased, have an intersection of at least
    ``least_percent`` % of their union.  NULL, empty and blank texts link with nothing.  Each
    input row gives one row; rows with one doc_id are copies of each other.
    """
    sketch = _sketch(band_slots(least_percent))
    sketched = workspace.materialize(docs.select("doc_id", "text").mapInArrow(sketch, _sketch_schema()), "copy-sketches")
    filled = sketched.where("n_shingles > 0")
    sets = ["set_a", "set_b", "n_shingles"]
    first = F.min_by(F.struct("doc_id", "bands", "sketch"), "doc_id")
    classes = workspace.materialize(filled.groupBy(*sets).agg(first.alias("first")).select(*sets, "first.*"), "copy-classes")
    families = workspace.materialize(_families(classes, least_percent), "copy-families")
    found = components(_confirmed(docs, families, least_percent))
    found = found.select(F.col("id").alias("doc_id"), "component")
    grouped = classes.join(found, "doc_id", "left").select(
        *[F.col(c).alias(f"_{c}") for c in sets], F.coalesce("component", "doc_id").alias("component")
    )
    same_set = [F.col(c) == F.col(f"_{c}") for c in sets]
    component = F.coalesce("component", "doc_id")
    return sketched.join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``.

    Rows with one doc_id are copies of each other, so one of them stays.
    """
    found = near_copies(docs, least_percent).groupBy("doc_id")
    found = found.agg(F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    kept = workspace.materialize(found.where("kept").select("doc_id", "repeated"), "copies-kept")
    once = docs.join(kept.where("not repeated"), "doc_id", "left_semi")
    repeated = kept.where("repeated")
    if repeated.isEmpty():
        return once
    # Only texts of repeated rows are moved to find one row of each.
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, data_dir, "documents"))
