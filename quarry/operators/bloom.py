"""Distributed Bloom filters over table columns.

A filter is a table of 64-bit words ``(word_index, word)`` plus its bit count
``m``, hash count ``k`` and key type.  Sizing for ``n`` items at
false-positive rate ``p``::

    m0 = floor(-n ln p / (ln 2)^2),  m = m0 rounded up to a multiple of 64,
    k  = max(1, round(m0 / n * ln 2))

Bit positions use Murmur3 x86-32 twice, the first time with seed 0 and the
second time seeded with the first hash (``h1``, ``h2``); position ``i`` (1..k)
is ``h1 + i * h2`` in 32-bit arithmetic, bit-complemented when negative, modulo
``m``.  Spark's ``hash`` function is Murmur3 with seed 42 that chains each
argument's hash into the next seed, so prefixing the key with an int whose hash
is 0 gives the seed-0 hash, and repeating the key gives the chained one.  This
is the layout of Spark's own ``BloomFilter`` (version 1), computed entirely with
column expressions.

Building explodes each key into its ``k`` positions and ORs bits per word with a
partially-aggregated ``groupBy(word_index)``.  There are two ways to probe:

* Annotating every row (:func:`might_contain`): when the filter's exact size
  (known from ``m``) is at most ``INLINE_LIMIT_BITS``, the words become one
  constant array in the plan, shipped once per stage with the task binary, and
  each row is tested where it is read - no shuffle, no join.
* Probing distinct keys (:func:`probe_keys`, and :func:`might_contain` for
  large filters): each distinct key is exploded into its positions, joined to
  the word table (broadcast when small) and answered by an aggregate per key,
  which is then joined back to the rows.  A key carried by a third of all rows
  is hashed once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace

#: Int whose Murmur3 hash under Spark's seed 42 is 0, so ``hash(SEED_ZERO, x)``
#: is the Murmur3 hash of ``x`` with seed 0.
SEED_ZERO = -1693959553

#: Largest filter (in bytes of words) that is sent whole to every task.
BROADCAST_LIMIT = 256 * 1024 * 1024

#: Largest filter (in bits, 2 MB of words) probed row by row from a constant
#: word array that ships with each stage's task binary; every task holds its
#: own copy of the plan, so larger filters are joined instead.
INLINE_LIMIT_BITS = 1 << 24

KEY_TYPES = ("long", "string")


@dataclass
class BloomFilter:
    """A built filter: its words and everything needed to probe it."""

    words: DataFrame
    num_bits: int
    num_hashes: int
    key_type: str
    items: int

    def table(self) -> DataFrame:
        """Words with ``num_bits`` and ``num_hashes`` on every row."""
        return self.words.select(
            "word_index",
            "word",
            F.lit(self.num_bits).cast("long").alias("num_bits"),
            F.lit(self.num_hashes).cast("int").alias("num_hashes"),
        )


def optimal_size(n: int, p: float) -> tuple[int, int]:
    """``(num_bits, num_hashes)`` for ``n`` items at false-positive rate ``p``."""
    if not 0.0 < p < 1.0:
        raise ValueError("false-positive rate must lie strictly between 0 and 1")
    m0 = math.floor(-n * math.log(p) / (math.log(2) ** 2)) if n > 0 else 0
    if m0 <= 0:
        raise ValueError(f"cannot size a Bloom filter for {n} items")
    m = ((m0 + 63) // 64) * 64
    k = max(1, math.floor(m0 / n * math.log(2) + 0.5))
    return m, k


def key_column(col: Column, key_type: str) -> Column:
    """Normalise a key column: longs are hashed as 64-bit, strings as UTF-8 bytes."""
    if key_type not in KEY_TYPES:
        raise ValueError(f"key type must be one of {KEY_TYPES}")
    return col.cast("long") if key_type == "long" else col.cast("string")


def _hashes(key: Column) -> tuple[Column, Column]:
    seed = F.lit(SEED_ZERO).cast("int")
    return F.hash(seed, key).cast("long"), F.hash(seed, key, key).cast("long")


def _position(h1: Column, h2: Column, i: int, num_bits: int) -> Column:
    """Bit position ``i`` (1-based) from the two hashes of a key."""
    mask = F.lit(0xFFFFFFFF).cast("long")
    combined = (h1 + F.lit(i).cast("long") * h2).bitwiseAND(mask)
    flipped = F.when(combined >= F.lit(2**31), mask - combined).otherwise(combined)
    return flipped % F.lit(num_bits).cast("long")


def bit_positions(key: Column, num_bits: int, num_hashes: int) -> Column:
    """``array<bigint>`` of the ``num_hashes`` bit positions of ``key``.

    The positions are spelled out one by one (``num_hashes`` is small and
    fixed when the filter is sized) rather than built with a lambda, so
    codegen's common-subexpression elimination computes the key and its
    hashes once per row.
    """
    h1, h2 = _hashes(key)
    return F.array(*[_position(h1, h2, i, num_bits) for i in range(1, num_hashes + 1)])


def _bits(key_df: DataFrame, num_bits: int, num_hashes: int) -> DataFrame:
    pos = F.explode(bit_positions(F.col("_key"), num_bits, num_hashes)).alias("pos")
    return key_df.select("_key", pos).select(
        "_key",
        F.shiftright("pos", 6).alias("word_index"),
        F.expr("shiftleft(CAST(1 AS BIGINT), CAST(pos & 63 AS INT))").alias("bit"),
    )


def _keys(df: DataFrame, column: str, key_type: str) -> DataFrame:
    return df.select(key_column(F.col(column), key_type).alias("_key")).where(F.col("_key").isNotNull())


def count_items(df: DataFrame, column: str, key_type: str) -> int:
    """Exact number of distinct non-NULL keys."""
    return _keys(df, column, key_type).distinct().count()


def build(
    df: DataFrame,
    column: str,
    key_type: str,
    fpp: float = 0.03,
    num_bits: int | None = None,
    num_hashes: int | None = None,
) -> BloomFilter:
    """Build a filter over the distinct non-NULL values of ``df[column]``.

    The size comes from the exact item count and ``fpp`` unless ``num_bits``
    and ``num_hashes`` are given (as when two filters must be merged).  The
    words are written once to the shared work folder, so probes reuse them
    without rebuilding.
    """
    spark = df.sparkSession
    keys = _keys(df, column, key_type)
    items = keys.distinct().count()
    if num_bits is None or num_hashes is None:
        num_bits, num_hashes = optimal_size(items, fpp)
    if num_bits % 64:
        raise ValueError("num_bits must be a multiple of 64")
    all_words = spark.range(num_bits // 64).select(
        F.col("id").alias("word_index"), F.lit(0).cast("long").alias("bit")
    )
    words = (
        _bits(keys, num_bits, num_hashes)
        .select("word_index", "bit")
        .unionByName(all_words)
        .groupBy("word_index")
        .agg(F.bit_or("bit").alias("word"))
    )
    words = workspace.materialize(words, "bloom-words")
    return BloomFilter(words, num_bits, num_hashes, key_type, items)


def _words_for_join(bf: BloomFilter, limit: int) -> DataFrame:
    # The filter's size is known exactly from num_bits: 16 bytes per word row.
    words = bf.words.select("word_index", "word")
    return F.broadcast(words) if (bf.num_bits // 64) * 24 <= limit else words


def can_inline(bf: BloomFilter) -> bool:
    """Whether the filter is small enough to be probed row by row from a constant."""
    return bf.num_bits <= INLINE_LIMIT_BITS


def word_array(bf: BloomFilter) -> Column:
    """The filter's words, in order, as one constant ``array<bigint>``.

    The words (``num_bits / 64`` of them, a size known before collecting) are
    read to the driver once and turned into a single folded literal.
    """
    if not can_inline(bf):
        raise ValueError("filter too large to inline; probe it with a join")
    rows = bf.words.select("word_index", "word").collect()
    words = [0] * (bf.num_bits // 64)
    for r in rows:
        words[int(r["word_index"])] = int(r["word"])
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def contains(words: Column, key: Column, bf: BloomFilter) -> Column:
    """Row-wise probe: true when all bits of ``key`` are set in ``words``; false for NULL.

    The key's two hashes are computed once and handed to one lambda as the
    single element of an array, so the bit tests inside it read two fields
    instead of repeating the key's expression (which the optimizer would
    otherwise copy into every test when the probe becomes a pushed-down filter).
    """
    h1, h2 = _hashes(key)
    hashes = F.array(F.struct(h1.alias("h1"), h2.alias("h2")))

    def all_bits(hh: Column) -> Column:
        test = F.lit(True)
        for i in range(1, bf.num_hashes + 1):
            p = _position(hh["h1"], hh["h2"], i, bf.num_bits)
            word = F.element_at(words, F.shiftright(p, 6).cast("int") + F.lit(1))
            test = test & (F.bit_get(word, p.bitwiseAND(F.lit(63)).cast("int")) == F.lit(1))
        return test

    return F.when(key.isNull(), F.lit(False)).otherwise(F.exists(hashes, all_bits))


def probe_keys(bf: BloomFilter, df: DataFrame, column: str, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``(_key, might_contain)`` for each distinct non-NULL key of ``df[column]``.

    The keys' bit positions are joined to the words and the answer is an
    aggregate per key, so a filter on it stays after the de-duplication
    (a row-wise test would be pushed below it and run once per input row).
    """
    keys = _keys(df, column, bf.key_type).distinct()
    bits = _bits(keys, bf.num_bits, bf.num_hashes)
    hit = (F.col("word").bitwiseAND(F.col("bit")) != 0).cast("int")
    return (
        bits.join(_words_for_join(bf, limit), "word_index")
        .groupBy("_key")
        .agg((F.min(hit) == 1).alias("might_contain"))
    )


def might_contain(
    bf: BloomFilter,
    df: DataFrame,
    column: str,
    out: str = "might_contain",
    limit: int = BROADCAST_LIMIT,
    row_wise: bool | None = None,
) -> DataFrame:
    """``df`` with a boolean ``out`` column: true when all bits of the key are set.

    NULL keys answer false.  Rows with the same key get the same answer.
    By default small filters are tested row by row where the rows are read
    (no shuffle), large ones through a join on the distinct keys.  Pass
    ``row_wise=False`` when ``df`` is already one row per key and will be
    filtered on the answer: a row-wise test would be pushed below the
    aggregation and run once per input row instead of once per key.
    """
    if row_wise is None:
        row_wise = can_inline(bf)
    if row_wise:
        return df.withColumn(out, contains(word_array(bf), key_column(F.col(column), bf.key_type), bf))
    answers = probe_keys(bf, df, column, limit)
    key = key_column(F.col(column), bf.key_type)
    joined = df.join(answers, key == answers["_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(F.col("might_contain"), F.lit(False)).alias(out))


def merge(a: BloomFilter, b: BloomFilter) -> BloomFilter:
    """OR two filters of equal size and hash count into one answering for both."""
    if (a.num_bits, a.num_hashes) != (b.num_bits, b.num_hashes):
        raise ValueError("only filters with equal num_bits and num_hashes can be merged")
    words = (
        a.words.select("word_index", "word")
        .unionByName(b.words.select("word_index", "word"))
        .groupBy("word_index")
        .agg(F.bit_or("word").alias("word"))
    )
    key_type = a.key_type if a.key_type == b.key_type else "mixed"
    return BloomFilter(words, a.num_bits, a.num_hashes, key_type, a.items + b.items)


def bits_set(bf: BloomFilter) -> int:
    """Number of set bits over all words."""
    total = bf.words.agg(F.sum(F.bit_count("word")).alias("b")).first()["b"]
    return int(total or 0)


def audit(bf: BloomFilter, probes: DataFrame, column: str) -> DataFrame:
    """One row: size, fill and measured false-positive rate over ``probes``.

    ``probes`` must hold keys that are not items of the filter; each distinct
    key counts once.
    """
    spark = probes.sparkSession
    answers = probe_keys(bf, probes, column)
    measured = answers.agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if("might_contain").alias("false_positives"),
    ).first()
    set_bits = bits_set(bf)
    n_probes = int(measured["probes"])
    fps = int(measured["false_positives"] or 0)
    row = [
        (
            bf.num_bits,
            bf.num_hashes,
            bf.items,
            set_bits,
            set_bits / bf.num_bits,
            n_probes,
            fps,
            (fps / n_probes) if n_probes else None,
        )
    ]
    schema = (
        "num_bits bigint, num_hashes int, items bigint, bits_set bigint, fill_ratio double, "
        "probes bigint, false_positives bigint, fp_rate double"
    )
    return spark.createDataFrame(row, schema)


def save(bf: BloomFilter, folder: str) -> None:
    """Write the filter with its bit count, hash count, key type and item count."""
    bf.table().withColumn("key_type", F.lit(bf.key_type)).withColumn(
        "items", F.lit(bf.items).cast("long")
    ).write.mode("overwrite").parquet(folder)


def load(spark: SparkSession, folder: str) -> BloomFilter:
    """Read a filter written by :func:`save`."""
    table = spark.read.parquet(folder)
    meta = table.select("num_bits", "num_hashes", "key_type", "items").first()
    return BloomFilter(
        table.select("word_index", "word"),
        int(meta["num_bits"]),
        int(meta["num_hashes"]),
        meta["key_type"],
        int(meta["items"]),
    )
