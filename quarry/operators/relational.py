"""Joins, grouped totals, ordering and top-n as plain DataFrame operators.

Design notes for large inputs:

* A side is broadcast only after its size has been measured (``measure_bytes``)
  and found below a limit; otherwise the join is left to the planner, where
  adaptive execution can still turn it into a broadcast at run time and splits
  skewed partitions of sort-merge joins.
* Rows whose join key is NULL can never match.  In outer and anti joins they
  would all hash to one shuffle partition, so they are routed around the join
  and added back with a union instead.
* Grouped totals over a fact table are pre-aggregated on the join key before
  they meet the dimension, so a hot key is collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import workspace

#: Default ceiling for an explicit broadcast, in bytes of in-memory rows.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.DateType,
    T.FloatType,
    T.LongType,
    T.DoubleType,
    T.TimestampType,
    T.TimestampNTZType,
)


def _field_bytes(field: T.StructField) -> Column:
    dtype = field.dataType
    if isinstance(dtype, _FIXED_WIDTH):
        return F.lit(8)
    name = F.col(f"`{field.name}`")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.lit(8) + F.coalesce(F.octet_length(name), F.lit(0))
    # Nested values: size of their JSON text is a safe over-estimate.
    return F.lit(8) + F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0))


def measure_bytes(df: DataFrame) -> int:
    """Exact in-memory size of ``df``'s rows (8 bytes per field plus variable
    data, as in Spark's row format), measured with one aggregate pass."""
    if not df.schema.fields:
        return 0
    per_row = F.lit(8)
    for field in df.schema.fields:
        per_row = per_row + _field_bytes(field)
    total = df.agg(F.sum(per_row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> tuple[DataFrame, bool]:
    """Return ``(F.broadcast(df), True)`` when ``df`` measures at most ``limit``
    bytes, else ``(df, False)`` so the planner picks a shuffle join."""
    if measure_bytes(df) <= limit:
        return F.broadcast(df), True
    return df, False


def rename_right(right: DataFrame, key: str, right_key: str) -> DataFrame:
    """Rename the right side's key so that both key columns survive a join."""
    return right.withColumnRenamed(key, right_key)


def inner_join_keep_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_key: str,
    broadcast_right: bool = False,
    limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Inner equi-join keeping the left key and the right key (renamed).

    With ``broadcast_right`` the right side is sent whole to every task after a
    size check; beyond the limit the join falls back to a shuffle join.
    """
    r = rename_right(right, key, right_key)
    if broadcast_right:
        r, _ = broadcast_if_small(r, limit)
    return left.join(r, left[key] == r[right_key], "inner")


def full_join_keep_keys(
    left: DataFrame, right: DataFrame, key: str, right_key: str, limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Full outer equi-join keeping both key columns; NULL keys never match.

    Planned as a left outer join (which broadcast and adaptive skew splitting
    both support, unlike a full outer sort-merge join) plus the right rows
    whose key no left row has, padded with NULLs.  Left rows with a NULL key
    bypass the shuffle.
    """
    r = rename_right(right, key, right_key)
    cols = left.columns + r.columns
    r_side, _ = broadcast_if_small(r, limit)
    matched_or_left = left.where(F.col(key).isNotNull()).join(r_side, F.col(key) == F.col(right_key), "left_outer")
    null_left = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in r.schema.fields]
    )
    left_keys = left.select(F.col(key).alias(right_key)).where(F.col(right_key).isNotNull()).distinct()
    right_only = r.join(left_keys, right_key, "left_anti").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields], *r.columns
    )
    return matched_or_left.select(*cols).unionByName(null_left).unionByName(right_only)


def anti_join(
    left: DataFrame, right: DataFrame, key: str, measure_right: bool = False, limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Left rows whose ``key`` matches no right row (NOT EXISTS semantics).

    NULL-key rows always survive and are routed around the shuffle.  The right
    side is reduced to its distinct keys; with ``measure_right`` (for a base
    table that is cheap to scan) it is broadcast when it measures small,
    otherwise adaptive execution decides once the distinct keys are known.
    """
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    if measure_right:
        keys, _ = broadcast_if_small(keys, limit)
    matched_side = left.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*left.columns)
    return matched_side.unionByName(left.where(F.col(key).isNull()))


def semi_join(left: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Left rows whose ``key`` occurs among the right keys (EXISTS semantics)."""
    keys = right_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return left.join(keys, key, "left_semi").select(*left.columns)


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` and sort by it.

    Meant for small results (one row per group of a report, or a top-n list):
    the ranking window has no partition key.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).orderBy(name)


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based rank.

    ``orderBy`` + ``limit`` plans as a top-k (``TakeOrderedAndProject``) with no
    full sort; only the ``n`` survivors are ranked.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    return rank_rows(df.orderBy(*order).limit(n), order, name)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..N in the global ``order`` without a single-partition window.

    Rows are range-partitioned on the order and sorted within each partition,
    so partition ``p`` holds the ``p``-th slice of the order.  Each row's
    position inside its partition comes from ``monotonically_increasing_id``
    (partition id in the upper bits, row index in the lower 33).  The numbered
    rows are written once to the shared work folder - range boundaries come
    from sampling, so a second evaluation could cut the partitions differently
    - and the partitions' row counts (one small row per partition) give the
    offsets, which are broadcast back.  Rows tied on the whole order get
    consecutive numbers in no particular order.

    Without ``partitions`` the range partitions are sized by adaptive
    execution (it only merges neighbouring ranges, so the order holds).
    """
    low_bits = (1 << 33) - 1
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    numbered = workspace.materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), "global-rank")
    part = F.shiftright("_id", 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_id").bitwiseAND(F.lit(low_bits)) + 1
    return ranked.withColumn(name, position.cast("long")).drop("_id", "_part", "_offset")


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct value combinations; NULL counts as a value."""
    return df.select(*columns).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))
