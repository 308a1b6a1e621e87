"""Mix sources to target weights with Sainte-Lague apportionment.

Every source gets a target number of words from its weight.  The words are
handed out in blocks of equal length: the sources compete for blocks with the
quotients ``target / 1, target / 3, target / 5, ...`` and the highest quotients
win.  A source's blocks are apportioned the same way among its shards, so each
shard has an integer quota.  Within a shard the documents stand in a seeded
random order, and the shard's quota of blocks is read from that order, starting
again from the front when the shard is used up.

Only sizes are ranked and summed, never texts.  A source is split into about as
many shards as the square root of its documents, so neither a shard nor the
list of shards grows into one large task when a single source holds most rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm import words
from quarry.sources.tables import read_table

#: How often one document may be repeated.
MAX_EPOCHS = 3
#: Words in a block at most; small corpora use shorter blocks.
MAX_BLOCK_WORDS = 2048
#: Blocks that the smallest target is worth at least, as far as words allow.
MIN_BLOCKS = 500


def rising_weights(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the source names."""
    return rank % 3 + 1


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], max_epochs: int) -> DataFrame:
    """One row per source: its rank by name (NULL last), size and target in words.

    The targets share the words of all sources by weight.  No target exceeds
    ``max_epochs`` times its source; what a source cannot take is shared among
    the others by weight again.  With the sources in the order in which they
    fill up, the final share per unit of weight is the largest of the shares
    that follow each filled source, so no iteration is needed.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    ranked = totals.withColumn("source_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighed = ranked.withColumn("weight", weight(F.col("source_rank")).cast("double")).withColumn(
        "cap", (F.col("source_size") * max_epochs).cast("double")
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    shares = weighed.withColumn("share", left / F.sum("weight").over(onwards))
    target = F.least("cap", F.max("share").over(everything) * F.col("weight"))
    return shares.select("source", "source_rank", "docs", "source_size", target.alias("target"))


def apportion(parties: DataFrame, within: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Add ``won``: the share of ``seats`` that each party wins by Sainte-Lague.

    Rows with equal ``within`` columns compete for the same seats.  Rounding
    ``votes * (seats -/+ parties / 2) / all votes`` bounds what a party can win
    from below and above, so only about two quotients per party are ranked
    however many seats there are.  Ties go to the lower ``party``.
    """
    group = Window.partitionBy(*within)
    total, n = F.sum(votes).over(group), F.count("*").over(group)

    def bound(shift: Column) -> Column:
        return F.coalesce(F.floor(F.col(votes) * (F.col(seats) + shift) / F.nullif(total, F.lit(0)) + 0.5), F.lit(0))

    bounded = parties.withColumns(
        {"_sure": F.greatest(F.lit(0), bound(-n / 2) - 1), "_most": F.greatest(F.lit(0), bound(n / 2) + 1)}
    ).withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    rivals = bounded.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest("_most", F.col("_sure") + 1))))
    order = Window.partitionBy(*within).orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") - 1)), party)
    placed = rivals.withColumn("_wins", (F.row_number().over(order) <= F.col("_open")) & (F.col(votes) > 0))
    keys = list(dict.fromkeys([*within, party]))
    others = [F.first(c).alias(c) for c in parties.columns if c not in keys]
    won = (F.first("_sure") + F.sum(F.col("_wins").cast("long"))).cast("long")
    return placed.groupBy(*keys).agg(*others, won.alias("won"))


def mix_sources(
    docs: DataFrame,
    weight: Callable[[Column], Column] = rising_weights,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per input row: doc_id, size (words), source,
    source_size, target (of the source) and taken (words, repeats counted, at
    most ``max_epochs`` times the size).  A NULL or empty text has size 0 and
    gives nothing; documents without a source form a source of their own; equal
    rows are mixed as separate documents; an empty table gives an empty result.
    Reruns with the same seed agree.
    """
    sizes = workspace.materialize(
        docs.select("doc_id", "source", words.count_words(F.col("text")).alias("size")), "mix-sizes"
    )
    targets = source_targets(sizes, weight, max_epochs)
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.least(F.lit(MAX_BLOCK_WORDS), F.greatest(F.lit(1), F.floor(smallest / MIN_BLOCKS))).cast("long")
    blocks = targets.withColumn("block", F.coalesce(block, F.lit(1).cast("long"))).withColumn(
        "blocks", F.round(F.sum("target").over(everything) / F.col("block")).cast("long")
    )
    quotas = apportion(blocks, [], "source_rank", "target", "blocks").withColumn(
        "shards", F.ceil(F.sqrt("docs")).cast("int")
    )
    sources = workspace.materialize(quotas.drop("blocks").withColumnRenamed("won", "quota"), "mix-sources")

    named = sources.withColumnRenamed("source", "_name")
    dealt = sizes.join(named, sizes["source"].eqNullSafe(named["_name"])).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))
    )
    cells = dealt.groupBy("source_rank", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("quota").alias("quota"), F.first("block").alias("block")
    )
    read = F.least(F.col("won") * F.col("block"), F.col("shard_size") * max_epochs)
    shares = apportion(cells, ["source_rank"], "shard", "shard_size", "quota").select(
        "source_rank", "shard", "shard_size", read.alias("words_read")
    )
    order = Window.partitionBy("source_rank", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    position = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = dealt.withColumn("position", position).join(shares, ["source_rank", "shard"])
    rounds = F.coalesce(F.expr("words_read div nullif(shard_size, 0)"), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words_read") - rounds * F.col("shard_size") - F.col("position")))
    taken = (rounds * F.col("size") + last).cast("long")
    return placed.select("doc_id", "size", "source", "source_size", "target", taken.alias("taken"))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document appears once for each time that the mix reads it whole, the last
    reading counting when it covers at least half of the words.  Documents that
    the mix does not read are left out.  If a doc_id occurs on several rows,
    they share one decision.
    """
    times = F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    chosen = mix_sources(docs, **options).groupBy("doc_id").agg(F.max(times).alias("_times"))
    repeated = docs.join(chosen.where("_times > 0"), "doc_id").withColumn(
        "_times", F.explode(F.sequence(F.lit(1), F.col("_times")))
    )
    return repeated.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, the sources weighing 1, 2, 3 and so on in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))
