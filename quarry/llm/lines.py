"""Drop lines that many documents share, with levelled runs of line hashes.

The index of known lines is a set of runs.  A run is a table with one row per
line key: its hash, how many documents hold it and the largest of their ids,
sorted by hash.  Each batch of documents adds one run on level 0.  When a level
has ``FANOUT`` runs they are merged into one run of the next level, so a batch
costs a merge of a few runs and not a rewrite of the whole index.  Lines are
dropped by joining the hashes of a batch against the runs.

Keys travel as 64-bit hashes, about 20 bytes a line instead of its text.  A
line that half of all documents share is counted on the map side first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm import words
from quarry.sources.tables import read_table

#: Runs on a level that are merged into one run of the next level.
FANOUT = 4
#: Batches that one call over a whole table makes.
BATCHES = 4


@dataclass
class LineRuns:
    """Levelled runs of line hashes: ``levels[i]`` holds the runs of level i."""

    levels: list[list[DataFrame]] = field(default_factory=list)

    def add(self, line_keys: DataFrame) -> None:
        """Add the keys (``doc_id``, ``key``) of one batch as a run and compact."""
        # Counting (key, document) first makes a line's repeats in a document count once.
        once = line_keys.select("key", "doc_id").distinct()
        self._push(0, once.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc")))

    def _push(self, level: int, run: DataFrame) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(workspace.materialize(run.sortWithinPartitions("key"), "line-runs"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._push(level + 1, merge_runs(full))

    def common(self, min_docs: int) -> DataFrame | None:
        """Keys found in at least ``min_docs`` documents of all batches."""
        runs = [run for level in self.levels for run in level]
        return merge_runs(runs).where(F.col("docs") >= min_docs) if runs else None


def merge_runs(runs: list[DataFrame]) -> DataFrame:
    """One run with the summed counts of ``runs``, whose documents differ."""
    if len(runs) == 1:
        return runs[0]
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.unionByName(run)
    return rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line_no, key) of each line whose key has ``min_chars`` characters.

    The key is the hash of the line without blanks at its ends and with A-Z
    lower-cased.
    """
    split = docs.select("doc_id", F.posexplode(words.lines(F.col("text"))).alias("line_no", "line"))
    stripped = split.select("doc_id", "line_no", F.btrim("line", F.lit(words.BLANKS)).alias("line"))
    long_enough = stripped.where(F.length("line") >= min_chars)
    return long_enough.select("doc_id", "line_no", F.xxhash64(words.lower_ascii(F.col("line"))).alias("key"))


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = BATCHES) -> DataFrame:
    """``docs`` with a cleaned ``text``, plus ``n_lines`` and ``n_dropped``.

    A line key of at least ``min_chars`` characters that at least ``min_docs``
    documents hold loses all its lines, except in the document with the largest
    id.  The other lines stay as they are, joined by line feeds.  NULL text
    counts as one empty line and stays NULL; doc_id identifies a document, so
    repeated rows count once and are all cleaned alike; other columns are
    carried along.  Input columns named n_lines or n_dropped are replaced.
    """
    keys = workspace.materialize(
        line_keys(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line-keys"
    )
    runs = LineRuns()
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    common = workspace.materialize(runs.common(min_docs), "line-common")
    known = keys.join(common, "key").where(F.col("doc_id") < F.col("last_doc"))
    gone = known.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))

    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*own).join(gone, F.col("doc_id") == F.col("_doc"), "left")
    marked = marked.withColumn("_lines", words.lines(F.col("text")))
    split = F.col("_lines")
    n_dropped = F.coalesce(F.size("_gone"), F.lit(0)).cast("long")
    staying = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
    kept_lines = F.array_join(F.transform(staying, lambda i: F.get("_lines", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept_lines)
    return marked.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in own],
        F.size(split).cast("long").alias("n_lines"),
        n_dropped.alias("n_dropped"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all documents of shared lines; the kept text is returned as a digest."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
