"""Quality rules whose thresholds adapt to each language and source.

The rules compare ratios of a document, such as symbols per word or the share
of upper-case letters, with what is usual for its language and source.  What is
usual comes from quantile sketches: one per language and source, which merge
into one per language.  A source with few documents takes the thresholds of its
language, and a language with few documents has wider ones, but never those of
other languages: words between blanks are several times longer in Chinese or Thai
than in English.  A document is rejected when a ratio lies far outside the middle
half of its group.

All measures are column expressions over one row, so texts are never shuffled.
The sketches hold a few thousand values each and merge before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm import words
from quarry.sources.tables import read_table

#: Words in the windows whose repetition within a text counts.
WINDOW = 5
#: A source needs this many documents for thresholds of its own, and a language
#: for thresholds that are not widened.
MIN_GROUP = 200
#: Accuracy parameter of the sketches (values kept per level).
SKETCH_K = 400
#: Distances from the quartiles, in interquartile ranges, that are still usual.
REACH = 3.0


@dataclass(frozen=True)
class Rule:
    """A ratio, the least distance from the quartiles that can reject a
    document, and whether low values reject too.

    ``by_script`` marks a ratio whose scale depends on the script, so that its
    least distance says little about a language with few documents.
    """

    name: str
    ratio: Column | str
    slack: float
    two_sided: bool = False
    by_script: bool = False


def rules() -> list[Rule]:
    """The ratios under test.  The slack keeps documents whose group hardly varies."""
    per_word = F.greatest("n_words", F.lit(1))
    per_char = F.greatest("word_chars", F.lit(1))
    return [
        Rule("word_length", F.col("word_chars") / per_word, 5.0, two_sided=True, by_script=True),
        Rule("symbols", F.col("n_symbols") / per_word, 0.2),
        Rule("capitals", F.col("n_capitals") / per_char, 0.25),
        Rule("repeated_lines", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.5),
    ]


def _shifted(column: str, by: int) -> Column:
    return F.slice(column, by + 1, F.greatest(F.size(column) - by, F.lit(0)))


def _paired_keys(left: str, right: str, by: int) -> Column:
    """Hash each element of ``left`` with the element of ``right`` that is ``by`` places on."""
    keys = F.zip_with(left, _shifted(right, by), lambda a, b: F.xxhash64(a, b))
    return F.slice(keys, 1, F.greatest(F.size(right) - by, F.lit(0)))


def repeated_words(window_keys: Column) -> Column:
    """Words covered by windows that occur more than once, from the windows' hashes.

    Sorting (hash, position) puts equal windows side by side.  The positions of
    those with an equal neighbour, in order, cover ``WINDOW`` words each, less
    the overlap with the next one.
    """
    ordered = F.array_sort(F.transform(window_keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    paired = F.transform(
        F.array(ordered),
        lambda rows: F.filter(
            rows,
            lambda row, i: F.coalesce(row["key"] == F.get(rows, i - 1)["key"], F.lit(False))
            | F.coalesce(row["key"] == F.get(rows, i + 1)["key"], F.lit(False)),
        ),
    )
    starts = F.array_sort(F.transform(F.get(paired, F.lit(0)), lambda row: row["at"]))
    covered = F.transform(
        F.array(starts),
        lambda at: F.aggregate(
            F.transform(at, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - start, F.lit(WINDOW)))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )
    return F.get(covered, F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use.

    NULL text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))

    def count_of(kept: str) -> Column:
        return F.length(F.regexp_replace(text, kept, "")).cast("long")

    spoken = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(words.WORD_PATTERN))
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        words.words(F.col("text")).alias("words"),
        count_of(r"[^#*$%&|<>]+").alias("n_symbols"),
        count_of(r"[^\p{Lu}]+").alias("n_capitals"),
        spoken.alias("lines"),
    )
    counted = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _paired_keys("words", "words", 1).alias("twos"),
    ).drop("lines")
    # Hashes of two words make those of four.  Only a text that repeats four
    # words in a row can repeat five, so few texts need the sorting below.
    fours = counted.withColumn("fours", _paired_keys("twos", "twos", 2)).drop("twos")
    repeating = F.size(F.array_distinct("fours")) < F.size("fours")
    windows = fours.withColumn("windows", F.when(repeating, _paired_keys("fours", "words", 4))).drop("fours", "words")
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows")))
    return windows.withColumn("n_repeat_words", F.coalesce(repeats, F.lit(0).cast("long"))).drop("windows")


def group_thresholds(measured: DataFrame, tests: list[Rule]) -> DataFrame:
    """Lower and upper threshold of each rule per (lang, source).

    The sketches of a language's sources merge into the language's sketch, which
    serves the sources with fewer than ``MIN_GROUP`` documents.  Quartiles of n
    documents are uncertain in proportion to 1 / sqrt(n), so a language with fewer
    than ``MIN_GROUP`` has its thresholds moved outwards by that measure.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("docs"),
        *[F.kll_sketch_agg_double(rule.ratio.cast("double"), F.lit(SKETCH_K)).alias(rule.name) for rule in tests],
    )
    sketches = workspace.materialize(sketches, "quality-sketches")
    merged = [F.kll_merge_agg_double(rule.name).alias(rule.name) for rule in tests]
    by_lang = sketches.groupBy("lang").agg(F.sum("docs").alias("docs"), *merged)

    def fences(level: DataFrame, name: str) -> DataFrame:
        columns = []
        wider = F.greatest(F.lit(1.0), F.sqrt(MIN_GROUP / F.col("docs")))
        for rule in tests:
            low, high = (F.kll_sketch_get_quantile_double(rule.name, F.lit(q)) for q in (0.25, 0.75))
            slack = rule.slack * wider if rule.by_script else F.lit(rule.slack)
            reach = F.greatest(REACH * (high - low) * wider, slack)
            columns += [(low - reach).alias(f"{rule.name}_low"), (high + reach).alias(f"{rule.name}_high")]
        return level.select(*[c for c in ("lang", "source") if c in level.columns], "docs", F.struct(*columns).alias(name))

    own = fences(sketches, "own")
    lang = fences(by_lang, "of_lang").withColumnRenamed("lang", "_lang").drop("docs")
    both = own.join(lang, F.col("lang").eqNullSafe(F.col("_lang")))
    fence = F.when(F.col("docs") >= MIN_GROUP, F.col("own")).otherwise(F.col("of_lang"))
    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), fence.alias("fence"))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each document.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed and kept.  ``base_failed`` marks
    texts of fewer than ten words and texts of which more than a fifth of the
    words repeat; they take no part in the thresholds.  The others are kept
    unless a ratio lies outside the thresholds of their language and source; those
    of other languages never count.
    NULL and empty texts fail; NULL languages and sources are groups of their
    own; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = workspace.materialize(measure(docs).withColumn("base_failed", failed), "quality-measures")
    tests = rules()
    fences = group_thresholds(measured.where("not base_failed"), tests)
    usual = F.lit(True)
    for rule in tests:
        usual &= rule.ratio <= F.col(f"fence.{rule.name}_high")
        if rule.two_sided:
            usual &= rule.ratio >= F.col(f"fence.{rule.name}_low")
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    judged = measured.join(fences, same_group, "left")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Where several rows share a doc_id, one good row keeps them all.
    """
    kept = judge(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return judge(read_table(spark, data_dir, "documents"))
