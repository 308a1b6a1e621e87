"""Identify the language of texts from words first and character runs second.

The model holds log frequencies per language for common words and for character
runs of one to five letters.  A known word scores with its own frequencies.  An
unseen word is cut into the longest known runs, from the left, and scores with
theirs; so even words that no one has written before point to a language.

The model is trained on a bounded number of labelled documents per language and
has a bounded number of entries, so it can be sent to every task.  Counting runs
in Spark; prediction is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm.arrow_rows import slices
from quarry.sources.tables import read_table

#: Labelled documents per language that the model is trained on, at most about.
TRAINING_DOCS = 5_000
#: Words and character runs per language that the model keeps.
MODEL_WORDS = 50_000
MODEL_RUNS = 50_000
LONGEST_RUN = 5
#: Unseen words whose scores a worker remembers before it starts afresh.
MAX_WORDS = 500_000
#: Share of a language's words that is kept for words outside the model.
UNSEEN = 0.5
UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class Model:
    """Log frequencies: one row per word or run, one column per language."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    scores: np.ndarray
    seen: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.seen = dict(self.words)
        self.table, self.used = self.scores.copy(), len(self.scores)

    def back_off(self, word: str) -> np.ndarray:
        """Scores of an unseen word: the mean of the longest known runs that cover it."""
        marked, found, start = f" {word} ", [], 0
        while start < len(marked):
            for length in range(min(LONGEST_RUN, len(marked) - start), 0, -1):
                row = self.runs.get(marked[start : start + length])
                if row is not None:
                    found.append(self.scores[row])
                    break
            start += length
        if not found:
            return np.zeros(len(self.languages))
        return np.mean(found, axis=0)

    def row(self, word: str) -> int:
        """The row of ``table`` with the scores of a word, made on first sight."""
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = self.back_off(word)
        self.seen[word] = self.used
        self.used += 1
        return self.used - 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its probability by the mean score of the words."""
        counts = Counter(_LETTERS.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.seen) > len(self.words) + MAX_WORDS:
            self.__post_init__()
        rows = [self.seen[w] if w in self.seen else self.row(w) for w in counts]
        total = np.fromiter(counts.values(), float, len(counts)) @ self.table[rows]
        chances = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of doc_id."""
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs")).withColumnRenamed("lang", "_lang")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < per_language / F.col("docs")
    return labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(share).select("lang", "text")


def train(labelled: DataFrame, per_language: int = TRAINING_DOCS) -> Model:
    """Count words and character runs of labelled documents (``doc_id``, ``text``, ``lang``).

    Rows without text or label are left out.  Without any labelled text the
    model knows no language and every prediction is undetermined.
    """
    sample = training_sample(labelled.where("lang is not null and text is not null"), per_language)
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = sample.select("lang", found.alias("unit")).groupBy("lang", "unit").agg(F.count("*").alias("n"))
    counts = workspace.materialize(counts, "language-words")
    marked = F.concat(F.lit(" "), "unit", F.lit(" "))
    lengths = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_RUN))).alias("length")
    cut = counts.select("lang", "n", marked.alias("word"), lengths).where(F.length("word") >= F.col("length"))
    starts = F.explode(F.sequence(F.lit(1), F.length("word") - F.col("length") + 1))
    placed = cut.select("lang", "n", "word", "length", starts.alias("start"))
    runs = placed.groupBy("lang", F.substring("word", F.col("start"), F.col("length")).alias("unit")).agg(F.sum("n").alias("n"))

    def most_common(units: DataFrame, limit: int) -> DataFrame:
        order = Window.partitionBy("lang").orderBy(F.desc("n"), "unit")
        return units.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit).drop("place")

    tables = [most_common(counts, MODEL_WORDS).toPandas(), most_common(runs, MODEL_RUNS).toPandas()]
    languages = sorted(set(tables[0]["lang"]))
    column = {language: i for i, language in enumerate(languages)}
    scores, places = [], []
    for table in tables:
        units = {unit: i for i, unit in enumerate(sorted(set(table["unit"])))}
        n = np.zeros((len(units), len(languages)))
        n[table["unit"].map(units).to_numpy(int), table["lang"].map(column).to_numpy(int)] = table["n"]
        scores.append(np.log((n + UNSEEN) / (n.sum(axis=0) + UNSEEN * max(1, len(units)))))
        places.append(units)
    first_run = len(places[0])
    runs_at = {unit: i + first_run for unit, i in places[1].items()}
    return Model(languages, places[0], runs_at, np.concatenate(scores) if languages else np.zeros((1, 0)))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of every whole text.

    Adds ``lang_pred`` and ``score`` (0 to 1) to the columns of ``docs`` other
    than text.  A text that is NULL or has no letter is ``und`` with score 0.
    """
    kept = [name for name in docs.columns if name not in ("text", "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [shared.value.predict(text) for text in part.column("text").to_pylist()]
                columns = {name: part.column(name) for name in kept}
                columns["lang_pred"] = pa.array([language for language, _ in found], pa.string())
                columns["score"] = pa.array([score for _, score in found], pa.float64())
                yield pa.RecordBatch.from_pydict(columns)

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.select(*kept, "text").mapInArrow(run, schema)


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model that has not seen a quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
