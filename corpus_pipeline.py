"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept.  A stage's result is
written to shared storage and read again, so a stage can be repeated on its own
and a lost executor costs no more than the stage that was running.

    from corpus_pipeline import run
    tokens = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.llm import bpe, lines, mixing, near_copies, quality
from quarry.sources.tables import read_table

#: Similarity from which two documents are near copies, in hundredths.
LEAST_COPY_PERCENT = 80


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are usual for their language and source."""
    return quality.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; lengths follow the text."""
    cleaned = lines.dedup_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return near_copies.drop_near_copies(docs, least_percent=LEAST_COPY_PERCENT)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that each source reaches its target; some appear several times."""
    return mixing.draw_mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their text and the text decoded from them."""
    return bpe.encode_texts(docs, decode=True)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_shared_lines),
    ("near-copy dedup", without_near_copies),
    ("source mix", mixed_by_weight),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = workspace.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
