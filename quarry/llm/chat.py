"""Render conversations as training texts, once from each speaker's seat.

For every participant the dialogue is written out with that speaker as the
assistant and all others as named users.  Only the assistant's turns are
trained on; their places in the text are returned as spans.

A conversation is rendered in parts of ``PART_TURNS`` turns, so even one that
never ends is spread over many rows.  Most conversations have a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Turn numbers that one part spans.
PART_TURNS = 64
#: Speakers that set the scene and never become the assistant.
NARRATORS = ("system",)
END = "<|end|>\n"


def header(role: Column, seat: Column) -> Column:
    """The line that opens a turn, as seen from ``seat``."""
    named = F.concat(F.lit("<|user:"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))
    return (
        F.when(role == seat, F.lit("<|assistant|>\n"))
        .when(role.isin(*NARRATORS), F.concat(F.lit("<|"), role, F.lit("|>\n")))
        .otherwise(named)
    )


def rotate_seats(turns: DataFrame) -> DataFrame:
    """One training text per conversation, participant and part.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, seat (the role that plays the assistant), part, n_turns,
    text and spans: (start, stop) character offsets of what the assistant says,
    its end marker included.

    Turns follow each other by number; equal numbers by role and text.  A row
    that occurs twice is one turn.  NULL text is an empty turn, NULL roles speak
    as the user ``unknown`` and get no seat, and NULL turn numbers come first.
    Markers that a text contains are broken up, so no turn can pose as another.
    A conversation in which only narrators speak gives no row.
    """
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    said = turns.select("conv_id", "turn", "role", plain.alias("text")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).cast("long")
    parts = said.groupBy("conv_id", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    seats = turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*NARRATORS))
    seats = seats.select(F.col("conv_id").alias("_conv"), F.col("role").alias("seat")).distinct()
    seated = parts.join(seats, F.col("conv_id").eqNullSafe(F.col("_conv")))

    opened = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == F.col("seat")).alias("own"),
            header(t["role"], F.col("seat")).alias("header"),
            F.concat(t["text"], F.lit(END)).alias("body"),
        ),
    )
    spoken = seated.withColumn("pieces", opened)
    texts = F.transform("pieces", lambda p: F.concat(p["header"], p["body"]))
    spans = F.transform(
        "pieces",
        lambda p, i: F.struct(
            F.aggregate(F.slice("pieces", 1, i), F.length(p["header"]), lambda n, q: n + F.length(q["header"]) + F.length(q["body"])).alias("start"),
            F.length(p["body"]).alias("length"),
            p["own"].alias("own"),
        ),
    )
    own = F.transform(
        F.filter(spans, lambda s: F.coalesce(s["own"], F.lit(False))),
        lambda s: F.struct(s["start"].alias("start"), (s["start"] + s["length"]).alias("stop")),
    )
    return spoken.select(
        "conv_id", "seat", "part", F.size("turns").alias("n_turns"), F.array_join(texts, "").alias("text"), own.alias("spans")
    )


def seat_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the seat of each of its participants."""
    return rotate_seats(read_table(spark, data_dir, "conversations"))
