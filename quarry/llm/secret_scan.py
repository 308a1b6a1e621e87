"""Find passwords, keys and other secrets in texts.

Three patterns find secrets with a known look: values assigned to names such as
``password``, access keys, and long hexadecimal strings.  Other secrets are random
strings, and those give themselves away by how they are tokenized: a vocabulary
learned from text covers ordinary words with few tokens, but needs one for every
character or two of a random string.  So each long run of letters and digits
is measured in characters per token.  Digests of known lengths and identifiers
(numbers, dates, UUIDs, names made of words) are set aside before that.

Texts stay in the task that reads them; nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_rows import slices, with_columns
from quarry.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: How this vocabulary cuts texts into words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Names of secrets and what is assigned to them; A-Z count as a-z in the names.
ASSIGNED = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
LEAST_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of spans; spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "random")

#: Runs that may be random strings.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hexadecimal digits of MD5, SHA-1 and the SHA-2 digests.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Numbers and words in one case or with a capital, joined by marks: dates, names, paths.
NAME = re.compile(r"[+/_=-]*(?:(?:[0-9]+|[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+|$))+")
#: A string is random if it has at most this many characters per token.
MOST_CHARS_PER_TOKEN = 2.0
#: Characters of a string that are tokenized at a time.
PIECE = 1000

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once in each Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of secrets with a known look, by start."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def is_identifier(run: str) -> bool:
    """Whether a run is a digest of a known length, a UUID, a number or made of words."""
    return any(kind.fullmatch(run) for kind in (DIGEST, UUID, NAME))


def chars_per_token(run: str, vocabulary: tiktoken.Encoding) -> float:
    """Characters of ``run`` for each token that the vocabulary needs for it."""
    pieces = [run[i : i + PIECE] for i in range(0, len(run), PIECE)]
    return len(run) / sum(len(vocabulary.encode_ordinary(piece)) for piece in pieces)


def secret_spans(text: str, vocabulary: tiktoken.Encoding, most: float = MOST_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """All spans of secrets in a text: known ones, and random strings that overlap none of them."""
    known = known_spans(text)
    found, at = list(known), 0
    for run in CANDIDATE.finditer(text):
        start, stop = run.span()
        while at < len(known) and known[at][2] <= start:
            at += 1
        covered = at < len(known) and known[at][1] < stop
        if not covered and not is_identifier(run[0]) and chars_per_token(run[0], vocabulary) <= most:
            found.append(("random", start, stop))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def find_secrets(docs: DataFrame, ranks_path: str | None = None, most_chars_per_token: float = MOST_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with the spans of secrets in ``text``, in the column ``secrets``.

    A span has its kind (assign, access, hex or random), its start and its end, which
    lies behind it, both in code points.  Spans are sorted by start; those of one
    kind never overlap.  NULL and empty texts have none.  All rows and columns are
    kept, repeated rows too; a column named secrets is replaced.  Long texts are
    searched as a whole.  An empty table gives an empty result.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [secret_spans(text or "", vocabulary, most_chars_per_token) for text in part.column("text").to_pylist()]
                yield with_columns(part, secrets=pa.array(spans, _ARROW_SPANS))

    kept = [field for field in docs.schema if field.name != "secrets"]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("secrets", SPANS)]))


def listed(spans: Column) -> Column:
    """Spans as one text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the known ones and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
