"""Align the tokens of two tokenizers on the same texts.

A text is cut by a byte-level BPE vocabulary and by a sentencepiece model, each in its
own way.  Where tokens of both end at the same byte, the text can be cut into
groups that hold the same bytes in both encodings.  The last tokens of a group end
together and are linked; how often a pair is linked in all texts tells which
tokens stand for each other.

Both tokenizers report which part of the text a token covers.  Most of these spans
end in exact cuts.  A character of several bytes may be split
over tokens, and then the spans only say which characters a token touches; the bytes
of each token, decoded from its vocabulary entry, find the cuts inside.

Words repeat, so a word is aligned once and remembered.  Two tokens can only end
together if the bytes of one end in those of the other.  Hence the number of
different pairs is bounded by the lengths of the vocabulary's tokens, whatever
the size of the corpus, and the table of counts can be sent to all tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Encoding, Tokenizer

from quarry import workspace
from quarry.llm.arrow_rows import slices, with_columns
from quarry.llm.bpe import byte_alphabet, has_edge_space
from quarry.sources.tables import read_table

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: What sentencepiece writes for a space.
SPACE = "▁"
#: A space between two characters that are not white space: no token of either
#: tokenizer reaches over it.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: Text of the words that a worker remembers, in characters; up to twice as many for a while.
REMEMBERED = 1_500_000
#: New words that are aligned at a time.
AT_ONCE = 1000
ADDED = {
    "n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(),
    "groups": T.StringType(), "links": T.ArrayType(T.LongType()),
}


def token_ends(text: str, spans: list[tuple[int, int]], tokens: list[bytes]) -> list[int]:
    """Where tokens end in ``text``, in bytes.

    ``spans`` has the characters that a tokenizer reports for each token.  Between
    single-byte characters their ends are exact.  Where characters have more bytes,
    several tokens can share one, and the lengths of the decoded tokens tell where
    each ends.
    """
    return [stop for _, stop in spans] if text.isascii() else list(accumulate(map(len, tokens)))


class Aligner:
    """Two tokenizers and the words that they have aligned so far."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        # A task has one core; more threads would only take turns on it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        alphabet = byte_alphabet()
        self.a_bytes = {i: bytes(alphabet[c] for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items() if all(c in alphabet for c in t)}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.names = [str(i) for i in range(max(self.b_size, *self.a_bytes) + 1)]
        #: Words can be aligned one by one unless a piece holds a space behind other characters.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for i, p in enumerate(pieces) if not self.b.is_control(i))
        self.known: dict[str, tuple | None] = {}
        #: Words known before those; the ones that come again are taken over.
        self.older: dict[str, tuple | None] = {}
        self.held = 0

    def learn(self, words: list[str]) -> None:
        """Align words, each taken with a space in front."""
        for start in range(0, len(words), AT_ONCE):
            some = words[start : start + AT_ONCE]
            by_a = self.a.encode_batch([" " + word for word in some], add_special_tokens=False)
            by_b = self.b.encode(some, return_type="offset_mapping", num_threads=1)
            for word, a, b in zip(some, by_a, by_b, strict=True):
                self.known[word] = self.align(word, a, b)

    def align(self, word: str, a: Encoding, b: dict[str, list]) -> tuple | None:
        """Numbers of tokens and groups, the groups as text, and the linked pairs.

        None if the tokens do not spell the word.
        """
        a_ids, b_ids, raw = a.ids, b["ids"], b" " + word.encode()
        a_tokens, b_tokens = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_tokens) != raw or b"".join(b_tokens) != raw:
            return None
        a_names, b_names = [self.names[i] for i in a_ids], [self.names[i] for i in b_ids]
        if len(a_ids) == 1 or len(b_ids) == 1:
            link = a_ids[-1] * self.b_size + b_ids[-1]
            return len(a_ids), len(b_ids), f"{','.join(a_names)}|{','.join(b_names)}", link.to_bytes(8, "little")
        a_ends = token_ends(word, a.offsets, a_tokens)
        # The space in front is not part of the text that sentencepiece was given.
        before = 1 if word.isascii() else 0
        b_place = {end + before: q for q, end in enumerate(token_ends(word, b["offsets"], b_tokens))}
        groups, links, i, j = [], [], 0, 0
        for p, end in enumerate(a_ends):
            if end in b_place:
                q = b_place[end]
                groups.append(f"{','.join(a_names[i : p + 1])}|{','.join(b_names[j : q + 1])}")
                links.append(a_ids[p] * self.b_size + b_ids[q])
                i, j = p + 1, q + 1
        return len(a_ids), len(b_ids), ";".join(groups), struct.pack(f"<{len(links)}q", *links)

    def words(self, text: str) -> list[str]:
        if not self.by_word:
            return [text]
        words = text.split(" ")
        return words if all(words) and not has_edge_space(text) else WORD_START.split(text)

    def align_all(self, texts: list[str]) -> list[tuple]:
        """For each text n_a, n_b, n_groups, the groups and the links as 64-bit integers; all empty without tokens."""
        cut = [self.words(text) if text else [] for text in texts]
        if self.held > REMEMBERED:
            self.older, self.known, self.held = self.known, {}, 0
        new = set().union(*cut).difference(self.known)
        self.held += sum(map(len, new))
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        self.learn(list(new - again))
        return [self.joined(list(map(self.known.__getitem__, words))) for words in cut]

    def joined(self, found: list[tuple | None]) -> tuple:
        if not found or None in found:
            return 0, 0, 0, "", b""
        n_a, n_b, groups, links = zip(*found, strict=True)
        together = b"".join(links)
        return sum(n_a), sum(n_b), len(together) // 8, ";".join(groups), together


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The tokenizers of two files' contents, built once in each Python worker."""
    return Aligner(byte_vocabulary, piece_model)


def _read(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None, digest: bool = False) -> DataFrame:
    """``docs`` with the aligned tokens of ``text`` under two tokenizers.

    ``byte_vocabulary`` (A) and ``piece_model`` (B) are paths, by default of files in
    TOKENIZER_DIR.  Both encode the text with a space in front; names of special
    tokens are plain text.  Adds n_a and n_b (tokens), n_groups, groups (ids of A and B,
    as ``a1,a2|b1;a3|b2``, or with ``digest`` its SHA-256) and links (of each linked
    pair, the id in A times the size of B plus the id in B).  NULL and empty texts, and
    those that the tokens do not spell, have no tokens: zeros, empty text and an
    empty list.  All rows and other columns are kept.  Long texts are aligned whole.
    """
    files = _read(byte_vocabulary, BYTE_VOCABULARY).decode(), _read(piece_model, PIECE_MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = aligner(*files)
        for batch in batches:
            for part in slices(batch, "text"):
                n_a, n_b, n_groups, groups, links = zip(*tokenizers.align_all(part.column("text").to_pylist()), strict=True)
                if digest:
                    groups = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]
                ends = np.cumsum([0, *n_groups]).astype(np.int32)
                yield with_columns(
                    part, n_a=pa.array(n_a, pa.int64()), n_b=pa.array(n_b, pa.int64()), n_groups=pa.array(n_groups, pa.int64()),
                    groups=pa.array(groups, pa.string()), links=pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int64))),
                )

    kept = [field for field in docs.schema if field.name not in ADDED]
    return docs.mapInArrow(run, T.StructType([*kept, *[T.StructField(name, kind) for name, kind in ADDED.items()]]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count): how often each pair of tokens is linked in all texts."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))


def score_links(aligned: DataFrame, piece_model: str | None = None) -> DataFrame:
    """``aligned`` with how well its links agree with all others, instead of the links.

    n_links is their number, count_sum the sum of their pairs' counts, and n_best how
    many have the highest count that their token of B has with any token of A.
    The table is read twice, so write the aligned tokens first.
    """
    b_size = sentencepiece.SentencePieceProcessor(model_proto=_read(piece_model, PIECE_MODEL)).get_piece_size()
    counts = workspace.materialize(link_counts(aligned).withColumn("of", F.col("link") % b_size), "token-pairs")
    highest = counts.groupBy("of").agg(F.max("count").alias("highest"))
    # Bounded by the vocabularies: one token of a pair ends in the other.
    pairs = F.broadcast(counts.join(F.broadcast(highest), "of").select("link", "count", (F.col("count") == F.col("highest")).alias("best")))
    new = ["n_links", "n_best", "count_sum"]
    kept = [F.col(name) for name in aligned.columns if name not in ["links", *new]]
    # A row's links stay in its task, which adds them up before anything is shuffled.
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    each = rows.select(*kept, "_row", F.explode_outer("links").alias("link"))
    sums = each.join(pairs, "link", "left").groupBy(*kept, "_row").agg(
        F.count("link").alias("n_links"),
        F.count_if("best").alias("n_best"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("count_sum"),
    )
    return sums.drop("_row")


def token_alignment(spark: SparkSession, data_dir: str, byte_vocabulary: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Aligned tokens of all documents: numbers, agreement with the corpus and a digest of the groups."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, byte_vocabulary, piece_model, digest=True).drop("text")
    scored = score_links(workspace.materialize(aligned, "token-links"), piece_model)
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
