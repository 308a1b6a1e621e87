"""Encode and decode texts with a byte-level BPE vocabulary.

Byte-pair encoding has a useful property: the encoding of a text ends in the
one token that can follow the encoding of what stands before it.  So one token
per prefix, the last one, describes the encodings of all prefixes of a word.
The distinct words of a batch go into a trie.  A depth-first walk carries the
last tokens along the current path, so that a prefix which many words share is
encoded once.  A word's tokens are then read off backwards.

Texts stay in the task that reads them; nothing is shuffled.  Each Python
worker keeps the encodings of recent words, up to a fixed size.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_rows import slices, with_columns
from quarry.sources.tables import read_table

#: How a byte-level vocabulary of this kind cuts texts into words.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Memory for encoded words in a worker, in bytes, before it starts afresh; about so
#: much goes to each of them besides its text and ids.
REMEMBERED, ENTRY = 160_000_000, 200
#: Pairs of tokens that a worker remembers.
MAX_PAIRS = 600_000
#: White space other than the space itself.
OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and c != 0x20]
VOCABULARY = "byte_bpe_50k.json"


def has_edge_space(text: str) -> bool:
    """Whether a piece between single spaces starts or ends in other white space."""
    return text[0].isspace() or text[-1].isspace() or any(c in text and (f" {c}" in text or f"{c} " in text) for c in OTHER_SPACE)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a vocabulary file's JSON text."""

    def __init__(self, text: str):
        spec, alphabet = json.loads(text), byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.codes = {token: struct.pack("=i", i) for token, i in self.ids.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.lengths = np.zeros(max(tokens) + 1, np.int32)
        self.lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self.longest = max(map(len, self.ids))
        #: Finds all tokens in a text; one character stands for each byte.
        self.tokens = ahocorasick.Automaton()
        for token in self.ids:
            self.tokens.add_word(token.decode("latin-1"), token)
        self.tokens.make_automaton()
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(names)})") if names else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.whole: dict[bytes, bool] = {}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def merge(self, text: bytes) -> list[bytes]:
        """Plain byte-pair encoding of a short text."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self.ranks):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, token: bytes, before: bytes) -> bool:
        """Whether two tokens stay as they are when their texts are encoded together."""
        pair = (before, token)
        if pair not in self.follows:
            if len(self.follows) >= MAX_PAIRS:
                self.follows.clear()
            self.follows[pair] = self.is_whole(token) and self.stay_apart(before, token)
        return self.follows[pair]

    def is_whole(self, token: bytes) -> bool:
        """Whether the text of a token is encoded as that token."""
        if token not in self.whole:
            self.whole[token] = self.merge(token) == [token]
        return self.whole[token]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins two neighbouring tokens while they are built.

        Undoes their merges from the last one back.  The parts that then meet must
        not merge before the step undone; of equal merges the left one comes first.
        """
        never = limit = len(self.ranks)
        while self.ranks.get((left, right), never) >= limit:
            left_made, _, left_end = self.parts.get(left, (-1, b"", b""))
            right_made, right_start, _ = self.parts.get(right, (-1, b"", b""))
            if left_made == right_made == -1:
                return True
            if right_made >= left_made:
                limit, right = right_made + 1, right_start
            else:
                limit, left = left_made, left_end
        return False

    def learn(self, words: Iterable[str]) -> None:
        """Encode words by a depth-first walk over their trie.

        Sorted words are a trie's leaves in depth-first order.  Each adds one edge to
        the trie, its bytes beyond the prefix that it shares with the word before,
        and the last tokens along that prefix stay as they are.
        """
        path, last = b"", [b""]
        for word in words:
            before, path, depth = path, word.encode(), 0
            shortest = min(len(before), len(path))
            while depth < shortest and before[depth] == path[depth]:
                depth += 1
            del last[depth + 1 :]
            self.walk(path, last)
            self.words[word] = self.read_back(last)

    def walk(self, path: bytes, last: list[bytes]) -> None:
        """Append the last token of the encoding of each longer prefix of ``path``.

        The automaton names the tokens that end at a byte, longest first.  Exactly one
        of them can follow the encoding of what stands before it.
        """
        known, length = self.follows.get, len(last)
        for at, token in self.tokens.iter(path.decode("latin-1"), max(0, length - self.longest)):
            if at + 1 == length:
                start = length - len(token)
                fits = known((last[start], token)) if start else self.is_whole(token)
                if fits or fits is None and self.can_follow(token, last[start]):
                    last.append(token)
                    length += 1
        if length <= len(path):
            raise ValueError(f"the vocabulary cannot encode {path[:length][-20:]!r}")

    def read_back(self, last: list[bytes]) -> bytes:
        """The ids of the word that ends the current path, as 32-bit integers."""
        found, end, codes = [], len(last) - 1, self.codes
        while end:
            token = last[end]
            found.append(codes[token])
            end -= len(token)
        found.reverse()
        return b"".join(found)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.  Special tokens in a text get their own id."""
        plan = [list(self.cut(text)) for text in texts]
        if self.held > REMEMBERED:
            self.pieces.clear()
            self.words.clear()
            self.held = 0
        new = set(chain.from_iterable(chain.from_iterable(plan))).difference(self.pieces)
        split = {piece: [piece] if piece in self.special else self.split(piece) for piece in new}
        words = sorted(set(chain.from_iterable(split.values())).difference(self.words, self.special))
        self.learn(words)
        for piece, own in split.items():
            if piece in self.special:
                self.pieces[piece] = struct.pack("=i", self.special[piece])
            elif len(own) == 1:
                self.pieces[piece] = self.words[own[0]]
            else:
                self.pieces[piece] = b"".join(map(self.words.__getitem__, own))
                self.held += ENTRY + len(piece) + len(self.pieces[piece])
        self.held += sum(ENTRY + len(word) + len(self.words[word]) for word in words)
        known = self.pieces.__getitem__
        return [np.frombuffer(b"".join(map(known, chain.from_iterable(parts))), np.int32) for parts in plan]

    def cut(self, text: str) -> Iterator[list[str]]:
        """Pieces of a text that are encoded independently.

        Where single spaces separate pieces that neither start nor end in white
        space, no word reaches over such a space, which belongs to the piece
        behind it.  These pieces repeat a lot and are quicker to find than words.
        """
        for part in self.special_pattern.split(text) if any(name in text for name in self.special) else [text]:
            if part in self.special:
                yield [part]
            elif part:
                pieces = part.split(" ")
                if all(pieces) and not has_edge_space(part):
                    yield pieces[:1]
                    yield [" " + piece for piece in pieces[1:]]
                else:
                    yield self.split(part)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths, dtype=np.int32) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum(), dtype=np.int32)].tobytes()


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's JSON text, built once in each Python worker."""
    return Vocabulary(text)


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a vocabulary file, by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids`` (array of int).

    With ``decode`` the ids are also turned back into text, in ``decoded``.
    NULL and empty texts have no tokens and decode to empty text.  All columns
    and rows are kept; columns named ids or decoded are replaced.  The
    vocabulary is read once where the job is planned and sent to the tasks.
    """
    spec = read_vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(spec)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = vocab.encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate([np.empty(0, np.int32), *ids])
                new = {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}
                if decode:
                    new["decoded"] = pa.array([vocab.decode(own).decode("utf-8", "replace") for own in ids], pa.string())
                yield with_columns(part, **new)

    added = {"ids": T.ArrayType(T.IntegerType())} | ({"decoded": T.StringType()} if decode else {})
    kept = [field for field in docs.schema if field.name not in added]
    schema = T.StructType([*kept, *[T.StructField(name, kind) for name, kind in added.items()]])
    return docs.mapInArrow(run, schema)


def token_digests(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode all documents: token counts and digests of ids and texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary_path, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
