"""Alignment of two tokenizers against a plain version, on texts made up for the tests."""

import base64
import hashlib
import json
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
import tiktoken

from quarry.llm import alignment, secret_scan

TEXTS = [
    None,
    "",
    " ",
    "Plain words, and some more words; don't stop at 1234567.",
    "  two  spaces\n\nand\tlines \r\n end ",
    "héllo wörld 漢字仮名 𝄞🎉 naïve space wide á",
    "▁ already a mark",
    "names <s> </s> <unk> <0x0A> <|endoftext|> stay text",
    "中文没有空格" * 400,
    "plain words and " * 3000 + "an end",
    "\x00 \x1c null and separators",
]


def plain_alignment(texts):
    """Encode whole texts and find common ends by the bytes of all tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks = open(f"{folder}/byte_bpe_50k.tiktoken", "rb").read().splitlines()
    of_a = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks)}
    a = tiktoken.Encoding("a", pat_str=secret_scan.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in of_a.items()}, special_tokens={})
    # Ids differ between the two files of this vocabulary only if their order does.
    names = json.load(open(f"{folder}/byte_bpe_50k.json"))["model"]["vocab"]
    assert names["Ġthe"] == a.encode_single_token(" the")
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def bytes_of_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    rows, pairs = [], []
    for text in texts:
        row = (0, 0, [], [])
        if text:
            ids_a, ids_b = a.encode_ordinary(" " + text), b.encode(text)
            bytes_a, bytes_b = [of_a[i] for i in ids_a], [bytes_of_b(i) for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
                both, last_a, last_b = sorted({*ends_a} & {*ends_b}), dict(zip(ends_a, ids_a)), dict(zip(ends_b, ids_b))
                groups, start = [], 0
                for end in both:
                    inside = [[i for e, i in zip(ends, ids) if start < e <= end] for ends, ids in ((ends_a, ids_a), (ends_b, ids_b))] if len(text) < 500 else None
                    groups.append(inside and "|".join(",".join(map(str, ids)) for ids in inside))
                    start = end
                row = (len(ids_a), len(ids_b), groups, [(last_a[e], last_b[e]) for e in both])
        rows.append(row)
        pairs += row[3]
    counts, highest = Counter(pairs), defaultdict(int)
    for (_, of), n in counts.items():
        highest[of] = max(highest[of], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
         None if None in groups else ";".join(groups))
        for n_a, n_b, groups, links in rows
    ]


@pytest.mark.parametrize("remembered", [alignment.REMEMBERED, 10])
def test_alignment_matches_a_plain_version(spark, tmp_path, monkeypatch, remembered):
    monkeypatch.setattr(alignment, "REMEMBERED", remembered)
    rows = [(i, text, 7, "x") for i, text in enumerate([*TEXTS, TEXTS[3]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a int, links string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in alignment.token_alignment(spark, str(tmp_path)).collect()}
    for i, want in enumerate(plain_alignment([row[1] for row in rows])):
        assert tuple(found[i])[1:7] == want[:6], i
        if want[6] is not None:
            assert found[i]["groups_sha256"] == (hashlib.sha256(want[6].encode()).hexdigest() if want[6] else "")
    assert found[6]["n_a"] == 0 and found[8]["n_groups"] > 400


def test_aligned_groups_are_readable_and_columns_are_kept(spark):
    table = spark.createDataFrame([(1, "a b", "k")], "doc_id long, text string, groups string").withColumnRenamed("doc_id", "key")
    row = alignment.align_tokens(table).first()
    assert row["key"] == 1 and row["groups"].count("|") == row["n_groups"] == 2 == len(row["links"])


def test_empty_table(spark):
    aligned = alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.score_links(aligned).count() == 0
