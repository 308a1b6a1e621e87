"""Text jobs against plain Python versions, on small tables with odd rows."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, language, lines, mixing, near_copies, quality

#: Made-up texts: repeats, near copies, blanks, markers, a very long text and a NULL.
SHARED = " ".join(f"shared{i}" for i in range(40))
STORY = [f"word{i % 97}x{i}" for i in range(200)]
TEXTS = [
    None,
    "",
    " \t\n ",
    "too short",
    f"intro one {SHARED} end one",
    f"{SHARED} other ending",
    " ".join(STORY),
    " ".join([*STORY[:100], "edit", *STORY[101:]]),
    " ".join(STORY),
    "la " * 90,
    "\n".join(["A line that many texts share", "own line of this text", "  a LINE that many texts share  "]),
    "a line that many texts share\nsomething else entirely",
    "A Line that many texts share\r\nlast",
    "<|endoftext|> café   naïve\x0b42% ** don't",
    " ".join(f"w{i}" for i in range(30_000)),
]
BLANKS = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], i) for i, text in enumerate(TEXTS)]
    # The last columns clash with names that the jobs use themselves.
    schema = "doc_id long, text string, lang string, source string, size long"
    return spark.createDataFrame(rows, schema).withColumns({"key": F.lit("k"), "kept": F.lit(0)})


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def split(text):
    return (text or "").encode().split()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_mix_reaches_targets(docs):
    found = by_id(mixing.mix_sources(docs))
    assert {i: row["size"] for i, row in found.items()} == {i: len(split(t)) for i, t in enumerate(TEXTS)}
    taken, target = Counter(), {}
    for row in found.values():
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    assert sum(target.values()) == pytest.approx(sum(row["size"] for row in found.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 2 for s in target)
    assert found == by_id(mixing.mix_sources(docs))


@pytest.mark.parametrize("seats", [0, 1, 7, 50])
def test_apportionment_gives_seats_to_the_highest_quotients(spark, seats):
    votes = {0: 53.0, 1: 24.0, 2: 23.0, 3: 1.0, 4: 0.0}
    rows = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party long, votes double, seats long")
    won = {r["party"]: r["won"] for r in mixing.apportion(rows, [], "party", "votes", "seats").collect()}
    expected = dict.fromkeys(votes, 0)
    for _ in range(seats):
        expected[max(votes, key=lambda p: (votes[p] / (2 * expected[p] + 1), -p))] += 1
    assert won == expected


def test_quality_counts(docs):
    for i, row in by_id(quality.judge(docs)).items():
        words = split(TEXTS[i])
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        spoken = [line for line in (TEXTS[i] or "").split("\n") if line.strip(BLANKS)]
        assert row["n_words"] == len(words) and row["n_repeat_words"] == len(covered)
        assert row["n_dup_lines"] == len(spoken) - len(set(spoken))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


@pytest.mark.parametrize("n_rare", [1, 4, 30])
def test_few_documents_are_not_judged_by_other_languages(spark, n_rare):
    # Made-up texts: many with short words, and few with long runs between blanks.
    rows = [(i, " ".join(f"{'abcdefgh'[: 3 + (i + j) % 5]}{j}" for j in range(30)), "en", "web") for i in range(400)]
    rare = [" ".join("\u6587" * (14 + (i * 7 + j * 5) % 17) + chr(0x4E00 + j) for j in range(12 + i % 5)) for i in range(n_rare)]
    rows += [(1000 + i, text, "zh", "web") for i, text in enumerate(rare)]
    # One of several rare texts is mostly symbols, which no language has as a rule.
    rows += [(2000, " ".join(f"{text} ###" for text in rare[0].split()), "zh", "web")] if n_rare > 4 else []
    found = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, row in found.items() if not row["kept"]] == ([2000] if n_rare > 4 else [])


def test_shared_lines_stay_in_the_last_document(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[line.strip(BLANKS).translate(lower) for line in (text or "").split("\n")] for text in TEXTS]
    holders = defaultdict(set)
    for i, own in enumerate(keys):
        for key in own:
            holders[key].add(i)
    found = by_id(lines.dedup_lines(docs))
    assert sum(row["n_dropped"] for row in found.values()) == 3
    for i, own in enumerate(keys):
        gone = [len(k) >= 20 and len(holders[k]) >= 3 and i != max(holders[k]) for k in own]
        kept = [line for line, drop in zip((TEXTS[i] or "").split("\n"), gone, strict=True) if not drop]
        assert (found[i]["text"] or "") == "\n".join(kept) and found[i]["n_lines"] == len(own)


def test_tokens_match_the_tokenizer(docs):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for i, row in by_id(bpe.encode_texts(docs, decode=True)).items():
        ids = reference.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == (TEXTS[i] or "")


def test_near_copies(docs):
    lowered = [(text or "").encode().lower().split() for text in TEXTS]
    sets = [{tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for w in lowered]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = by_id(near_copies.near_copies(docs))
    assert [found[i]["component_id"] for i in range(len(sets))] == component
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


def test_one_of_several_equal_rows_stays(docs):
    loaded_twice = docs.union(docs.where("doc_id in (0, 3, 6, 8)"))
    once = near_copies.drop_near_copies(docs)
    kept = near_copies.drop_near_copies(loaded_twice)
    assert kept.columns == once.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(row["doc_id"] for row in once.collect())


def test_language_of_held_out_documents(spark, sf001, docs):
    predicted = language.held_out_languages(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert predicted.where("held_out").join(known, "doc_id").agg(right).first()[0] > 0.97
    unlabelled = language.identify(docs, language.train(docs.where("lang is null and lang is not null")))
    assert {row["lang_pred"] for row in unlabelled.collect()} == {"und"}


def test_texts_without_spaces_are_encoded_alike(monkeypatch):
    """Long runs made up for the test, with a memory for words that is often full."""
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    vocabulary = bpe.Vocabulary(bpe.read_vocabulary())
    texts = ["".join(chr(0x4E00 + i * i % 7919) for i in range(3000)), "abcdefghij" * 300, "ab" * 999 + "é", "=" * 700, "lalelu" * 99]
    for _ in range(2):
        encoded = [ids.tolist() for ids in vocabulary.encode(texts)]
        assert encoded == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
