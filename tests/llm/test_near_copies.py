"""Near copies that share a template, and texts that are worked through in parts."""

import random

import numpy as np
import pyarrow as pa

from quarry.llm import near_copies, wordhash


def test_pairs_in_large_buckets_are_found(spark, monkeypatch):
    """All texts, made up for the test, share most of their words, so their buckets are large."""
    monkeypatch.setattr(near_copies, "PIECE", 12)
    draw = random.Random(9)
    template = [f"t{i}" for i in range(230)]
    texts = []
    for pair in range(150):
        own = [f"p{pair}w{i}" for i in range(100)]
        edited = list(own)
        edited[draw.randrange(100)] = "edited"
        texts += [" ".join(template + own), " ".join(template + edited)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == {i: i - i % 2 for i in range(len(texts))}


def test_all_texts_of_a_large_bucket_are_compared(spark, monkeypatch):
    """The sketches, made up for the test, share one band; partners differ in every fourth slot."""
    monkeypatch.setattr(near_copies, "PIECE", 2)
    rows = []
    for pair in range(60):
        rows.append((2 * pair, [7], bytes([pair] * 4) * (near_copies.SKETCH // 4)))
        rows.append((2 * pair + 1, [7], bytes([pair, pair, pair, 100 + pair]) * (near_copies.SKETCH // 4)))
    texts = spark.createDataFrame(rows, "doc_id long, bands array<long>, sketch binary")
    found = {row["doc_id"]: row["family"] for row in near_copies._families(texts, 85).collect()}
    assert found == {i: i - i % 2 for i in range(120)}


def test_one_of_each_pair_stays_when_all_texts_share_a_bucket(spark, monkeypatch):
    """The texts are made up for the test, and so is the band that they all share."""
    monkeypatch.setattr(near_copies, "PIECE", 4)
    sketch = near_copies._sketch

    def in_one_bucket(band):
        run = sketch(band)

        def same_band(batches):
            for batch in run(batches):
                shared = pa.array([[7]] * batch.num_rows, pa.list_(pa.int64()))
                yield batch.set_column(batch.schema.get_field_index("bands"), "bands", shared)

        return same_band

    monkeypatch.setattr(near_copies, "_sketch", in_one_bucket)
    rows = []
    for pair in range(150):
        own = [f"p{pair}w{i}" for i in range(120)]
        # The last words of the second text differ: 108 of 124 shingles are common.
        rows += [(2 * pair, " ".join(own)), (2 * pair + 1, " ".join(own[:-8] + [f"edited{i}" for i in range(8)]))]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row["doc_id"] for row in kept) == list(range(0, 300, 2))


def test_parts_of_long_texts_give_the_same_result(monkeypatch):
    texts = pa.array([" ".join(f"wörd{i % 977}x{i % 13}" for i in range(5000)), None, "", " a  b ", "x" * 3000, "\n".join(map(str, range(900)))])
    words, first = wordhash.word_hashes(texts, lower=True)
    sets = near_copies.shingle_sets(texts)
    signed = near_copies.signatures(sets)
    monkeypatch.setattr(wordhash, "BLOCK", 100)
    monkeypatch.setattr(near_copies, "ELEMENTS", 333)
    again, starts = wordhash.word_hashes(texts, lower=True)
    assert (again == words).all() and (starts == first).all()
    assert (near_copies.signatures(sets) == signed).all()
    assert (signed[1] == np.iinfo(np.uint64).max).all()


def test_a_text_of_fifty_megabytes_fits():
    """Its parts are hashed and ranked one after another."""
    import resource

    text = pa.array(["".join(f"{i} " for i in range(6_700_000))])
    assert text.nbytes > 50_000_000
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    sets = near_copies.shingle_sets(text)
    near_copies.signatures(sets)
    assert (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024 < 1200
