"""The corpus pipeline from end to end."""

import corpus_pipeline
from quarry.llm import near_copies


def test_pipeline(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    rows = tokens.collect()
    assert rows and {"doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"} == set(tokens.columns)
    assert all(row["decoded"] == (row["text"] or "") for row in rows)


def test_documents_that_share_four_fifths_are_near_copies(spark):
    # Made-up texts: each pair shares 164 of 200 shingles, a similarity of 0.82.
    rows = []
    for i in range(40):
        words = [f"p{i}w{j}" for j in range(186)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:168], *[f"q{i}w{j}" for j in range(18)]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(row["doc_id"] for row in kept) == [2 * i for i in range(40)]
    assert near_copies.drop_near_copies(docs, least_percent=85).count() == 80
