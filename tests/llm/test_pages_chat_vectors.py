"""Pages, conversations and vectors on small inputs made up for the tests."""

import time
from collections import Counter

import numpy as np
import pytest

from quarry.llm import chat, language, pages, vectors

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="nav-open">
<div id="cookie-notice"><p>We use cookies to improve the site for you, please accept them.</p></div>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="content"><h1>A title</h1>
<p>First   paragraph &amp; more, with some words.<p>Second one,<br>it ends here.</p>
<div class="ad">Buy great things now.</div><form><label>Email</label></form></div>
<section class="comments"><article><p>I love this article, thanks a lot for it.</p></article></section>
<footer>&copy; nobody</footer>"""


def test_main_text(spark):
    rows = [(1, PAGE, "old"), (2, None, "x"), (3, "", "x"), (4, "<p><!-- never closed", "x")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    texts = {row["page_id"]: row["text"] for row in found}
    assert texts[1] == "A title\nFirst paragraph & more, with some words.\nSecond one, it ends here."
    assert texts[2] == texts[3] == texts[4] == ""


STORY = (
    "<h1>A title</h1><p>A first paragraph of the story that goes on for a while, as paragraphs of stories do, with enough words to count.</p>"
    "<p>And a second one that is just as long as the first and tells what happened in the end, which ends it.</p>"
)
COMMENTS = "<section class='comments'><article><p>I love this article, thanks a lot for it.</p></article></section>"
NAV, FOOTER = "<nav><a href='/'>Home</a> and some more words about the site.</nav>", "<footer>All rights are reserved here.</footer>"


@pytest.mark.parametrize(
    "body",
    [
        f"<form id='aspnetForm'>{NAV}<div>{STORY}</div>{COMMENTS}{FOOTER}</form>",
        f"<form id='aspnetForm'>{NAV}<main>{STORY}</main>{FOOTER}</form>",
        f"{NAV}<form><article>{STORY}</article></form>{COMMENTS}{FOOTER}",
        f"{NAV}<div class='has-comments'><article>{STORY}</article>{COMMENTS * 5}</div>{FOOTER}",
        f"{NAV}<article class='post has-comments'>{STORY}{COMMENTS}</article>{FOOTER}",
        f"{NAV}<div>{STORY}</div>{COMMENTS * 5}<form><p>Tell us what you think about this story, please.</p></form>{FOOTER}",
    ],
)
def test_a_frame_around_the_page_keeps_its_text(body):
    found = pages.main_text(f"<html><body>{body}</body></html>")
    lines = found.removeprefix("A title\n").split("\n")
    assert [line.split()[:3] for line in lines] == [["A", "first", "paragraph"], ["And", "a", "second"]]


def test_minimum_cut_is_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        scores = rng.normal(0, 2, n).tolist()
        edges = {(a, b): float(rng.random()) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(labels, scores=scores, edges=edges):
            alone = sum(max(0, -s) if keep else max(0, s) for s, keep in zip(scores, labels, strict=True))
            return alone + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert abs(cost(pages.minimum_cut(scores, edges)) - best) < 1e-6


def test_every_speaker_takes_the_assistants_seat(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "Ann", "Hi <|assistant|>"), (1, 2, "Bo", None), (1, 3, "Ann", "Bye")]
    turns += [turns[1], (1, 70, None, "Who?"), (2, 0, "system", "alone")]
    found = chat.rotate_seats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    by_seat = {(row["conv_id"], row["seat"], row["part"]): row for row in found}
    assert set(by_seat) == {(1, "Ann", 0), (1, "Ann", 1), (1, "Bo", 0), (1, "Bo", 1)}
    ann = by_seat[1, "Ann", 0]
    assert ann["text"].startswith("<|system|>\nBe kind<|end|>\n<|assistant|>\nHi < |assistant|>")
    assert [ann["text"][a:b] for a, b in ann["spans"]] == ["Hi < |assistant|><|end|>\n", "Bye<|end|>\n"]
    assert "<|user:Ann|>\nBye" in by_seat[1, "Bo", 0]["text"] and by_seat[1, "Bo", 1]["spans"] == []


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    points = (centres[rng.integers(0, 40, 600)] + rng.normal(size=(600, 16)) * 0.15).astype(np.float32)
    points[100:140] = points[0]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(600 + i, v) for i, v in enumerate(odd)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= vectors.LEAST_COSINE
    np.fill_diagonal(linked, False)
    roots = vectors.local_roots(600, *np.nonzero(linked))
    rows_found = {row["vec_id"]: row for row in found}
    assert len(found) == 606 and all(rows_found[600 + i]["n_links"] == 0 for i in range(6))
    counts = np.array([rows_found[i]["n_links"] for i in range(600)])
    assert counts.sum() >= 0.99 * linked.sum() and (counts <= linked.sum(1)).all()
    assert np.mean([rows_found[i]["component_id"] == roots[i] for i in range(600)]) > 0.98
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.link_vectors(empty).collect() == []


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    rows = []
    for length, n in ((16, 300), (8, 200), (3, 1)):
        for _ in range(n):
            point = rng.normal(size=length)
            rows += [(len(rows), point.tolist()), (len(rows) + 1, (point * 2).tolist())]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    points = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    links = Counter()
    for length in (16, 8, 3):
        ids = np.array([i for i, p in points.items() if len(p) == length])
        unit = np.stack([points[i] / np.linalg.norm(points[i]) for i in ids])
        links.update(dict(zip(ids.tolist(), ((unit @ unit.T) >= vectors.LEAST_COSINE).sum(1) - 1, strict=True)))
    assert {row["vec_id"]: row["n_links"] for row in found} == links
    assert all(row["component_id"] <= row["vec_id"] - row["vec_id"] % 2 for row in found)


def test_few_lists_are_searched_and_nearly_all_links_found(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 100)
    rng = np.random.default_rng(8)
    unit = rng.normal(size=(3000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    # Each vector gets a partner at a cosine close to the least one.
    other = rng.normal(size=unit.shape)
    other -= (other * unit).sum(1, keepdims=True) * unit
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.951, 0.96, (3000, 1))
    points = np.concatenate([unit, cosine * unit + np.sqrt(1 - cosine**2) * other])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    indexes = vectors.fit_indexes(table)[64]
    assert len(indexes) == 2 and all(len(index.lists) >= 50 for index in indexes)
    for index in indexes:
        assert index.probed(vectors.nearest(points, index.lists)).sum(1).mean() < len(index.lists) / 10
    found = {row["vec_id"]: row for row in vectors.link_vectors(table).collect()}
    assert set(row["n_links"] for row in found.values()) <= {0, 1}
    assert np.mean([found[i]["n_links"] for i in found]) >= 0.99
    assert np.mean([found[3000 + i]["component_id"] == i for i in range(3000)]) >= 0.995


LIST = "<h2>Pancakes</h2><p>Mix these in a large bowl until the batter is smooth, then let it rest.</p><ul><li>one egg<li>two cups milk</ul>"
SIDEBAR = "<div class='sidebar'>Buy now and see more offers.</div>"
STORY_LINES = pages.main_text(f"<article>{STORY}</article>").split("\n")
LIST_LINES = ["Pancakes", "Mix these in a large bowl until the batter is smooth, then let it rest.", "one egg", "two cups milk"]


@pytest.mark.parametrize(
    ("body", "lines"),
    [
        (f"<div class='with-sidebar'>{NAV}{STORY}{SIDEBAR}{FOOTER}</div>", STORY_LINES),
        (f"<div class='page-header-fixed'>{STORY}</div>{FOOTER}", STORY_LINES),
        (f"<a name='top'>{NAV}{STORY}{FOOTER}", STORY_LINES),
        (f"{NAV}{LIST}{STORY}{FOOTER}", LIST_LINES + STORY_LINES),
        ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", ["So x=2 holds."]),
    ],
)
def test_articles_on_common_layouts_are_whole(body, lines):
    assert pages.main_text(body).split("\n") == lines


def test_deep_nesting_takes_little_time():
    start = time.process_time()
    pages.main_text("<form>" + "<div>some words here " * 4000)
    assert time.process_time() - start < 3


def test_number_signs_are_no_letters():
    model = language.Model(["en"], {"a": 0}, {"a": 0}, np.zeros((1, 1)))
    assert [model.predict(text)[0] for text in ("½ ² Ⅷ ① 12 _", "a", None)] == ["und", "en", "und"]
