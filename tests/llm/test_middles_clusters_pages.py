"""Fill-in-middle, centroid clusters and main texts against brute force and known pages, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from scorecraft.llm import centroid_clusters, fill_in_middle, main_text


def _rearranged(doc_id, text, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(h[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    before, middle, after = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(lines), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_middles_match_brute_force_and_restore(spark):
    texts = ["one\ntwo\nthree\n"] * 20 + [
        "a\n" * 50_000 + "tail", "\n\n\n", "x<P>y\nz", "日本\r\n🎉🎉\nz", "$1\\n\n${a}\n\\", "", None, "z" * 500_000,
    ]
    rows = [*enumerate(texts), (None, "no\nid"), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    made = fill_in_middle.fill_in_middle(docs)
    got = made.select("*", fill_in_middle.restore_text(made["output"], made["form"]).alias("restored")).collect()
    want = [(i, *_rearranged(i, t), t or "") for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_middles_by_words_with_other_markers(spark):
    docs = spark.createDataFrame([(i, f"a{i} b c d e f ") for i in range(30)], "doc_id long, text string")
    made = fill_in_middle.fill_in_middle(docs, rate=50, unit=r"\S++\s++", markers=("$A$b", "$C$d", "$E$f"))
    back = fill_in_middle.restore_text(made["output"], made["form"], ("$A$b", "$C$d", "$E$f"))
    got = made.select("*", back.alias("restored")).collect()
    assert all(r["restored"] == f"a{r['doc_id']} b c d e f " and r["n"] == 6 for r in got)
    assert 5 < sum(r["form"] == "plain" for r in got) < 25
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(docs, markers=("<<", "<a", "b"))


def _clusters(vectors, clusters, rounds):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    ids = sorted(whole)
    points = np.array([whole[i] for i in ids])
    first = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = np.array([whole[i] for i in first])
    for turn in range(rounds + 1):
        apart = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = apart.argmin(1)
        for c in range(len(centroids) if turn < rounds else 0):
            if (nearest == c).any():
                centroids[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    distance = apart[np.arange(len(points)), nearest]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digest[c])
            for i, c, d in zip(ids, nearest, distance)}


VECTORS = "vec_id long, embedding array<float>, cluster string"


def test_clusters_match_brute_force(spark):
    draw = random.Random(5)
    centres = [[draw.randint(-90, 90) / 64 for _ in range(6)] for _ in range(5)]
    good = [(i, [c + draw.randint(-9, 9) / 64 for c in centres[i % 5]]) for i in range(300)]
    good += [(300 + i, centres[0]) for i in range(200)]  # one vector many times
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [0.0] * 5, [math.nan] * 6, [0.0] * 5 + [math.inf], [3e38] * 6]
    rows = [(i, v, "x") for i, v in good] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    got = centroid_clusters.cluster_vectors(table, clusters=8, rounds=3, width=6)
    assert {tuple(r) for r in got.collect()} == _clusters(good, 8, 3) and got.count() == len(good)


def test_few_equal_and_no_vectors(spark):
    one = [(i, [0.5, -0.25]) for i in range(3)]
    table = spark.createDataFrame([(i, v, None) for i, v in one], VECTORS)
    assert {tuple(r) for r in centroid_clusters.cluster_vectors(table, width=2).collect()} == _clusters(one, 16, 3)
    assert centroid_clusters.cluster_vectors(table, width=3).collect() == []


def test_bounds_never_exceed_distances_and_spare_most():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-2000, 2000, (12, 64))
    vectors = np.concatenate([c + draw.integers(-40, 40, (200, 64)) for c in centroids])
    pivots = centroid_clusters.Pivots(centroids + draw.integers(-30, 30, centroids.shape))
    cached = centroid_clusters._distances(vectors, pivots.points).astype(np.float32).astype(float)
    real = centroid_clusters._distances(vectors, centroids)
    assert (pivots.bounds(cached, centroids) <= real).all()
    cluster, distance, measured = centroid_clusters.nearest(vectors, cached, centroids, pivots)
    assert (cluster == real.argmin(1)).all() and (np.sqrt(distance) == real.min(1)).all()
    assert measured < 0.2 * real.size


# Made up for the test: a page of a layout that the labelled pages lack.
OTHER_PAGE = """<html><head><title>T</title><body class="home"><header><a href=/>Site name</a><h1>My site</h1></header>
<div id="cookieNotice"><p>We use cookies on this site, please accept them all now.</p></div>
<div class=content><div><h2>Head &amp; line</h2><p>First para<b>graph</b> of the <a href=x>linked</a>
text&nbsp;here that goes on for some words.<!-- <p>old</p> --><script>if (a<b) "</p>"</script>
<div class="advert"><p>Buy these shoes now for little money, friends</p></div>
<ul><li>one item<li>two item</ul><p>Short.</p><form><label>Mail</label><input></form></div>
<section id=comments><h3>Comments</h3><p>Great article! I liked it, and wrote more words than the article has, so there,
and more words still, to be sure of it.</p></section></div>
<div class=sidebar><ul><li><a>Other story</a></ul></div><footer><p>Contact us</p></footer>"""
MARKED = "<nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><article><h1>{0}</h1><p>{0} and more.</p></article><footer>&copy; us</footer>"


def test_main_texts(spark):
    pages = [(i, f"u{i}", MARKED.format(f"Story {i} &lt;b&gt; told")) for i in range(40)]
    odd = {100: (OTHER_PAGE, "Head & line First paragraph of the linked text here that goes on for some words. "
                             "one item two item Short."),
           101: (None, ""), 102: ("", ""), 103: ("<nav>Home</nav>", ""), 104: ("only text", "only text"),
           105: ("<p>a < b &amp c<p", "a < b & c"), 106: ("<div>" * 20_000 + "deep", "deep"),
           107: ("<p>word &amp; word</p>" * 50_000, " ".join(["word & word"] * 50_000))}
    rows = pages + [(i, None, page) for i, (page, _) in odd.items()]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in main_text.extract_main_text(table, main_text.learn_model(table)).collect()}
    want = {i: f"Story {i} <b> told Story {i} <b> told and more." for i, _, _ in pages} | {i: t for i, (_, t) in odd.items()}
    assert {i: r["text"] for i, r in got.items()} == want
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_main_text_without_labelled_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<div id=menu>Home News</div><p>The story.</p>")], "page_id long, url string, html string")
    assert main_text.learn_model(pages).names == main_text.STARTING_WEIGHTS
    assert main_text.extract_main_text(pages, main_text.learn_model(pages)).first()["text"] == "The story."
    none = pages.limit(0)
    assert main_text.extract_main_text(none, main_text.learn_model(none)).collect() == []
