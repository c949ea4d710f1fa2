"""Page extraction, URL rules and vector search on small rows built here. Pages and addresses are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelworks.llm import neighbours, urls
from funnelworks.llm.extraction import main_text

PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a>One</a></li></ul></nav><div class="cookie-notice">We use cookies on the site and this is a notice for you.</div>
<article><h1>Title &amp; more</h1><p>It was the first of the days in which all of them<br>met, and it is&nbsp;told.<p>Short.
<div class="ad">Buy the best of the best now and for ever with us.</div><p>The end of the <a href="#">story</a> was that it is over and done with.</p></article>
<section id="comments"><article><p>This is what I think of it and it is a comment.</p></article></section><form>Name <input></form><footer>&copy; us</footer></body>"""


def test_main_text_of_a_page():
    assert main_text(PAGE).split("\n") == ["Title & more", "It was the first of the days in which all of them met, and it is told.", "Short.",
                                          "The end of the story was that it is over and done with."]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  words", "plain words"), ("<nav>menu</nav>", ""), ("<p>a<p>b &lt; c", "a\nb < c"), ("<b>x" * 3000, "x" * 3000), ("</div></p>y<!-- z", "y"),
])
def test_main_text_of_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("wrapper", ['class="layout with-sidebar"', 'class="elementor-widget elementor-widget-post"', 'id="header-layout"', 'class="post comments-open"'])
@pytest.mark.parametrize("part", ["article", "main"])
def test_named_wrappers_keep_the_article(wrapper, part):
    text = "It was the first of the days in which all of them met."
    side = '<div class="sidebar"><p>This is one of the things that are at the side.</p></div>'
    assert main_text(f"<body><div {wrapper}><div><{part}><p>{text}</p>{side}</{part}></div>{side}</div></body>") == text


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div><p>", "", "<noscript><img></noscript><body>", "<noscript><body>"])
def test_a_head_may_lack_its_end_tag(start):
    text = "It was the first of the days in which all of them met."
    assert main_text(f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}{text}") == text


def test_a_title_may_lack_its_end_tag():
    assert main_text("<title>T<p>It is told.") == main_text("<head><title>T<meta><body>It is told.") == "It is told."


TOLD = "It was the first of the days in which all of them met."


@pytest.mark.parametrize("html, text", [
    (f"<form action=x><input type=hidden><input name=q><div><article><p>{TOLD}</p></article></div>{'<p>' + TOLD + '</p>'}{'<i>more words</i> ' * 60}</form>", TOLD),
    (f"<form><input type=hidden name=state><div><p>{TOLD}</p></div></form>", TOLD),
    (f"<p>{TOLD}</p><form><p>Write to us if there is a thing that you want to know.</p><input><textarea></textarea></form>", TOLD),
    (f"<nav><a href=x>Home</a><article><p>{TOLD}</p></article>", TOLD),
    (f"<article><p>{TOLD}</p></article><aside><article><p>This is one of the things that are at the side.</p></article></aside>", TOLD),
    (f"<article><h2 id=comments>Comments</h2><p>{TOLD}</p><h2 id='login'>Login</h2><p>{TOLD}</p></article>", f"Comments\n{TOLD}\nLogin\n{TOLD}"),
    (f"<article><p class='share-price'>{TOLD}</p></article>", TOLD),
    ("<p>It is <math><mi>x</mi><mo>=</mo><semantics><mn>2</mn><annotation>x=2</annotation></semantics></math> for all of them.</p>", "It is x=2 for all of them."),
    (f"<div id=comments><article><p>{TOLD}</p></article></div>", ""),
    (f"<p>{TOLD}</p>3 &lt; 4 < 5 <b unfinished", f"{TOLD}\n3 < 4 < 5"),
])
def test_marked_parts_and_furniture(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("broken", ["<a ", "<div", "<div></span>", "<b><div></b>", "</p><p>", "<nav>", "<form><input>", "<x y='", "&lt", "<!-", "<p>a"])
def test_long_broken_pages_are_read_in_one_go(broken):
    start = time.process_time()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 5


def test_short_blocks_follow_their_neighbours():
    text = "It is one of the many things that are to be said for it."
    links = '<a href="x">all the links of a list</a>'
    assert main_text(f"<p>{text}</p><p>Yes.</p><p>{text}</p><p>{links}</p><p>Next</p><p>{links}</p>") == f"{text}\nYes.\n{text}"


@pytest.mark.parametrize("lines", [["Who is there?", "Nobody."], ["Det var en gang en konge som hadde tre sønner og et stort slott ved havet.", "Så gikk de."]])
def test_undecided_blocks_stay_where_only_links_are_decided(lines):
    title = '<h1><a href="x">The title is a link</a></h1>'
    assert main_text(f"<article>{title}{''.join(f'<p>{line}</p>' for line in lines)}</article>").split("\n") == lines


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.com", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    rows = [("http://A.org/x1?q", "a.org/x", "block"), ("http://w.a.org/x/y#z", "a.org/x/y", "allow"), ("http://a.org", None, "none"), ("http://aa.org/x", "org/", "allow"),
            ("b.com/", None, "none"), ("ftp://b.com/", "b.com/", "block"), ("http://xb.com/", None, "none"), (None, None, "none"), ("", None, "none"), ("http://b.com/", "b.com/", "block")]
    pages = spark.createDataFrame([(i, u, "old") for i, (u, _, _) in enumerate(rows)] * 2, "page_id long, url string, host string")
    found = urls.judge(pages, rules, otherwise="none").collect()
    assert len(found) == 2 * len(rows)
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {i: r[1:] for i, r in enumerate(rows)}
    assert {r.verdict for r in urls.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:900] = vectors[7]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None, 1.0]), (5004, [1.0, 2.0]), rows[3]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>").where(neighbours.usable("vector"))
    assert table.count() == 3002
    pivots = neighbours.draw_pivots(table, 500)
    index = neighbours.build_index(table, pivots, most=11, shard_vectors=500)
    queries = table.where("id % 50 = 0 OR id = 5004").select(F.col("id").alias("query_id"), "vector")
    found: dict[int, list] = {}
    for r in neighbours.search(index, queries, pivots, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert 5004 not in found
    hits = 0
    for q in range(0, 3000, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        exact = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        hits += len(set(exact) & set(found[q]))
    assert hits >= 0.95 * 600
    assert found[150] == [7, *range(100, 109)]


@pytest.mark.parametrize("scale", [1e-25, 1e20])
def test_neighbours_of_tiny_and_huge_vectors(spark, scale):
    vectors = np.random.default_rng(6).normal(size=(200, 6)) * scale
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    pivots = neighbours.draw_pivots(table, 50)
    found = neighbours.search(neighbours.build_index(table, pivots, 11, 50), table.where("id < 9").withColumnRenamed("id", "query_id"), pivots, k=10).collect()
    for q in range(9):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [i for i in np.argsort(far) if i != q][:10]


def test_neighbours_in_an_empty_table(spark):
    nothing = spark.createDataFrame([], "id long, vector array<double>")
    pivots = neighbours.draw_pivots(nothing, 50)
    assert neighbours.search(neighbours.build_index(nothing, pivots, 11), nothing.withColumnRenamed("id", "query_id"), pivots, k=10).count() == 0


def test_urls_of_an_empty_table(spark):
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
