"""Main text of pages and vector search, on small rows that are made up for these tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetload.llm.vector_search import top_inner_products
from fleetload.llm.wrappers import align, extract_main_text, fixed_texts, main_text, page_blocks, page_fields

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp; chips</h1><p>One  <b>two</b><br>three<script>var a="</p>"</script><p>four &lt;5
<div class=comments><p>reader</p></div></article><aside>more</aside><form><p>search</p></form><footer>&copy; x</footer>"""


def test_article_without_its_surroundings():
    assert main_text(page_blocks(PAGE), set()) == "Fish & chips\nOne two three\nfour <5"


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- open", "<script>x", "<nav>only", "</div></p>"])
def test_broken_pages_have_no_text(page):
    assert main_text(page_blocks(page), set()) in ("", "<")


def test_wrapper_finds_slots_options_and_repeats():
    pages = ["<div><p>Follow us</p><h2>{}</h2>{}</div>".format(i, "<ul>" + f"<li>{i}a<li>{i}b" * i + "</ul>") for i in range(4)]
    wrapper = page_fields(page_blocks(pages[0]))
    for page in pages[1:]:
        wrapper = align(wrapper, page_fields(page_blocks(page)))
    assert [(x[0].rpartition("/")[2], x[1], x[2], x[3]) for x in wrapper] == [
        ("p", "Follow us", 4, False), ("h2", None, 4, False), ("li", None, 3, True)]
    assert fixed_texts(wrapper) == [["/div/p", "Follow us"]]


def test_template_text_of_a_host_is_left_out(spark):
    rows = [(i, f"http://a.example/{i}", f"<div><p>Follow us</p><p class=t>Story {i}</p></div>") for i in range(5)]
    rows += [(9, None, "<p>alone</p>"), (9, None, "<p>alone</p>"), (None, "http://b.example", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id if r.page_id is not None else -1, r.text, r.n_chars) for r in found) == [
        (-1, "", 0), *[(i, f"Story {i}", 7) for i in range(5)], (9, "alone", 5), (9, "alone", 5)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("copies", [3, 9])
def test_text_of_copied_pages_is_no_template(spark, copies):
    page = "<div><p>Follow us</p>{}<p class=t>Story {}</p></div>"
    rows = [(i, f"http://a.example/{i}", page.format("<h3>Part one</h3>", "x")) for i in range(copies)]
    rows += [(20 + i, f"http://a.example/{20 + i}", page.format("", i)) for i in range(5)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{i: "Part one\nStory x" for i in range(copies)}, **{20 + i: f"Story {i}" for i in range(5)}}


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = np.round(draw.normal(size=(700, 8)), 1)  # rounded, so that scores tie
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1100, [None] * 8, 0), (1200, [math.nan] * 8, 0), (1300, [math.inf] * 8, 0), (1400, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = top_inner_products(table, F.col("vec_id") % 100 == 0).toPandas()
    whole = np.floor(vectors * 1024).astype(int)
    assert sorted(found.query_id.unique()) == list(range(0, 700, 100))
    for q, own in found.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0
