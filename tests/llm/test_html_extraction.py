"""Main texts of made-up pages: held-out layouts, a page written out, and broken markup."""

import random
from collections import Counter

import pytest

from tessera.llm.html_extraction import Blocks, extract_text, train
from tessera.llm.page_layouts import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header class=masthead><a href=/>Daily Example</a></header>
<nav><ul><li><a href=/a>Home<li><a href=/b>Sport</ul></nav>
<div class="cookie-notice">We use cookies. Accept them all?</div>
<article><header><h1>Rain &amp; wind</h1></header>
<p>The <b>first</b>
  paragraph&nbsp;ends <script>track()</script>here.<p>The second one is short.
<div class=advert>Buy umbrellas now.</div>
<p>A third paragraph follows, with a <a href=/c>link</a> in it.</p>
<ul><li>One more point to read here.</li></ul>
<form><label>Your mail</label><input><button>Subscribe</button></form></article>
<section class="comments"><h3>Comments</h3><p>I did not like this article at all. It was too long.</p></section>
<aside class=sidebar><h3>Related</h3><a href=/d>Snow and ice</a></aside>
<footer>&copy; Daily Example</footer>"""


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages(800))


def test_unseen_layouts(model):
    right = found = wanted = 0
    for page, text in labelled_pages(500, seed=1):
        got, want = (Counter(t.split("\n")) for t in (model.main_text(page), text))
        right, found, wanted = right + (got & want).total(), found + got.total(), wanted + want.total()
    assert right / found > 0.98 and right / wanted > 0.98


def test_page_with_all_parts(model):
    assert model.main_text(PAGE).split("\n") == [
        "Rain & wind", "The first paragraph ends here.", "The second one is short.",
        "A third paragraph follows, with a link in it.", "One more point to read here."]


def test_broken_deep_and_long_pages(model):
    rng = random.Random(2)
    pieces = ["<", ">", "<p", "</", "<!", "<![", "<![x[", "]]>", "<!--", "-->", "&", "&#x110000;", "<a href='", "text ", "<div>", "</p>", "\x00", "<script>", "<br/>", "<td>", "<tr>", "<li>"]
    for _ in range(3000):
        Blocks("".join(rng.choices(pieces, k=rng.randrange(12))))
    assert Blocks("<div>" * 50_000 + "<b>deep" + "</p></b>" * 50_000).blocks[0][2] == "deep"
    long = "A sentence of the text. " * 100_000
    assert model.main_text(f"<article><p>{long}</p></article>") == long.strip()


def test_rows(spark, model):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (None, "w", "<nav>Menu</nav>", "x"), (1, "u", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    want = {1: model.main_text(PAGE), 2: "", 3: "", None: ""}
    got = extract_text(pages, model).collect()
    assert len(got) == 5 and all(r.text == want[r.page_id] for r in got)
    assert extract_text(pages.limit(0), model).count() == 0
