"""Main texts of made-up pages that mark up their surroundings in different ways."""

from __future__ import annotations

import time

import pytest

from tarmac.llm import wrappers
from tarmac.llm.common import ship_package

STORY = "<h1>Title</h1><p>The story.</p>"


@pytest.mark.parametrize("page", [
    f"<main><article>{STORY}</article><section class='comments'><p>me too</p></section><section class='related-posts'><p>Other</p></section></main>",
    f"<article>{STORY}<div class='ad'>buy</div><div class='comments'>me too</div></article>",
    f"<article class=post>{STORY}</article><article class='comment-body'><p>me too</p></article>",
    f"<article>{STORY}</article><div class='sidebar'><article><p>Other</p></article></div>",
    f"<div class='with-sidebar search'><div id='comments'><article><p>me</p></article></div><article>{STORY}</article></div>",
])
def test_only_the_story_is_kept(page):
    assert wrappers.extract(f"<body>{page}</body>") == "Title\nThe story."


def test_headings_that_articles_share_stay():
    pages = [f"<article><h1>Study {i}</h1><p>text {i} of some length</p><h2>Results</h2><p>found {i} things</p><p>All rights reserved</p></article>" for i in range(5)]
    template = frozenset(wrappers.induce(pages))
    assert wrappers.extract(pages[2], template).split("\n") == ["Study 2", "text 2 of some length", "Results", "found 2 things"]


def test_deep_and_long_pages(spark):
    ship_package(spark)
    deep = ["<div>" * 10_000 + f"text {i}" + "<b>" * 10_000 + " end" for i in range(4)]
    long = ["<body>" + "".join(f"<h2>part {i} {j}</h2><p>text {i} {j}</p>" for j in range(5000)) for i in range(4)]
    start = time.monotonic()
    wrappers.induce(long)
    assert time.monotonic() - start < 60
    rows = [(i, "http://a.example/x", p) for i, p in enumerate(deep)] + [(i, "http://b.example/x", p) for i, p in enumerate(long)] * 2
    found = wrappers.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows) and {r.text for r in found if r.url == "http://a.example/x"} == {f"text {i} end" for i in range(4)}
    assert all(r.text.count("\n") == 9999 for r in found if r.url == "http://b.example/x")


def test_empty_table(spark):
    ship_package(spark)
    assert wrappers.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
