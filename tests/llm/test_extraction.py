"""Main text of made-up pages, and the cut against all labellings of small graphs."""

import html
import itertools
import os
import random
import re
import time

import pytest

from basketlake.llm import extraction

MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>All our stories, sorted by date.</a></li></ul>"
PROSE = "The river rose by two metres overnight, and the ferry stopped at noon."
PAGES = {
    "article": (f"<nav>{MENU}</nav><article><h1>Flood &amp; ferry</h1><p><b>{PROSE}<br>Yes.<p>Short.</article><footer>&copy; us. All rights.</footer>",
                f"Flood & ferry\n{PROSE} Yes.\nShort."),
    "no semantic tags": (f"<div class='topMenu'>{MENU}</div><div><h2>Flood</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div><div id=footer>Contact us by mail, please.</div>",
                         f"Flood\n{PROSE}\nShort.\n{PROSE}"),
    "clutter inside": (f"<main><header><h1>Flood</h1></header><p>{PROSE}</p><div class='ad-box'>{PROSE}</div><aside>{PROSE}</aside><p>a\n\t b&nbsp;c</p>"
                       f"<form><p>{PROSE}</p></form><section id='comments'><p>{PROSE}</p></section></main><div class='cookie-notice'>{PROSE}</div>",
                       f"Flood\n{PROSE}\na b c"),
    "scripts and broken markup": (f"<head><title>T</title></head><article><script>var t='</p><p>no';</script><style>p{{}}</style><!-- <p>no</p> --></div></span><p title='a>b'>{PROSE}<script>cut",
                                  PROSE),
    "plain": ("  just\ntext ", "just text"), "empty": ("", ""), "null": (None, ""), "tags only": ("<div><p></p></div>", ""),
}


LINKED = f"<p><a href='/x'>{PROSE}</a></p>"
PAGES |= {
    "harmless attributes": (f"<main class='flex hidden md:block'><article data-title='The hidden cost' data-id='menu'><p>{PROSE}</p></article></main>", PROSE),
    "hidden": (f"<article><p>{PROSE}</p><div hidden>{PROSE}</div><div aria-hidden=true>{PROSE}</div><div style='display: none'>{PROSE}</div></article>", PROSE),
    "linked paragraph": (f"<div><p>{PROSE}</p>{LINKED}<p>{PROSE}</p></div>", f"{PROSE}\n{PROSE}"),
    "short page": ("<div><p>Closed today</p></div>", "Closed today"),
    "small adverts": (f"<article><p class='advert'>{PROSE}</p><p>The river <span class='ad'>buy boats</span>rose.</p></article>", "The river rose."),
    "menu and notice inside": (f"<article><p>{PROSE}</p>{MENU}<p>We use cookies to improve this page.</p><p>{PROSE}</p></article>", f"{PROSE}\n{PROSE}"),
    "names that only sound like clutter": (f"<article><section class='related-work'><p>{PROSE}</p></section><div class='share-price-table'><p>{PROSE}</p></div>"
                                           "<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math>.</p></article>", f"{PROSE}\n{PROSE}\nSo a=2."),
    "unclosed quote": (f"<article><p title='it>{PROSE}</p></article>", PROSE),
}


@pytest.mark.parametrize("page", ["<a title='x>" * 40_001, '<p "' * 160_000, "<!" * 200_000, "<b <i" * 100_000, "<p class=" + "a-" * 200_000, "<ul><li>" * 30_000])
def test_time_grows_in_line_with_broken_pages(page):
    start = time.monotonic()
    extraction.main_text(page)
    assert time.monotonic() - start < 3


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert extraction.main_text(page) == want


@pytest.mark.parametrize("around", [
    "<body class='has-sidebar'>", "<body class='header-fixed'>", "<div class='page with-comments'>", "<div id=header-layout><div class='no-sidebar'>",
    "<html class='cookies'><body><form id=search-page>",
])
def test_names_around_the_article_do_not_hide_it(around):
    article = f"<article class='post comments-open'><h1>Flood</h1><p>{PROSE}</p><p>{PROSE}</p></article>"
    clutter = f"<div class=sidebar><article>{PROSE}</article></div><section id=comments><article class=comment>{PROSE}</article></section>"
    assert extraction.main_text(f"{around}<nav>{MENU}</nav>{article}{clutter}") == f"Flood\n{PROSE}\n{PROSE}"


@pytest.mark.parametrize("before", [
    "<html><head><title>T</title><meta charset=utf-8><style>p{}</style><body>", "<head><title>T</title>", "<head><title>T<body>",
    "<svg viewBox='0 0 1 1'/>", "<math />", "<svg><path d='M0'/><text>no</text></svg>", "<button>", "<script>'<p>no</p>'</script >",
])
def test_silent_elements_end_where_the_text_begins(before):
    assert extraction.main_text(f"{before}<article><p>{PROSE}</p><svg class=icon /><p>{PROSE}</p></article><svg></svg>") == f"{PROSE}\n{PROSE}"


def test_many_unclosed_elements_take_no_longer_than_their_number():
    assert extraction.main_text("<button><svg>" * 100_000 + f"<article><p>{PROSE}</p></article>") == PROSE


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(1, 8)
        costs = [(rng.randrange(6), rng.randrange(6)) for _ in range(n)]
        edges = [(a, b, rng.randrange(4)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def price(content):
            return sum(c[0] if not x else c[1] for c, x in zip(costs, content)) + sum(w for a, b, w in edges if content[a] != content[b])

        got = extraction.minimum_cut(costs, iter(edges))
        assert price(got) == min(map(price, itertools.product([True, False], repeat=n)))


def test_pages_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet")
    pages = spark.read.parquet(path)
    rows = {r.page_id: r.text for r in extraction.extract_main_text(pages).collect()}
    for r in pages.collect():
        inside = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", x.replace("<br>", " ")) for x in re.split("</?p>|</?h1>", inside))
        want = [" ".join(html.unescape(x).split()) for x in blocks]
        assert rows[r.page_id] == "\n".join(x for x in want if x)


def test_odd_rows(spark):
    rows = [(1, "x", None), (None, None, ""), (1, "x", None), (2, None, f"<p>{PROSE}</p>" * 3000)]
    got = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, text string, html string")).collect()
    assert sorted(r.text.count("\n") for r in got) == [0, 0, 0, 2999]
