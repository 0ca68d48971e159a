"""Main text of web pages: given pages against their article element, and small pages made up for the tests."""

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from gridbook.llm.extraction import extract_pages, extract_text, fit_weights, main_text

STORY = "The river rose again last night. Several roads north of the town are closed until Monday, the council said."
SECOND = "Residents are asked to check on their neighbours and to stay away from the banks."


def article_text(page):
    """The text between headings and paragraphs of the page's article element."""
    found = re.search("<article>(.*)</article>", page or "", re.S)
    blocks = re.split("</?(?:p|h1)>", found[1]) if found else []
    texts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
    return "\n\n".join(t for t in texts if t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_pages(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = {r.page_id: r for r in spark.read.parquet(f"{path}/pages.parquet").collect()}
    rows = extract_pages(spark, path).collect()
    assert len(rows) >= len(pages)
    for r in rows:
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, article_text(pages[r.page_id].html), len(r.text))


NOISY_ARTICLE = f"""<!doctype html><html><head><title>Flood</title><style>p > b {{}}</style></head><body class="has-sidebar">
<header><h1>The Daily Example</h1><form><p>Search all of our stories here today.</p><input name=q></form></header>
<div id="cookie-notice"><p>We use cookies to make this site better for you. Do you agree?</p></div>
<div class=menu><ul><li><a href=/>Home</a><li><a title="a > b" href=/s>Sport</a></ul></div>
<main><article><header><h2>Flood &amp; rain</h2></header><p>{STORY.replace("night.", "night.<!-- <p>no</p> -->")}
<aside><p>Read this too: ten ways to dry your boots in one evening.</p></aside>
<div class="share">Share this story with all of your friends!</div><ul><li>Road&nbsp;1<li>Road <b>2</b></ul><script>if (a < b) write("</p>")</script>
<p hidden>Loading more of the story, please wait.</p><p>{SECOND}<br>More   soon.</p>
<section id="comments"><article><p>Great piece, thank you so much for writing this!</p></article></section></article></main>
<div class="sidebar"><p>Most read stories of the week, chosen by our readers.</p></div>
<footer>&copy; The Daily Example. All rights reserved.</footer></body></html>"""
NOISY_TEXT = f"Flood & rain\n\n{STORY}\n\nRoad 1\n\nRoad 2\n\n{SECOND} More soon."

PLAIN_DIVS = f"""<body><div><a href=/>Home</a> <a href=/s>Sport</a> <a href=/w>Weather</a></div><table><tr><td><a href=/x>Ten more stories</a></td></tr></table>
<div><h1>Flood</h1><p>{STORY}</p><p>{SECOND}</p></div><div><a href=/i>Imprint</a> | <a href=/c>Contact</a></div>"""


@pytest.fixture(scope="module")
def weights(spark):
    return fit_weights(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet")))


def test_noise_inside_and_around_the_article(weights):
    assert main_text(NOISY_ARTICLE, weights) == NOISY_TEXT
    assert main_text(NOISY_ARTICLE, {}) == NOISY_TEXT


def test_page_without_an_article_element(weights):
    assert main_text(PLAIN_DIVS, weights) == f"Flood\n\n{STORY}\n\n{SECOND}"


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("   ", ""), ("<nav>Home</nav><p></p>", ""), ("only &lt;words&gt; here", "only <words> here"),
    ("<p>cut in a ta<b", "cut in a ta"), ("<p>1 < 2 & 3</p>", "1 < 2 & 3"), ("<script>never closed <p>x</p>", ""), ("<!-- never closed <p>x</p>", ""),
    (f"<form><nav>left open<article><p>{STORY}</p></article></form>", STORY), (f"<article class='tag-cookies'><p>{STORY}</p></article>", STORY),
    (f"<div><span class=ad>Buy <span>two</span> now!</span> {STORY}</div>", STORY),
])
def test_small_and_broken_pages(weights, page, text):
    assert main_text(page, weights) == text


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>Some words.</p>", "x"), (None, "u", "<p>Some words.</p>", "x")],
                               "page_id long, url string, html string, text string")
    assert fit_weights(df) == fit_weights(df.limit(0)) == {}
    rows = extract_text(df, {}).collect()
    assert sorted((r.page_id or 0, r.url or "", r.text) for r in rows) == [(0, "u", "Some words."), (0, "u", "Some words."), (1, "", "")]
    assert extract_text(df.limit(0), {}).count() == 0


def test_long_page(spark, weights):
    page = "<div>" * 300 + f"<article>{f'<p>{STORY}</p>' * 20_000}</article>"
    df = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert extract_text(df, weights).select(F.length("text")).first()[0] == 20_000 * (len(STORY) + 2) - 2
