"""Blocks of web pages, and the labeller that tells articles from what surrounds them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wasteline.llm.main_text import Inputs, Labeller, _practice, main_text
from wasteline.llm.page_blocks import read_blocks

#: An invented page with a site title, a notice, an advert inside the article and comments below it.
NEWS = """<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body><header><h1>Daily News</h1><nav><a>World</a> <a>Sport</a></nav></header>
<div class="cookie-banner"><p>We use cookies to improve your experience.</p><button>OK</button></div>
<main><h1>Council votes for
 new bridge</h1><p>The council voted on Monday, after years of <b>debate</b>, for a&nbsp;bridge &amp; a road.</p>
<aside class="ad">Buy one, get one free at Shoe World!</aside><p>Work begins in spring.</p></main>
<section id="comments"><div class="comment"><b>Ann</b><p>At last! I have waited for this, too.</p></div></section><footer><p>&copy; Daily News</p></footer></body></html>"""


def test_blocks_are_whole_and_in_order():
    texts = lambda html: [block.text for block in read_blocks(html)]
    assert texts("a <b>b</b>\n\tc<br>d<p>e<p><b>f<td>g</td>&lt;h&gt; &amp") == ["a b c d", "e", "f", "g", "<h> &"]
    assert texts("<ul><li>a<li>b<ul><li>c</ul></ul><style>x</style><!-- y -->z<textarea>q</textarea>") == ["a", "b", "c", "z"]
    assert texts(None) == texts("") == texts("<div> \n</div><script>open") == []
    nested = read_blocks("<article class='big-Story'><p><a>link</a> text<p>next")
    assert nested[0].path == (("<article>", "big", "story"), ("<p>",)) == nested[1].path and nested[0].link_chars == 4
    assert len(texts("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>x" * 5000)) == 5001


def test_gradients_match_differences():
    labeller = Labeller(np.random.default_rng(1))
    labeller.weights = {k: v.astype(np.float64) for k, v in labeller.weights.items()}
    inputs, labels = _practice(range(3))
    loss = lambda: (np.logaddexp(0, labeller.read(inputs)[0]) - labels * labeller.read(inputs)[0]).sum()
    scores, kept = labeller.read(inputs, keep=True)
    grads = labeller.gradients(inputs, 1 / (1 + np.exp(-scores)) - labels, kept)
    for name, value in labeller.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), value.shape)
        value[at] += 1e-3
        above = loss()
        value[at] -= 2e-3
        assert (above - loss()) / 2e-3 == pytest.approx(grads[name][at], rel=0.02)
        value[at] += 1e-3


def test_articles_are_told_from_their_surroundings(spark):
    labeller = Labeller.train(1600)
    inputs, labels = _practice(range(10**6, 10**6 + 200))
    assert ((labeller.read(inputs)[0] >= 0) == labels).mean() > 0.99

    pages = [NEWS, None, "", "<script>", NEWS, "<article>" + "<p>One line of a very long article.</p>" * 20000 + "</article>"]
    table = spark.createDataFrame([(i, html, "clash") for i, html in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r.t for r in table.select("page_id", main_text(F.col("html"), labeller).alias("t")).collect()}
    assert got[0] == got[4] == "Council votes for new bridge\nThe council voted on Monday, after years of debate, for a bridge & a road.\nWork begins in spring."
    assert got[1] == got[2] == got[3] == ""
    assert got[5].count("\n") == 19999
    assert table.limit(0).select(main_text(F.col("html"), labeller)).count() == 0


def test_pages_are_read_alike_alone_and_together():
    labeller = Labeller(np.random.default_rng(2))
    pages = [read_blocks(NEWS), read_blocks("<p>a"), read_blocks("<p>a<p>b" * 600)]
    together = labeller.read(Inputs(pages))[0]
    alone = np.concatenate([labeller.read(Inputs([page]))[0] for page in pages])
    assert np.abs(together - alone).max() < 1e-4
