"""Pages whose markup uses words like comments, search or hidden for something else; all of them are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantwatch.llm.main_text import extract_main_text

SENTENCE = "The harbour was quiet that morning, and only two boats had left before sunrise."
TEXT = f"<p>{SENTENCE}</p>" * 6
BESIDE = ("<nav class='top-menu'><a href='/'>home</a></nav><aside>weather</aside><div class='site-sidebar'>latest</div>",
          f"<div id='comments-area'><p>I disagree. {SENTENCE}</p></div><ol class='comment-list'><li>me too</li></ol>"
          "<div class='cookie-notice-box'>we use cookies</div><footer>imprint</footer>")


@pytest.mark.parametrize("article,more", [
    (f'<article class="post comments-open">{TEXT}</article>', ""),
    (f'<div class="post category-social tag-search">{TEXT}</div>', ""),
    (f'<div title="The hidden treasure">{TEXT}</div>', ""),
    (f'<article><h2 id="search-options">Where to look</h2>{TEXT}</article>', "Where to look "),
    (f'<article><section id="related-work">{TEXT}</section></article>', ""),
    (f'<div>{TEXT}<p hidden>{SENTENCE}</p><p style="color:red; display: none">{SENTENCE}</p></div>', ""),
])
def test_names_are_taken_as_a_whole(spark, article, more):
    html = f"<html><head><title>t</title></head><body>{BESIDE[0]}{article}{BESIDE[1]}</body></html>"
    pages = spark.createDataFrame([(1, html), (1, html), (2, None), (3, "")], "page_id long, html string").withColumn("text", F.lit("own"))
    rows = sorted((r["page_id"], r["text"], r["text_"]) for r in extract_main_text(pages).collect())
    assert rows == [(1, "own", more + " ".join([SENTENCE] * 6))] * 2 + [(2, "own", ""), (3, "own", "")]
