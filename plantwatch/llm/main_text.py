"""Main text of web pages by composite text density.

Every element of a page is rated by its characters per tag, lowered where many of
the characters are links.  An article is where dense elements stand side by side, so
the element whose children have the largest sum of densities marks it.  How far the
article reaches is decided by the least density on the way from that element up to
the body: neighbours at least as dense belong to it as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.stored import free_name
from plantwatch.llm.words import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
RAW = frozenset("script style noscript template textarea title iframe xmp".split())
#: Elements that never hold article text, and names in class, id or role that say the same.
ASIDE = frozenset("head nav footer aside form button select option dialog menu object canvas svg audio video".split()) | RAW
ASIDE_WORDS = frozenset("ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent disqus footer masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo "
                        "promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary "
                        "contentinfo search".split())
#: What such a name may be joined with, as in "comments-area"; with other words it says something else, as in "comments-open".
_AROUND = frozenset("area bar block body bottom box btn button col column container content desktop footer header inner item items left link "
                    "links list main mobile outer page panel posts primary right section secondary site slot text title top unit wrap wrapper".split())
#: Where a new element ends an open one without an end tag, unless one of the last group stands between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that may stand in a head; any other one, or text, ends a head without an end tag.
IN_HEAD = frozenset("html head base link meta title style script noscript template".split())
_ENCLOSING = frozenset({"table", "td", "th", "li", "button", "object", "div", "article", "section", "body", "blockquote"})

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
_UNSEEN = re.compile(r"(?:^|\s)(?:aria-hidden\s*=\s*[\"']?true|style\s*=\s*(?:\"[^\"]*|'[^']*)display\s*:\s*none)", re.I)
_PART = re.compile(r"[^a-z]+")


def names_an_aside(name: str) -> bool:
    """Whether a class, id or role is that of a menu, an advert, comments and the like, taken as a whole."""
    parts = set(filter(None, _PART.split(name.lower())))
    return not ASIDE_WORDS.isdisjoint(parts) and parts <= ASIDE_WORDS | _AROUND


def is_hidden(attributes: str) -> bool:
    """Whether an element isn't shown: by an attribute of its own, not by a word in another one's value."""
    return "hidden" in _VALUE.sub(" ", attributes).lower().replace("/", " ").split() or bool(_UNSEEN.search(attributes))


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is something beside the article.  Headings and the page's own frame are never judged by their names."""
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main") or len(tag) == 2 and tag[0] == "h" and tag[1].isdigit():
        return False
    return is_hidden(attributes) or any(map(names_an_aside, " ".join("".join(m) for m in _NAMES.findall(attributes)).split()))


class Page:
    """The elements of a page in document order, each with its parent and its own text."""

    def __init__(self, html: str):
        self.tag, self.parent, self.text_of, self.texts = ["body"], [0], [], []
        self.aside, self.article, self.links = [False], [False], [0]
        stack, opened, at, end = [0], Counter(), 0, len(html)
        while at < end:
            found = _TAG.search(html, at)
            stop = found.start() if found else end
            if opened["head"] and self.tag[stack[-1]] == "head" and html[at:stop].strip():
                self._close(stack, opened, {"head"}, frozenset())
            if stop > at and not self.aside[stack[-1]]:
                self._add(stack[-1], unescape(html[at:stop]))
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
            if not tag:
                continue
            if closing:
                if opened[tag]:
                    self._close(stack, opened, {tag}, _ENCLOSING if tag in INLINE else frozenset())
                if tag not in INLINE:
                    self._add(stack[-1], " ")
                continue
            if opened["head"] and tag not in IN_HEAD:
                self._close(stack, opened, {"head"}, frozenset())
            if tag not in INLINE:
                if opened["p"]:
                    self._close(stack, opened, {"p"}, _ENCLOSING)
                if tag in ENDS and any(opened[t] for t in ENDS[tag][0]):
                    self._close(stack, opened, *ENDS[tag])
                self._add(stack[-1], " ")
            if tag in RAW:
                raw = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
                at = raw.start() if raw else end
            if tag in VOID or tag in ("html", "body"):
                continue
            top, k = stack[-1], len(self.tag)
            self.tag.append(tag)
            self.parent.append(top)
            self.article.append(self.article[top] or tag in ("article", "main"))
            self.aside.append(self.aside[top] or is_aside(tag, attributes, self.article[top]))
            self.links.append(self.links[top] or int(tag == "a"))
            stack.append(k)
            opened[tag] += 1

    def _add(self, node: int, text: str) -> None:
        if not self.aside[node]:
            self.text_of.append(node)
            self.texts.append(text)

    def _close(self, stack: list[int], opened: Counter, tags: set[str], enclosing: frozenset | set) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = self.tag[stack[depth]]
            if tag in tags:
                for k in stack[depth:]:
                    opened[self.tag[k]] -= 1
                del stack[depth:]
                return
            if tag in enclosing:
                return

    def densities(self) -> list[float]:
        """Link-adjusted characters per tag of every element; elements beside the article have none."""
        n = len(self.tag)
        chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        for k, text in zip(self.text_of, self.texts):
            size = len("".join(text.split()))
            chars[k] += size
            link_chars[k] += size * self.links[k]
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            if not self.aside[k]:
                chars[up] += chars[k]
                link_chars[up] += link_chars[k]
                tags[up] += tags[k] + 1
                link_tags[up] += link_tags[k] + (self.tag[k] == "a")
        page = link_chars[0] / max(1, chars[0])
        return [c / max(1, t) * log(max(1.0, c / max(1, lc) * max(1, t) / max(1, lt)) + 1)
                / log(1 + log(c / max(1, c - lc) * lc + page * c + e))
                for c, t, lc, lt in zip(chars, tags, link_chars, link_tags)]

    def main_text(self) -> str:
        density, n = self.densities(), len(self.tag)
        total = [0.0] * n
        for k in range(1, n):
            total[self.parent[k]] += density[k]
        best = total.index(max(total))
        inside = [False] * n
        inside[best], path = True, [best]
        while path[-1]:
            path.append(self.parent[path[-1]])
        least = min(density[k] for k in path)
        above = set(path)
        for k in range(1, n):
            if self.parent[k] in above and k not in above and density[k] >= least:
                inside[k] = True
        for k in range(1, n):
            inside[k] = inside[k] or inside[self.parent[k]]
        return " ".join("".join(t for k, t in zip(self.text_of, self.texts) if inside[k]).split())


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page, from its whole HTML, in one pass without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; nothing else is.  Character references are decoded, white space
    becomes one space and blocks are joined by one.  Null or empty HTML and pages without
    text give the empty text; broken markup is read as far as it goes.  All columns and
    repeated rows stay; if ``into`` is taken, underscores are added to its name.
    """
    into = free_name(pages, into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, html_column):
            texts = [Page(h).main_text() if h else "" for h in b.column(html_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], [*b.schema.names, into])

    return pages.mapInArrow(run, pages.withColumn(into, F.lit(None).cast("string")).schema)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every stored page and its length."""
    pages = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
