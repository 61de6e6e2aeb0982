"""Main text of web pages, by deducing each site's page template.

Pages of one host share a template. Elements and texts that occur equally often on each of
its pages have the same occurrence vector and form an equivalence class. A class is valid if
it holds elements that enclose others and stand once on each of several different pages.
Valid classes nest as their elements do: those of the page frame are on all pages of the
host, those of one type of page on some. Texts of a valid class are the template's own.

What differs between pages fills the template's slots. The article's slot is the innermost
element of the template that still holds nearly all of it, headings included; everything in
it is extracted but for what its markup sets aside, such as menus or reader comments. Where
too few pages are known, the page's own ``article`` element is the slot.

Vectors are compared by an order-free sum of hashes, one row per token, so a host with a
third of all pages is counted in many tasks. Each page is parsed once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.session import materialize

#: Different pages of a host that must show an element before it counts as template.
MIN_PAGES = 4
#: Share of the text that differs between pages, and of such headings, that the article's slot holds.
SLOT_SHARE = 0.9

#: Elements that hold no text of their own.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start and end part a page's text into blocks.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that are never part of the main text.
ASIDE = frozenset(
    "aside button canvas dialog footer form head header iframe math menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words in an element's class, id or role that tell the same.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An open element that the start of another one ends: each cannot hold its like.
CLOSED_BY_LIKE = frozenset("p li dt dd tr td th option".split())
#: Words that say where or how an element stands; the word before them tells what it is.
PLACING = frozenset(
    "area bar block bottom box button buttons column container content form group inner item items left links list "
    "outer panel right row section top wrap wrapper".split()
)
#: Elements that can be a slot.
HOLDERS = frozenset("article body div html main section table tbody td tr".split())
_NAME = re.compile(r"[a-z]+")


def _set_aside(names: str) -> bool:
    """Whether a class, id or role names something beside the article: ``cookie-notice``, not ``notice-of-meeting``."""
    for name in names.lower().split():
        words = _NAME.findall(name)
        while len(words) > 1 and words[-1] in PLACING:
            words.pop()
        if words and words[-1] in ASIDE_NAMES:
            return True
    return False


@lru_cache(maxsize=10_000)
def _mark(token: str) -> int:
    """A token as a signed 64-bit number."""
    return xxhash.xxh64_intdigest(token.encode("utf-8", "surrogatepass")) - (1 << 63)


class _Page(HTMLParser):
    """Cuts a page into the blocks of text that its markup does not set aside.

    ``blocks`` holds ``(text, is a heading, in an article element, marks of the elements
    around it)``; ``holders`` counts the elements that can be a slot, by mark.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements: name, set aside, path from the root.
        self.open: list[tuple[str, bool, str]] = []
        self.blocks: list[tuple[str, bool, bool, list[int]]] = []
        self.holders: Counter[int] = Counter()
        self.text: list[str] = []

    def _in_article(self) -> bool:
        return any(tag in ("article", "main") for tag, *_ in self.open)

    def cut(self) -> None:
        if (text := " ".join("".join(self.text).split())) and not any(aside for _, aside, _ in self.open):
            within = []
            for tag, _, path in self.open:
                if tag in HOLDERS:
                    within.append(_mark(path))
                if tag in ("article", "main"):
                    break  # an article is one slot, whatever parts it has
            heading = any(tag in ("h1", "h2", "h3") for tag, *_ in self.open)
            self.blocks.append((text, heading, self._in_article(), within))
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.cut()
            self._end_paragraph()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in CLOSED_BY_LIKE and self.open and self.open[-1][0] == tag:
            self.open.pop()
        if tag in EMPTY:
            return
        if tag in ("article", "main"):  # a page's head parts end where its article begins, closed or not
            while self.open and self.open[-1][0] in ("head", "nav", "header", "title"):
                self.open.pop()
        named = {k: v for k, v in attrs if k in ("class", "id", "role") and v}
        in_article = self._in_article()
        aside = tag in ASIDE and not (tag == "header" and in_article)  # an article's header is its title
        aside |= tag not in ("html", "body", "article", "main") and any(map(_set_aside, named.values()))
        path = (self.open[-1][2] if self.open else "") + "/" + tag
        if tag in HOLDERS:
            path += re.sub(r"\d+", "", "".join(f" {k}={named[k]}" for k in ("class", "id") if k in named))
            if not in_article:
                self.holders[_mark(path)] += 1
        self.open.append((tag, aside, path))

    def _end_paragraph(self) -> None:
        """A block cannot stand inside a paragraph, so it ends one that was left open."""
        names = [n for n, *_ in self.open]
        if "p" in names:
            at = len(names) - 1 - names[::-1].index("p")
            if not BLOCKS.intersection(names[at + 1 :]):
                del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.cut()
        names = [n for n, *_ in self.open]
        if tag in names:
            del self.open[len(names) - 1 - names[::-1].index(tag) :]

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def close(self) -> None:
        super().close()
        self.cut()


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            rows = []
            for html in part["html"]:
                page = _Page()
                page.feed(html or "")
                page.close()
                left = Counter(text for text, *_ in page.blocks)
                # A text's first place on the page carries how often it stands there.
                marks = [
                    {"mark": _mark(text), "n": left.pop(text, 0), "size": len(text), "heading": heading, "article": article, "within": within}
                    for text, heading, article, within in page.blocks
                ]
                rows.append(([text for text, *_ in page.blocks], marks, [{"mark": m, "n": n} for m, n in page.holders.items()]))
            texts, marks, holders = zip(*rows, strict=True)
            yield part[["page_id", "url", "host", "page"]].assign(texts=texts, marks=marks, holders=holders)


def _vector() -> Column:
    return F.sum(F.shiftright(F.xxhash64("page", "n"), 24)).alias("vector")


def site_templates(pages: DataFrame) -> DataFrame:
    """``[host, slots]``: marks of the elements that hold the articles of a host, innermost first.

    ``pages`` holds parsed pages. Pages delivered twice count once; a host needs
    ``MIN_PAGES`` different pages to have a template.
    """
    named = pages.filter("host is not null").select("host", "page", "marks", "holders")
    holders = named.select("host", "page", F.explode("holders").alias("h")).select("host", "page", "h.*")
    frame = holders.groupBy("host", "mark").agg(_vector(), F.count_distinct("page").alias("on_pages"), F.max("n").alias("most"))
    frame = materialize(frame.filter(f"on_pages >= {MIN_PAGES} and most = 1"), "template-elements")
    texts = named.select("host", "page", F.explode("marks").alias("m")).select("host", "page", "m.mark", "m.n").filter("n > 0")
    classes = texts.groupBy("host", "mark").agg(_vector(), F.count(F.lit(1)).alias("on_pages")).filter(f"on_pages >= {MIN_PAGES}")
    fixed = classes.join(frame.select("host", "vector"), ["host", "vector"], "left_semi")
    fixed = materialize(fixed.groupBy("host").agg(F.collect_set("mark").alias("fixed")), "template-texts")

    known = named.join(fixed, "host", "left")
    own = F.filter("marks", lambda m: ~F.coalesce(F.array_contains("fixed", m["mark"]), F.lit(False)))

    def size(blocks: Column) -> Column:
        return F.aggregate(blocks, F.lit(0).cast("long"), lambda total, m: total + m["size"])

    def headings(blocks: Column) -> Column:
        return F.filter(blocks, lambda m: m["heading"])

    held = known.select("host", own.alias("own"), F.explode("holders.mark").alias("mark"))
    inside = F.filter("own", lambda m: F.array_contains(m["within"], F.col("mark")))
    held = held.select("host", "mark", "own", inside.alias("inside")).groupBy("host", "mark").agg(
        F.sum(size(F.col("own"))).alias("text"),
        F.sum(size(F.col("inside"))).alias("text_inside"),
        F.sum(size(headings(F.col("own")))).alias("titles"),
        F.sum(size(headings(F.col("inside")))).alias("titles_inside"),
        F.max(F.array_max(F.transform("inside", lambda m: F.array_position(m["within"], F.col("mark"))))).alias("depth"),
    )
    slots = held.filter(f"text_inside > 0 and text_inside >= {SLOT_SHARE} * text and titles_inside >= {SLOT_SHARE} * titles")
    slots = slots.join(frame.select("host", "mark"), ["host", "mark"], "left_semi")
    innermost_first = F.sort_array(F.collect_list(F.struct("depth", "mark")), asc=False)
    return slots.groupBy("host").agg(innermost_first["mark"].alias("slots"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``[page_id, url, text]``, one row per page.

    The text of the article without menus, page headers, footers, sidebars, notices, adverts,
    forms and reader comments. Character references are decoded, white space within a block
    becomes one space, and blocks are joined in page order by an empty line. A null or empty
    page has an empty text. A page of no readable or too small a host, or without text in its
    template's slot, gives its ``article`` or ``main`` element, else all blocks that are not
    set aside. Other columns are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1))
    rows = pages.select("page_id", "url", F.when(host != "", host).alias("host"), F.xxhash64("html").alias("page"), "html")
    mark = "struct<mark: long, n: int, size: int, heading: boolean, article: boolean, within: array<long>>"
    schema = f"page_id {kind}, url string, host string, page long, texts array<string>, marks array<{mark}>, holders array<struct<mark: long, n: int>>"
    parsed = materialize(rows.mapInPandas(_parsed, schema), "parsed-pages")
    templates = materialize(site_templates(parsed), "site-templates")

    def text_of(chosen) -> Column:
        blocks = F.filter(F.arrays_zip("texts", "marks"), lambda b: chosen(b["marks"]))
        return F.when(F.size(blocks) > 0, F.array_join(blocks["texts"], "\n\n"))

    slot = F.get(F.array_intersect("slots", "holders.mark"), F.lit(0))
    found = parsed.join(templates, "host", "left").withColumn("slot", slot)
    text = F.coalesce(
        text_of(lambda m: F.array_contains(m["within"], F.col("slot"))), text_of(lambda m: m["article"]), F.array_join("texts", "\n\n")
    )
    return found.select("page_id", "url", text.alias("text"))
