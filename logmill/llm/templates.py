"""The main text of web pages, found with the templates that pages of the same host share.

A template is deduced from how often tokens occur on each page of a host.  Tokens are the elements, known
by the tags above them, and the blocks of text.  Tokens with the same occurrences on every page form an equivalence
class: they were put there together by the program that made the pages.  Elements are known by their
way down from the top of the page, so a class lies within the classes of the elements around it, and the classes make up a
template.  Texts of such a class belong to the template.  Everything else fills its slots, and the
element that holds most of what is written there is where the host's articles stand.

Comparing occurrences takes no list of pages: each page has a random weight, and equal weighted sums mean
equal occurrences.  Sums are built up task by task, so a host with a third of all pages is no burden.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.markup import CONTAINERS, Page, parse
from logmill.llm.storage import stored
from logmill.operators.joins import checked_broadcast, salted_join
from logmill.session import ship_package

#: Fewer pages than this may have a text in common by chance.
LEAST_PAGES = 20
#: Share of the written characters that the main element holds.
MAIN_SHARE = 0.6

_WEIGHT_BITS = 40
_FIELDS = ("pages", "n", "weighted", "chars", "linked", "page_chars")
_STATS_SCHEMA = "host string, token long, is_text boolean, is_container boolean, " + ", ".join(f"{c} long" for c in _FIELDS)
_FLUSH_TOKENS = 200_000
_KEPT_TEMPLATES = 100


def _hash(*values: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(values).encode("utf-8", "replace"), digest_size=8).digest(), "big") >> 1


def _text_token(page: Page, element: int, text: str) -> int:
    return _hash(page.roles[element], text)


def _written(page: Page) -> tuple[list[int], list[int]]:
    """Characters within each element, and how many of them are in links."""
    chars, linked = [0] * len(page.tags), [0] * len(page.tags)
    for element, text, links in page.blocks:
        chars[element] += len(text)
        linked[element] += min(links, len(text))
    for i in range(len(page.tags) - 1, 0, -1):  # elements come after those around them
        chars[page.parents[i]] += chars[i]
        linked[page.parents[i]] += linked[i]
    return chars, linked


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple, list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = list(zip(*((*key, *sums) for key, sums in found.items()), strict=True))
        types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), *[pa.int64()] * len(_FIELDS)]
        names = ["host", "token", "is_text", "is_container", *_FIELDS]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for batch in batches:
        for page_id, host, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
            page, weight = parse(html), _hash(page_id, html) % (1 << _WEIGHT_BITS)
            chars, linked = _written(page)
            tokens: dict[tuple, list[int]] = {}
            for i, (tag, role, dropped) in enumerate(zip(page.tags, page.roles, page.dropped, strict=True)):
                if not dropped:
                    sums = tokens.setdefault((host, role, False, tag in CONTAINERS), [0, 0, 0])
                    for j, n in enumerate((1, chars[i], linked[i])):
                        sums[j] += n
            for element, text, _ in page.blocks:
                tokens.setdefault((host, _text_token(page, element, text), True, False), [0, 0, 0])[0] += 1
            for key, (n, inside, links) in tokens.items():
                sums = found.setdefault(key, [0] * len(_FIELDS))
                for j, value in enumerate((1, n, n * weight, inside, links, chars[0])):
                    sums[j] += value
                sums[2] %= 1 << _WEIGHT_BITS
            if len(found) >= _FLUSH_TOKENS:
                yield rows()
                found.clear()
    if found:
        yield rows()


def deduce_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, main, menus, texts)`` for every host of ``pages(page_id, host, html)``: tokens of its template.

    ``main`` are elements that hold most of what is written on their pages, ``menus`` those with more links than
    other text, and ``texts`` the blocks of text that come with the template's elements on ``least_pages`` or more.
    """
    sums = [F.sum(c).alias(c) for c in _FIELDS if c != "weighted"]
    weighted = F.pmod(F.sum("weighted"), F.lit(1 << _WEIGHT_BITS)).alias("weighted")
    key = ["host", "token", "is_text", "is_container"]
    tokens = stored(pages.mapInArrow(_count_tokens, _STATS_SCHEMA).groupBy(*key).agg(*sums, weighted), "page-tokens")

    occurrences = ["host", "pages", "n", "weighted"]
    frequent = tokens.filter(F.col("pages") >= least_pages)
    classes = frequent.filter("not is_text").select(*occurrences).distinct()
    texts = frequent.filter("is_text").join(classes, occurrences, "left_semi").select("host", "token", F.lit("texts").alias("part"))
    containers = tokens.filter("is_container")
    main = containers.filter((F.col("n") == F.col("pages")) & (F.col("chars") >= MAIN_SHARE * F.col("page_chars")))
    menus = containers.filter(2 * F.col("linked") > F.col("chars"))
    parts = texts.union(main.select("host", "token", F.lit("main"))).union(menus.select("host", "token", F.lit("menus")))
    listed = [F.collect_list(F.when(F.col("part") == p, F.col("token"))).alias(p) for p in ("main", "menus", "texts")]
    none = tokens.filter("token = 0").select("host", "token", F.lit("none"))
    return parts.union(none).groupBy("host").agg(*listed)


def main_text(html: str, main: set[int], menus: set[int], texts: set[int]) -> str:
    """The article's blocks of text, parted by blank lines, given the tokens of its host's template."""
    page = parse(html)
    blocks = [(e, t) for e, t, _ in page.blocks if _text_token(page, e, t) not in texts] if texts else [b[:2] for b in page.blocks]
    if any(page.article[e] for e, _ in blocks):
        return "\n\n".join(t for e, t in blocks if page.article[e])
    inside, menu = [False] * len(page.tags), [False] * len(page.tags)
    # Of the elements that hold most of the text, one within the other, the innermost counts.
    chosen = max((i for i, role in enumerate(page.roles) if role in main and not page.dropped[i]), default=0)
    for i in range(len(page.tags)):
        inside[i] = i == chosen or inside[page.parents[i]] or page.tags[i] == "h1"
        menu[i] = page.roles[i] in menus or (i > 0 and menu[page.parents[i]])
    return "\n\n".join(t for e, t in blocks if inside[e] and not menu[e])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple] = {}
    for batch in batches:
        texts = []
        columns = [batch.column(c) for c in ("host", "html", "main", "menus", "texts")]
        for host, html, *template in zip(*columns, strict=True):
            host = host.as_py()
            if host not in known:
                if len(known) == _KEPT_TEMPLATES:
                    known.clear()
                known[host] = tuple(set(t.as_py()) for t in template)
            texts.append(main_text(html.as_py(), *known[host]))
        column = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), column], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The main text of every page of ``pages(page_id, url, html)``: ``page_id``, ``url``, ``text``, ``n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments.  Where a page marks its article or main part, the text is what stands there; elsewhere,
    what stands in the element that the host's template keeps for it.  Character references are decoded, white space
    within a block becomes one space, and blocks are parted by a blank line.

    A null or empty ``html`` has an empty text.  Pages without a host in their ``url`` share one template.  Every
    row gives one row, repeated ids too; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = stored(deduce_templates(pages.select("page_id", "host", "html"), least_pages), "page-templates")
    few, small = checked_broadcast(templates)
    joined = pages.join(few, "host") if small else salted_join(pages, templates, "host")
    texts = joined.mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
