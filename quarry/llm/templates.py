"""The main text of web pages, without what a site repeats on its pages.

Every element of a page is hashed with all it contains. Spark counts these hashes
per host, and what recurs on most of a host's pages is its template: such subtrees
are deleted. Menus, notices, adverts and the like often differ from page to page;
they are told by their elements and by the names sites give them.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.files import slices
from quarry.session import materialize

#: What stands between a tag's name and its end. A quote counts only after an equals sign, and an open one goes on to the page's end.
INSIDE = r"""(?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+"""
#: Comments, elements whose content isn't markup, other tags, declarations. Each runs to the page's end if nothing ends it, so no part is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|iframe|textarea|title)(?![^\s/>]){INSIDE}(?:>.*?(?:</\1(?![^\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({INSIDE})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tr ul""".split())
#: Elements that end where another of their kind, or a block within a paragraph, begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
UNWANTED = frozenset("nav footer aside form menu head dialog template svg select button math object".split())
#: Elements that hold a page or its article, so they are never part of a template or furniture.
WHOLE = frozenset("html body main article".split())
UNWANTED_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav
    navbar navigation breadcrumb breadcrumbs cookie cookies consent notice gdpr popup modal overlay newsletter subscribe signup login
    comment comments respond disqus share sharing social related recommended masthead footer header toolbar pagination pager search
    contentinfo complementary dialog alert""".split())
#: Words that such names are joined with; others, as in no-sidebar or has-comments, change what a name says.
PLAIN_PARTS = frozenset("site page top bottom left right inner outer box bar block list item items area section container wrapper wrap widget links form".split())
BREAK = "\0"


@lru_cache(100_000)
def names_furniture(name: str) -> bool:
    """Whether a whole class name, id or role is one that sites give to furniture."""
    parts = [x for x in re.split(r"[-_]+", name.lower()) if x]
    return not UNWANTED_NAMES.isdisjoint(parts) and all(x in UNWANTED_NAMES or x in PLAIN_PARTS or x.isdigit() for x in parts)


def is_furniture(attributes: str, may_be_named: bool) -> bool:
    """Whether a tag's ``attributes`` hide it or, if ``may_be_named``, name it as furniture."""
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "style" and NOT_SHOWN.search(value):
            return True
        if may_be_named and name in ("class", "id", "role") and any(map(names_furniture, value.split())):
            return True
    return False


def read_page(page: str | None, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """The main text of a page and the hashes of its elements that hold text.

    Elements that hold the whole page or article have no hash there. Elements whose hash is in ``template`` are left out of the text. If the page marks
    articles (or a main part), only these count, else the whole body.
    """
    out, hashes, articles = [BREAK], set(), []
    #: Of each open element: name, whether it's left out, where its text begins, hashes of its parts.
    stack: list[tuple[str, bool, int, list[int]]] = [("", False, 0, [])]
    opened: Counter[str] = Counter()

    def close() -> None:
        name, unwanted, start, parts = stack.pop()
        opened[name] -= 1
        if parts:
            own = xxh3_64_intdigest(name.encode() + np.array(parts, "<u8").tobytes())
            if name not in WHOLE:
                hashes.add(own)
            stack[-1][3].append(own)
            unwanted = unwanted or own in template
        if unwanted:
            del out[start:]
            while articles and articles[-1][0] >= start:
                articles.pop()
        elif name in ("article", "main"):
            while articles and articles[-1][0] >= start:
                articles.pop()
            articles.append((start, len(out)))
        if name in BLOCKS:
            out.append(BREAK)

    def text(piece: str) -> None:
        if "&" in piece:
            piece = entities.unescape(piece)
        if piece:
            out.append(piece.replace(BREAK, " "))
            if words := piece.split():
                stack[-1][3].append(xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")))

    page, at = page or "", 0
    for found in MARKUP.finditer(page):
        text(page[at:found.start()])
        at = found.end()
        end, name, rest = found[2], (found[3] or "").lower(), found[4] or ""
        if not name:
            continue
        if end:
            if opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if name in BLOCKS or name in ENDS_AT:
            ending = ENDS_AT.get(name, {"p"} if name in BLOCKS else ())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ending:
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth][0] in BLOCKS and stack[depth][0] not in ("p", "tr"):
                    break
            if name in BLOCKS:
                out.append(BREAK)
        if name in EMPTY:
            out.append(" ")
        else:
            if name in ("td", "th"):
                out.append(" ")
            in_article = opened["article"] or opened["main"]
            unwanted = (name in UNWANTED or name == "header" and not in_article
                        or bool(rest) and is_furniture(rest, name not in WHOLE))
            stack.append((name, unwanted, len(out), []))
            opened[name] += 1
    text(page[at:])
    while len(stack) > 1:
        close()
    if articles:
        out = [x for start, stop in articles for x in [BREAK, *out[start:stop]]]
    blocks = (" ".join(x.split()) for x in "".join(out).split(BREAK))
    return "\n\n".join(x for x in blocks if x), hashes


def host_templates(pages: DataFrame, share: float = 0.5, fewest_pages: int = 10) -> DataFrame:
    """For each ``host`` of ``pages`` (host, html), the hashes of subtrees on over ``share`` of its pages.

    Pages of a host with the same main text count as one, so an article that stands
    on many pages isn't taken for the site's template. Hosts with fewer than
    ``fewest_pages`` such pages have no template. A host's template
    has at most 1 / ``share`` times as many subtrees as its pages have on average.
    """
    def find(batches):
        for batch in slices(batches):
            read = [read_page(x) for x in batch.column(1).to_pylist()]
            found = [list(x) for _, x in read]
            page = np.repeat(np.arange(len(found)), [len(x) + 1 for x in found])
            content = np.array([xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) for x, _ in read], "uint64").view("int64")
            # each page also counts once as itself
            flat = [x for own in found for x in (None, *np.array(own, "uint64").view("int64").tolist())]
            yield pa.record_batch({"host": batch.column(0).take(pa.array(page)), "subtree": pa.array(flat, pa.int64()),
                                   "content": pa.array(content[page])})

    counts = (pages.filter("host != ''").select("host", "html").mapInArrow(find, "host string, subtree long, content long")
              .groupBy("host", "subtree").agg(F.countDistinct("content").alias("pages")).filter(F.col("pages") >= fewest_pages * share))
    counts = materialize(counts, "subtree-counts")
    hosts = counts.filter("subtree IS NULL").select("host", F.col("pages").alias("all_pages")).filter(F.col("all_pages") >= fewest_pages)
    return (counts.filter("subtree IS NOT NULL").join(hosts, "host").filter(F.col("pages") > share * F.col("all_pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def main_text(pages: DataFrame, share: float = 0.5, fewest_pages: int = 10) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html): ``page_id``, ``url``, ``text``.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by an empty line in page order.

    A null html, and a page without main text, give an empty text. Pages without a
    host in their url have no site template. Repeated rows are kept; an empty table
    gives no rows. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"),
                        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"))
    templates = materialize(host_templates(rows, share, fewest_pages), "templates")

    @F.pandas_udf("string")
    def extract(page, template):
        return page.combine(template, lambda x, own: read_page(x, frozenset(own.view("uint64").tolist()) if own is not None else frozenset())[0])

    return rows.join(templates, "host", "left").select("page_id", "url", extract("html", "template").alias("text"))
