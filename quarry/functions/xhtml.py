"""Link extraction from one XHTML page: the only Python code run per row.

A page is parsed once with the standard-library expat parser. External
definitions are never loaded; an entity that is not declared (such as
``&nbsp;`` in a page without a DTD) makes the page ill-formed. The helper
returns the ``href`` of every ``a`` element at any depth inside a ``div``
whose ``id`` is ``bodyContent`` (names and id value compared without case),
in document order.

``extract_links_batches`` and ``extract_words_batches`` run this over Arrow batches of
``(name, html)`` for ``mapInArrow``; the module imports nothing from the rest of the package, so it
can be shipped to executors by value.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from xml.parsers import expat

CONTAINER_TAG = "div"
CONTAINER_ID = "bodycontent"
LINK_TAG = "a"


class _IllFormed(Exception):
    pass


def _refuse(*_args):
    raise _IllFormed()


def page_hrefs(html: str | None, text: list[str] | None = None) -> tuple[bool, list[str]]:
    """(well_formed, hrefs inside the body container in document order).

    The page's character data goes to ``text``, with a space at every tag.
    """
    if html is None:
        return False, []
    hrefs: list[str] = []
    depth = 0  # open elements since the container started; 0 means outside

    def start(tag, attrs):
        nonlocal depth
        if text is not None:
            text.append(" ")
        if depth > 0:
            depth += 1
            if tag.lower() == LINK_TAG and "href" in attrs:
                hrefs.append(attrs["href"])
        elif tag.lower() == CONTAINER_TAG:
            for key, value in attrs.items():
                if key.lower() == "id" and value.lower() == CONTAINER_ID:
                    depth = 1
                    break

    def end(_tag):
        nonlocal depth
        if text is not None:
            text.append(" ")
        if depth > 0:
            depth -= 1

    parser = expat.ParserCreate()
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if text is not None:
        parser.CharacterDataHandler = text.append
    parser.SkippedEntityHandler = _refuse
    parser.ExternalEntityRefHandler = _refuse
    try:
        parser.Parse(html, True)
    except (expat.ExpatError, _IllFormed, ValueError):
        return False, []
    return True, hrefs


def page_batches(batches, rows: int = 200):
    """Record batches cut to at most ``rows`` pages, to bound what a task holds at once.

    Memory of batches that are done goes back to the system, as workers live on between tasks.
    """
    import pyarrow as pa

    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def extract_links_batches(batches):
    """mapInArrow body: (name, html) -> (name, ok, hrefs)."""
    import pyarrow as pa

    for batch in page_batches(batches):
        names = batch.column(0).to_pylist()
        pages = batch.column(1).to_pylist()
        oks, lists = [], []
        for page in pages:
            ok, hrefs = page_hrefs(page)
            oks.append(ok)
            lists.append(hrefs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(oks, pa.bool_()),
             pa.array(lists, pa.list_(pa.string()))],
            names=["name", "ok", "hrefs"])


def page_words(text: list[str]) -> Counter:
    """How often each word occurs in character data: runs without ASCII white space other than vertical tabs."""
    return Counter(re.findall(r"[^ \t\n\r\f]+", "".join(text)))


def extract_words_batches(batches):
    """mapInArrow body: (name, html) -> (name, hrefs, digest, words) of the well-formed pages."""
    import pyarrow as pa

    words_type = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
    for batch in page_batches(batches):
        rows = []
        for name, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text: list[str] = []
            ok, hrefs = page_hrefs(page, text)
            if ok:
                words = [{"word": w, "n": n} for w, n in page_words(text).items()]
                rows.append((name, hrefs, hashlib.sha256(page.encode("utf-8", "surrogatepass")).hexdigest(), words))
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.string(), pa.list_(pa.string()), pa.string(), words_type)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=["name", "hrefs", "digest", "words"])
