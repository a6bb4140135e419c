"""Plain-Python versions of the jobs, written independently of Spark, used
to check the Spark results on small tables."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

WORD_SPLIT = re.compile("[ \t\n\r\f]+")
MALFORMED_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def words(line: str) -> list[str]:
    return [w for w in WORD_SPLIT.split(line) if w]


def is_int64(text) -> bool:
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return False
    return -2**63 <= int(text) < 2**63


def page_hrefs(html: str):
    """(ok, hrefs) with ElementTree: a elements under a bodyContent div."""
    try:
        root = ET.fromstring(html)
    except ET.ParseError:
        return False, []
    out = []

    def walk(node, inside):
        tag = node.tag.rsplit("}", 1)[-1].lower()
        if inside and tag == "a" and "href" in node.attrib:
            out.append(node.attrib["href"])
        starts = tag == "div" and any(k.lower() == "id" and v.lower() == "bodycontent"
                                      for k, v in node.attrib.items())
        for child in node:
            walk(child, inside or starts)

    walk(root, False)
    return True, out


def decode(href: str) -> str:
    if MALFORMED_ESCAPE.search(href):
        return href
    return unquote_plus(href, errors="replace")


def target(href: str) -> str | None:
    h = decode(href)
    if not h.startswith(".") or not h.endswith(".html") or "/" not in h:
        return None
    name = h[h.rindex("/") + 1:-len(".html")]
    if not name or "~" in name:
        return None
    return name


def link_graph(lines):
    """(crawled set, edges list of (src, pos, dst)) from raw dump lines."""
    chosen = {}
    for line in lines:
        if ":" not in line:
            continue
        name, html = line.split(":", 1)
        if not name or "~" in name:
            continue
        ok, hrefs = page_hrefs(html)
        if not ok:
            continue
        targets = [t for t in map(target, hrefs) if t is not None]
        if name not in chosen or targets < chosen[name]:
            chosen[name] = targets
    edges = [(src, pos, dst) for src, ts in chosen.items() for pos, dst in enumerate(ts)
             if dst != src]
    return set(chosen), edges


def pagerank(crawled, edges, alpha=0.15, rounds=10, dangling="all", universe="all"):
    verts = set(crawled) | {d for _, _, d in edges}
    out = Counter(s for s, _, _ in edges)
    n = len(verts) if universe == "all" else len(crawled)
    r = {v: (1.0 / n if (universe == "all" or v in crawled) else 0.0) for v in verts}
    spread = {v for v in verts if out[v] == 0 and (dangling == "all" or
                                                   (dangling == "ghosts" and v not in crawled))}
    if dangling == "none":
        spread = set()
    for _ in range(rounds):
        s = defaultdict(float)
        for src, _, dst in edges:
            s[dst] += r[src] / out[src]
        d = sum(r[v] for v in spread)
        r = {v: alpha / n + (1 - alpha) * (s[v] + d / n) for v in verts}
    return r


def pagerank_unnormalized(crawled, edges, alpha=0.15, rounds=10):
    out = Counter(s for s, _, _ in edges)
    n = len(crawled)
    r = {v: 1.0 / n for v in crawled}
    for _ in range(rounds):
        s = defaultdict(float)
        for src, _, dst in edges:
            if src in r:
                s[dst] += r[src] / out[src]
        r = {v: alpha + (1 - alpha) * x for v, x in s.items()}
    return r


def vertex_dictionary(crawled, edges):
    by_src = defaultdict(list)
    for src, pos, dst in edges:
        by_src[src].append((pos, dst))
    ids = {}
    for page in sorted(crawled, key=lambda s: s.encode("utf-8")):
        for v in [page] + [d for _, d in sorted(by_src[page])]:
            if v not in ids:
                ids[v] = len(ids)
    return ids
