"""Related pages, click distances and the search index against plain versions."""

from __future__ import annotations

import random
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict, deque

import pyarrow as pa
import pytest

from quarry.functions import xhtml
from quarry.operators import distances, groups, related, search
from quarry.operators.dump_tables import dump_table, load_dump
from quarry.operators.pages import link_graph
from quarry.plans import links as L
from quarry.plans.search import build_index, page_search_index

from . import bruteforce as bf
from .test_links import dump_lines


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, tiny_dir, odd_dir):
    folder = tiny_dir if request.param == "tiny" else odd_dir
    return folder, *bf.link_graph(dump_lines(folder))


def most_related(edges, k=10):
    sources = defaultdict(set)
    for s, _, d in edges:
        sources[d].add(s)
    targets = defaultdict(set)
    for s, _, d in edges:
        targets[s].add(d)
    want = {}
    for a, own in sources.items():
        shared = Counter(b for s in own for b in targets[s] if b != a)
        best = sorted((-n / (len(own) + len(sources[b]) - n), b.encode(), b, n) for b, n in shared.items())[:k]
        want |= {(a, i): (b, n, -x) for i, (x, _, b, n) in enumerate(best, 1)}
    return want


def as_found(rows):
    return {(r["name"], r["position"]): (r["related"], r["shared"], r["similarity"]) for r in rows.collect()}


def test_parsers_hold_few_pages_at_once():
    pages = pa.record_batch({"name": [f"p{i}" for i in range(1000)], "html": [f"<p>word {i}</p>" for i in range(1000)]})
    for parse in (xhtml.extract_links_batches, xhtml.extract_words_batches):
        parts = list(parse([pages]))
        assert max(x.num_rows for x in parts) <= 200
        assert [n for x in parts for n in x.column("name").to_pylist()] == pages.column("name").to_pylist()


def test_pages_reach_the_parser_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([str(batch.nbytes)]), pa.array([True]), pa.array([[]], pa.list_(pa.string()))],
                                             names=["name", "ok", "hrefs"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    pages = spark.range(0, 8000, 1, 1).selectExpr("concat('p', id) AS name", "repeat('x', 2000) AS html")
    monkeypatch.setattr(xhtml, "extract_links_batches", sizes)
    found = link_graph(pages, materialize=True).crawled
    assert max(int(r["name"]) for r in found.collect()) < 2 << 20
    assert spark.conf.get(key, None) == before


def test_pages_longer_than_a_batch_keep_their_links(spark):
    html = "concat('<div id=\"bodyContent\">', repeat('x', 3000000), '<a href=\"../articles/b/B.html\"/></div>') AS html"
    pages = spark.range(0, 5, 1, 1).selectExpr("concat('p', id) AS name", html)
    graph = link_graph(pages, materialize=True)
    assert sorted((r["src"], r["dst"]) for r in graph.edges.collect()) == [(f"p{i}", "B") for i in range(5)]


def test_related_pages_equal_plain_python(spark, case):
    folder, _, edges = case
    assert as_found(L.related_pages(spark, folder)) == most_related(edges)


def test_pages_with_many_links_need_no_pairs(spark):
    pick = random.Random(8)
    edges = [("all", i, f"v{i:02}") for i in range(60)] + [("half", i, f"v{2 * i:02}") for i in range(30)]
    edges += [(f"p{s}", i, f"v{pick.randrange(60):02}") for s in range(40) for i in range(4)]
    frame = spark.createDataFrame(edges, "src string, pos int, dst string")
    want = most_related(edges, 5)
    for most in (100, 40, 5, 2):
        assert as_found(related.related_pages(frame, 5, most_links=most)) == want


def clicks(crawled, edges):
    received = Counter(d for _, _, d in edges)
    start = min(crawled, key=lambda v: (-received[v], v.encode()))
    targets = defaultdict(set)
    for s, _, d in edges:
        targets[s].add(d)
    found, waiting = {start: 0}, deque([start])
    while waiting:
        v = waiting.popleft()
        for d in targets[v] - found.keys():
            found[d] = found[v] + 1
            waiting.append(d)
    return {v: found.get(v) for v in crawled | received.keys()}


def test_click_distances_equal_plain_python(spark, case):
    folder, crawled, edges = case
    assert {r["name"]: r["clicks"] for r in L.click_distances(spark, folder).collect()} == clicks(crawled, edges)


def test_long_paths_count(spark):
    edges = [(f"n{i}", 0, f"n{i + 1}") for i in range(14)] + [("far", 0, "n0"), ("other", 0, "n0"), ("n3", 1, "n0")]
    crawled = {s for s, _, _ in edges}
    got = distances.click_distances(spark.createDataFrame([(x,) for x in crawled], "name string"),
                                    spark.createDataFrame(edges, "src string, pos int, dst string"))
    want = clicks(crawled, edges)
    assert want["n14"] == 14 and want["far"] is None
    assert {r["name"]: r["clicks"] for r in got.collect()} == want


def index_of(lines):
    """(word, name) -> n, from the record whose targets, then text sort first."""
    chosen = {}
    for line in lines:
        name, colon, html = line.partition(":")
        if not colon or not name or "~" in name:
            continue
        ok, hrefs = bf.page_hrefs(html)
        if ok:
            key = ([x.encode() for x in map(bf.target, hrefs) if x is not None], html.encode())
            if name not in chosen or key < chosen[name][0]:
                chosen[name] = key, html
    found = {}
    for name, (_, html) in chosen.items():
        def text(node):
            return " " + (node.text or "") + "".join(text(c) + (c.tail or "") for c in node) + " "

        found |= {(w, name): n for w, n in Counter(re.findall("[^ \t\n\r\f]+", text(ET.fromstring(html)))).items()}
    return found


def test_search_index_equals_plain_python(spark, case):
    folder, crawled, edges = case
    ranks = bf.pagerank(crawled, edges)
    got = page_search_index(spark, folder).collect()
    assert len(got) == len({(r["word"], r["name"]) for r in got})
    assert {(r["word"], r["name"]): r["n"] for r in got} == index_of(dump_lines(folder))
    assert all(abs(r["score"] - ranks[r["name"]]) < 1e-12 for r in got)


def test_lookup_reads_one_shelf(spark, scratch):
    pages = {"A": "<p>red fish<b>blue</b>fish</p>", "B": "<p>red &amp; blue</p>", "C": "<p title='red'>fish <!-- blue --></p>"}
    lines = [(n, f"<html>{x}<div id='bodyContent'><a href='./B.html'/></div></html>") for n, x in pages.items()]
    # made-up second records: the same links, so the text that sorts first counts
    lines += [("C", lines[2][1]), ("C", lines[2][1].replace("fish", "zebra"))]
    build_index(spark.createDataFrame(lines, "name string, html string"), f"{scratch}/index")
    index = search.read_index(spark, f"{scratch}/index")
    assert [tuple(r)[::2] for r in search.find_pages(index, ["red", "blue"]).collect()] == [("B", 2), ("A", 2)]
    assert {r["name"]: r["n"] for r in search.find_pages(index, ["fish"]).collect()} == {"A": 2, "C": 1}
    assert search.find_pages(index, ["zebra"]).count() == 0
    plan = search.find_pages(index, ["red"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*shelf#\d+ = \d+", plan) and re.search(r"PushedFilters: \[[^\]]*EqualTo\(word,red\)", plan)


def groups_of(vertices, edges):
    """Group name, size and trap of each vertex, from the sets that each one reaches."""
    links = defaultdict(set)
    for s, _, d in edges:
        links[s].add(d)
    reach = {}
    for v in vertices:
        seen, todo = {v}, [v]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        reach[v] = seen
    want = {}
    for v in vertices:
        group = {x for x in reach[v] if v in reach[x]}
        want[v] = (min(group, key=str.encode), len(group), len(group) > 1 and reach[v] == group)
    return want


def as_groups(rows):
    return {r["name"]: (r["group_name"], r["group_size"], r["trap"]) for r in rows.collect()}


def test_link_groups_equal_plain_python(spark, case):
    folder, crawled, edges = case
    assert as_groups(L.link_groups(spark, folder)) == groups_of(crawled | {d for _, _, d in edges}, edges)


def test_link_groups_with_long_chains_and_rings(spark):
    ring = [f"r{i}" for i in range(15)]
    links = [*zip(ring, ring[1:] + ring[:1]), ("a", "b"), ("b", "a"), ("b", "r3"), ("r0", "r5"), ("c", "d"), ("d", "c"), ("d", "a"), ("d", "a")]
    links += [(f"c{i}", f"c{i + 1}") for i in range(12)]
    edges = [(s, i, d) for i, (s, d) in enumerate(links)]
    crawled = {s for s, _ in links} | {"alone"}
    got = groups.link_groups(spark.createDataFrame([(x,) for x in crawled], "name string"), spark.createDataFrame(edges, "src string, pos int, dst string"))
    want = groups_of(crawled | {d for _, d in links}, edges)
    assert as_groups(got) == want and want["r0"] == ("r0", 15, True) and want["a"] == ("a", 2, False)


def scores_from(start, vertices, edges):
    """Exact scores of a reader who goes back to ``start`` after every jump and dead end."""
    targets = defaultdict(list)
    for s, _, d in edges:
        targets[s].append(d)
    visits, now = Counter(), {start: 1.0}
    for _ in range(150):
        following = Counter()
        for v, amount in now.items():
            visits[v] += amount
            for d in targets[v]:
                following[d] += 0.85 * amount / len(targets[v])
        now = following
    total = sum(visits.values())
    return {v: visits[v] / total for v in vertices}


def check_next_pages(rows, crawled, edges, starts):
    found = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r["start"], r["position"])):
        found[r["start"]][r["name"]] = r["score"]
    assert set(found) == {s for s, _, _ in edges}
    for start in starts:
        exact, listed = scores_from(start, crawled | {d for _, _, d in edges}, edges), found[start]
        assert start not in listed and len(listed) <= 10
        assert list(listed.values()) == sorted(listed.values(), reverse=True)
        assert all(abs(score - exact[name]) <= 0.005 for name, score in listed.items())
        limit = 0.005 + (min(listed.values()) if len(listed) == 10 else 0)
        assert all(score <= limit for name, score in exact.items() if name not in listed and name != start)


def test_likely_next_pages_are_near_exact_scores(spark, case):
    folder, crawled, edges = case
    starts = sorted({s for s, _, _ in edges})[::5]
    check_next_pages(L.likely_next_pages(spark, folder).collect(), crawled, edges, starts)


def test_loading_a_dump_accounts_for_every_line(spark, case, scratch):
    folder, crawled, _ = case
    lines = dump_lines(folder)
    want = Counter()
    names = defaultdict(set)
    for line in lines:
        name, colon, html = line.partition(":")
        kind = ("no_colon" if not colon else "empty_name" if not name else "excluded_name" if "~" in name
                else "valid" if bf.page_hrefs(html)[0] else "ill_formed")
        want[kind] += 1
        names[kind].add(name)
    raw = spark.read.parquet(f"{folder}/page_dump.parquet")
    for _ in range(2):  # loading again changes nothing
        load_dump(spark, raw, scratch)
        got = {r["outcome"]: (r["n_lines"], r["n_names"]) for r in dump_table(spark, scratch, "outcomes").collect()}
        assert got["used"] == (len(crawled), len(crawled)) and len(got) == 6
        assert got["other_version"][0] == want["valid"] - len(crawled) and got["no_colon"] == (want["no_colon"], 0)
        assert all(got[x] == (want[x], len(names[x])) for x in ("empty_name", "excluded_name", "ill_formed"))
        assert {r["name"] for r in dump_table(spark, scratch, "pages").collect()} == crawled
        assert dump_table(spark, scratch, "links").count() == L.page_edges(spark, folder).count()
        kept = Counter(r["line"] for r in dump_table(spark, scratch, "quarantine").collect())
        assert kept.total() == len(lines) - len(crawled) and not kept - Counter(lines)


def test_pairs_of_pages_hold_ids_instead_of_names(spark, monkeypatch):
    stored, keep = {}, related.materialize
    monkeypatch.setattr(related, "materialize", lambda df, label: stored.setdefault(label, keep(df, label)))
    edges = [("p", 0, "a"), ("p", 1, "b"), ("q", 0, "b")]
    assert as_found(related.related_pages(spark.createDataFrame(edges, "src string, pos int, dst string"))) == most_related(edges)
    assert stored["page-pairs"].selectExpr("a.name", "b.name AS other").dtypes == [("name", "bigint"), ("other", "bigint")]
