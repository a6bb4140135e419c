"""Link graph and PageRank against plain-Python versions on small tables."""

from __future__ import annotations

import pandas as pd
import pytest

from quarry.functions.xhtml import page_hrefs
from quarry.plans import links as L
from quarry.plans import ranking as RK

from . import bruteforce as bf


def dump_lines(folder):
    return pd.read_parquet(f"{folder}/page_dump.parquet")["line"].tolist()


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    crawled, edges = bf.link_graph(dump_lines(folder))
    return folder, crawled, edges


def test_parser_rules():
    ok, hrefs = page_hrefs('<r><a href="x"/><DIV ID="BODYCONTENT"><p><A href="y">t</A></p>'
                           '<a>none</a><div id="bodyContent"><a href="z"/></div></DIV>'
                           '<a href="after"/></r>')
    assert ok and hrefs == ["y", "z"]
    assert page_hrefs("<r><div id='bodyContent'><a href='a'>&nbsp;</a></div></r>") == (False, [])
    assert page_hrefs("<r><a href='x'>") == (False, [])
    assert page_hrefs("<r>a & b</r>") == (False, [])
    assert page_hrefs("<r>&amp;&lt;</r>") == (True, [])


def test_link_targets_decoding(spark):
    from pyspark.sql import functions as F
    from quarry.functions.columns import link_target
    rows = ["../a/B.html", "./B.html", "../a~x/B.html", "../a/Caf%C3%A9.html", "../a/B+C.html",
            "../a/50%+x.html", "../a/User~B.html", "../a/User%7EB.html", "../a/B.html#top",
            "/a/B.html", "../a/B.png", "../a/.html"]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in rows], "h string")
           .select(link_target(F.col("h"))).collect()]
    assert got == ["B", "B", "B", "Café", "B C", "50%+x", "", "", "", "", "", ""]
    assert [bf.target(h) or "" for h in rows] == got


def test_page_edges_match_plain_python(spark, case):
    folder, crawled, edges = case
    got = sorted(tuple(r) for r in L.page_edges(spark, folder).collect())
    assert got == sorted(edges)
    assert {r[0] for r in L.crawled_pages(spark, folder).collect()} == crawled


def test_raw_links_and_unnormalized_ranking(spark, case):
    folder, crawled, edges = case
    want = []
    for line in dump_lines(folder):
        name, colon, html = line.partition(":")
        if colon and name and "~" not in name:
            want += [(name, i, h) for i, h in enumerate(bf.page_hrefs(html)[1])]
    assert sorted(map(tuple, L.raw_page_links(spark, folder).collect())) == sorted(want)
    top = sorted(bf.pagerank_unnormalized(crawled, edges).items(), key=lambda x: (-round(x[1], 10), x[0].encode()))[:100]
    got = RK.rank_pages_unnormalized(spark, folder).collect()
    assert [r["score"] for r in got] == pytest.approx([x for _, x in top]) and {r["name"] for r in got[:50]} <= {v for v, _ in top}


def test_link_targets_law(spark, case):
    folder, _, edges = case
    targets = L.link_targets(spark, folder)
    assert sorted(tuple(r) for r in targets.where("src != dst").collect()) == sorted(edges)


def test_graph_tables(spark, case):
    folder, crawled, edges = case
    verts = crawled | {d for _, _, d in edges}
    srcs = {s for s, _, _ in edges}
    counts = L.graph_counts(spark, folder).first()
    assert tuple(counts) == (len(crawled), len(crawled - srcs), len(verts))
    dangling = {r["name"]: r["kind"] for r in L.dangling_vertices(spark, folder).collect()}
    assert dangling == {**{v: "sink" for v in crawled - srcs},
                        **{v: "ghost" for v in verts - crawled}}
    adjacency = {r["name"]: r["links"] for r in L.adjacency_lists(spark, folder).collect()}
    assert set(adjacency) == crawled
    for name, links in adjacency.items():
        assert links == [d for s, _, d in sorted(edges) if s == name]
    inl = {r["name"]: r["sources"] for r in L.inlink_lists(spark, folder).collect()}
    assert inl == {v: sorted((s for s, _, d in edges if d == v), key=lambda s: s.encode()) for v in {d for _, _, d in edges}}


def test_vertex_dictionary(spark, case):
    folder, crawled, edges = case
    got = {r["name"]: r["id"] for r in L.vertex_dictionary(spark, folder).collect()}
    assert got == bf.vertex_dictionary(crawled, edges)
    assert sorted(map(tuple, L.encoded_edges(spark, folder).collect())) == sorted((got[s], got[d]) for s, _, d in edges)


def test_transition_matrix_and_products_equal_plain_python(spark, case):
    from collections import Counter
    folder, crawled, edges = case
    ids, out = bf.vertex_dictionary(crawled, edges), Counter(s for s, _, _ in edges)
    want = {(ids[d], ids[s]): n / out[s] for (s, d), n in Counter((s, d) for s, _, d in edges).items()}
    assert {(r["i"], r["j"]): r["w"] for r in L.transition_matrix(spark, folder).collect()} == pytest.approx(want)

    def product(vector):
        found = dict.fromkeys(ids.values(), 0.0)
        for (i, j), w in want.items():
            found[i] += w * vector[j]
        return found

    uniform = dict.fromkeys(ids.values(), 1 / max(1, len(ids)))
    one = {ids[v]: x for v, x in bf.pagerank(crawled, edges, rounds=1).items()}
    for query, vector in ((RK.matvec_by_row, uniform), (RK.matvec_by_column, one)):
        assert {r["id"]: r["value"] for r in query(spark, folder).collect()} == pytest.approx(product(vector), abs=1e-12)
    names = {i: v for v, i in ids.items()}
    bundle = {(r["dst"], r["src"]): (r["w"], r["start"]) for r in RK.matrix_bundle_roundtrip(spark, folder).collect()}
    assert {k: w for k, (w, _) in bundle.items()} == pytest.approx({(names[i], names[j]): w for (i, j), w in want.items()})
    assert {x for _, x in bundle.values()} == {1 / len(ids)}


def test_transition_matrix_columns_sum_to_one(spark, small_dir):
    from pyspark.sql import functions as F
    m = L.transition_matrix(spark, small_dir)
    sums = m.groupBy("j").agg(F.sum("w").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)
    assert m.where("i = j").count() == 0


@pytest.mark.parametrize("query,kwargs", [
    (RK.pagerank, {}),
    (RK.pagerank_no_dangling, {"dangling": "none", "universe": "crawled"}),
    (RK.pagerank_ghost_leak, {"dangling": "ghosts"}),
])
def test_pagerank_forms(spark, case, query, kwargs):
    folder, crawled, edges = case
    want = bf.pagerank(crawled, edges, **kwargs)
    got = {r["name"]: r["score"] for r in query(spark, folder).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-12
    if not kwargs:
        assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_unnormalized(spark, case):
    folder, crawled, edges = case
    want = bf.pagerank_unnormalized(crawled, edges)
    got = {r["name"]: r["score"] for r in RK.pagerank_unnormalized(spark, folder).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-9


def test_rankings_agree(spark, small_dir):
    base = RK.rank_pages(spark, small_dir).collect()
    assert len(base) == 100
    for other in (RK.rank_pages_matrix, RK.rank_pages_matrix_columns):
        rows = other(spark, small_dir).collect()
        assert [r["name"] for r in rows] == [r["name"] for r in base]
        assert max(abs(a["score"] - b["score"]) for a, b in zip(rows, base)) < 1e-12


def test_resume_equals_uninterrupted(spark, small_dir):
    a = {r["name"]: r["score"] for r in RK.pagerank(spark, small_dir).collect()}
    b = {r["name"]: r["score"] for r in RK.pagerank_resume(spark, small_dir).collect()}
    assert set(a) == set(b) and max(abs(a[k] - b[k]) for k in a) < 1e-12


def test_until_converged(spark, small_dir):
    rows = RK.pagerank_until_converged(spark, small_dir).collect()
    assert len({r["rounds"] for r in rows}) == 1
    assert abs(sum(r["score"] for r in rows) - 1) < 1e-9


def test_graph_state_roundtrip(spark, small_dir):
    from quarry.sources import stores
    import tempfile
    state = RK.graph_state(L.graph_of(spark, small_dir))
    back = RK.graph_state_roundtrip(spark, small_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, state.collect()))
    path = tempfile.mkdtemp(prefix="quarry-test-state-") + "/text"
    plain = state.where("name not like '%, %'")
    stores.write_graph_state(plain, path, layout="text")
    assert sorted(map(tuple, stores.read_graph_state(spark, path, "text").collect())) == \
        sorted(map(tuple, plain.collect()))
    odd = ["a, b", "", "[x]", "x\ty|z", "two\nlines\r", "back\\n", "\\", ",", " "]
    unusual = spark.createDataFrame([(n, 1 / 3, odd[i:]) for i, n in enumerate(odd)] + [("none", 0.1, []), ("empty", 0.1, [""])],
                                    "name string, score double, links array<string>")
    stores.write_graph_state(unusual, path + "2", layout="text")
    assert sorted(map(tuple, stores.read_graph_state(spark, path + "2", "text").collect())) == sorted(map(tuple, unusual.collect()))


def test_matvec_laws(spark, small_dir):
    rows = RK.matvec_by_row(spark, small_dir).collect()
    graph = L.graph_of(spark, small_dir)
    n = L.graph_vertices(spark, small_dir).count()
    with_edges = graph.edges.select("src").distinct().count()
    assert abs(sum(r["value"] for r in rows) - with_edges / n) < 1e-12
    col = RK.matvec_by_column(spark, small_dir)
    assert col.count() == n


def test_ranking_job_reads_bz2_dump(spark, small_dir, scratch):
    import bz2
    import os
    lines = [line.replace("\n", " ").replace("\r", " ") for line in dump_lines(small_dir)]
    src = os.path.join(scratch, "dump")
    os.makedirs(src)
    half = len(lines) // 2
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines[:half]) + "\n")
    with bz2.open(os.path.join(src, "b.txt.bz2"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines[half:]) + "\n")
    crawled, edges = bf.link_graph(lines)
    want = bf.pagerank(crawled, edges)
    out = os.path.join(scratch, "out")
    top = RK.run_rank_pages(spark, src, out).collect()
    written = [r["value"] for r in spark.read.text(os.path.join(out, "ranking")).collect()]
    assert [w.split("\t")[0] for w in written] == [r["name"] for r in top]
    expect = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    assert [r["name"] for r in top][:20] == [k for k, _ in expect][:20]
    assert max(abs(r["score"] - want[r["name"]]) for r in top) < 1e-12


def test_long_matrix_rows_are_split(spark):
    from quarry.operators import matrix as M
    m = spark.range(0, 5000).selectExpr("CAST(id AS BIGINT) AS j", "CAST(7 AS BIGINT) AS i",
                                        "1.0 / 5000 AS w")
    grouped = M.group_rows(m, parts=5)
    sizes = [len(r["entries"]) for r in grouped.collect()]
    assert sum(sizes) == 5000 and len(sizes) >= 3 and max(sizes) < 2000
    assert sorted(map(tuple, M.rows_to_flat(grouped).collect())) == sorted(map(tuple, m.select("i", "j", "w").collect()))


def test_top_k_named_breaks_ties_by_name(spark):
    from quarry.operators import matrix as M
    vec = spark.createDataFrame([(0, 3.0), (1, 2.0), (2, 2.0), (3, 2.0), (4, 1.0)], "id long, score double")
    names = spark.createDataFrame([(0, "e"), (1, "d"), (2, "b"), (3, "c"), (4, "a")], "id long, name string")
    assert [tuple(r) for r in M.top_k_named(vec, names, 3).collect()] == [("e", 3.0), ("b", 2.0), ("c", 2.0)]


def test_matrix_ranking_job(spark, tiny_dir, scratch):
    import os
    lines = [line.replace("\n", " ").replace("\r", " ") for line in dump_lines(tiny_dir)]
    src = os.path.join(scratch, "dump")
    os.makedirs(src)
    with open(os.path.join(src, "d.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    want = [tuple(r) for r in RK.rank_pages(spark, tiny_dir).collect()]
    for method in ("matrix-rows", "matrix-columns"):
        got = RK.run_rank_pages(spark, src, os.path.join(scratch, method), method).collect()
        assert [r[0] for r in got] == [w[0] for w in want]
        assert max(abs(a[1] - b[1]) for a, b in zip(got, want)) < 1e-12


def test_matrix_bundle_text_keeps_empty_columns(spark, scratch):
    import os
    from quarry.operators import matrix as M
    from quarry.sources import stores
    ids = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "id long, name string")
    flat = spark.createDataFrame([(1, 0, 0.5), (2, 0, 0.5), (0, 1, 1.0)], "i long, j long, w double")
    cols = M.group_columns(flat, ids)
    vector = spark.createDataFrame([(0, 1 / 3), (1, 1 / 3), (2, 1 / 3)], "id long, score double")
    path = os.path.join(scratch, "bundle")
    stores.matrix_bundle_text(ids, cols, vector, path, key="j", other="i")
    lines = sorted(r["value"] for r in spark.read.text(f"{path}/matrix").collect())
    assert lines == ["0:1,0.5|2,0.5", "1:0,1.0", "2:"]
    assert sorted(r["value"] for r in spark.read.text(f"{path}/dictionary").collect()) == ["0:a", "1:b", "2:c"]


def test_converged_ranks_are_stable(spark, tiny_dir):
    from quarry.operators import pagerank as R
    g = L.graph_of(spark, tiny_dir, materialize=True)
    ranks, k = R.pagerank_until_converged(g.crawled, g.edges)
    assert 1 <= k <= 200
    graph = R.prepare(g.crawled, g.edges)
    after = {r["name"]: r["score"] for r in R.damped_round(graph, ranks).collect()}
    before = {r["name"]: r["score"] for r in ranks.collect()}
    assert set(after) == set(before)
    assert max(abs(after[v] - before[v]) for v in before) <= 1e-9


def test_first_round_queries_match_plain_python(spark, case):
    from collections import Counter, defaultdict
    folder, crawled, edges = case
    vertices = crawled | {d for _, _, d in edges}
    out = Counter(s for s, _, _ in edges)
    assert {r["name"]: r["out_degree"] for r in L.out_degrees(spark, folder).where("out_degree > 0").collect()} == out
    start = {r["name"]: r["score"] for r in RK.uniform_ranks(spark, folder).collect()}
    assert start == {v: pytest.approx(1 / len(vertices)) for v in vertices}
    share = {v: 1 / len(vertices) / n for v, n in out.items()}
    got = sorted(tuple(r) for r in RK.link_contributions(spark, folder).collect())
    assert [r[:2] for r in got] == sorted((s, d) for s, _, d in edges)
    assert all(abs(r[2] - share[r[0]]) < 1e-12 for r in got)
    incoming = defaultdict(float)
    for s, _, d in edges:
        incoming[d] += share[s]
    merged = {r["name"]: r for r in RK.merge_contributions(spark, folder).collect()}
    assert merged.keys() == vertices
    assert all(abs(r["incoming"] - incoming[v]) < 1e-12 and len(r["links"]) == out[v] for v, r in merged.items())
    one = bf.pagerank(crawled, edges, rounds=1)
    step = {r["name"]: r["score"] for r in RK.pagerank_step(spark, folder).collect()}
    assert step == {v: pytest.approx(x, abs=1e-12) for v, x in one.items()}
    ten = bf.pagerank(crawled, edges)
    assert RK.dangling_mass(spark, folder).first()["mass"] == pytest.approx(sum(x for v, x in ten.items() if not out[v]))


def test_dump_without_valid_pages_gives_empty_ranks(spark, scratch):
    spark.createDataFrame([("no colon",), ("page:<broken",)], "line string").write.parquet(f"{scratch}/page_dump.parquet")
    for query in (RK.uniform_ranks, RK.pagerank, RK.pagerank_unnormalized, RK.matvec_by_row, RK.rank_pages_matrix):
        assert query(spark, scratch).count() == 0
    assert RK.dangling_mass(spark, scratch).first()["mass"] == 0.0


def test_text_layouts_restore_unusual_names(spark, scratch):
    from quarry.sources import stores
    names = ["a\u0085b", "c d", "e:f|g,h"]
    state = spark.createDataFrame([(n, 0.5, names) for n in names] + [("sink", 1.0, [])], "name string, score double, links array<string>")
    stores.write_graph_state(state, f"{scratch}/state", "text")
    assert sorted(stores.read_graph_state(spark, f"{scratch}/state", "text").collect()) == sorted(state.collect())
    dictionary = spark.createDataFrame([*enumerate(names)], "id long, name string")
    grouped = spark.createDataFrame([(0, [(1, 0.25), (2, 0.75)]), (1, [])], "i long, entries array<struct<j:long,w:double>>")
    vector = spark.createDataFrame([(0, 0.5)], "id long, score double")
    stores.matrix_bundle_text(dictionary, grouped, vector, f"{scratch}/bundle")
    for got, want in zip(stores.read_matrix_bundle_text(spark, f"{scratch}/bundle"), (dictionary, grouped, vector)):
        assert sorted(got.collect()) == sorted(want.collect())
