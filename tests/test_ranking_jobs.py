"""Ranking in several jobs, with the state saved in between, and joins of busy keys."""

from __future__ import annotations

import pytest

from quarry.operators import pagerank as R
from quarry.operators.pages import LinkGraph
from quarry.plans import ranking as RK
from quarry.plans.links import graph_of
from quarry.session import fresh_dir

from . import bruteforce as bf
from .test_links import dump_lines


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, tiny_dir, odd_dir):
    folder = tiny_dir if request.param == "tiny" else odd_dir
    return folder, *bf.link_graph(dump_lines(folder))


#: Made-up names with signs that have a meaning in the text layouts.
ODD_NAMES = ["a:b", "c,d|e", "two\nlines", "tab\tand, comma", "[x]", "back\\slash\\n", "plain"]


@pytest.fixture(scope="module")
def odd_graph(spark):
    links = [(s, i, d) for s in ODD_NAMES[:-1] for i, d in enumerate(x for x in ODD_NAMES if x > s)]
    crawled = spark.createDataFrame([(x,) for x in ODD_NAMES], "name string")
    return LinkGraph(crawled, spark.createDataFrame(links, "src string, pos int, dst string")), links


def scores(rows):
    return {r["name"]: r["score"] for r in rows.collect()}


def test_second_jobs_read_only_text_files(spark, case):
    folder, crawled, edges = case
    ids = bf.vertex_dictionary(crawled, edges)
    got = RK.rank_from_text_bundle(spark, folder).collect()
    assert {r["name"]: r["id"] for r in got} == ids
    assert {r["name"]: r["score"] for r in got} == pytest.approx(bf.pagerank(crawled, edges), abs=1e-12)
    assert scores(RK.rank_from_text_state(spark, folder)) == pytest.approx(bf.pagerank(crawled, edges, rounds=20), abs=1e-12)


def test_text_files_keep_unusual_names(spark, odd_graph, scratch):
    graph, links = odd_graph
    RK.write_text_bundle(graph, f"{scratch}/bundle")
    RK.write_text_state(graph, f"{scratch}/state", rounds=4)
    want = pytest.approx(bf.pagerank(set(ODD_NAMES), links))
    assert scores(RK.rank_text_bundle(spark, f"{scratch}/bundle")) == want == scores(RK.rank_text_state(spark, f"{scratch}/state", 6))


def test_report_shows_the_change_of_each_round(spark, case):
    folder, crawled, edges = case
    steps = [bf.pagerank(crawled, edges, rounds=k) for k in range(21)]
    sources = {s for s, _, _ in edges}
    got = RK.rank_rounds_report(spark, folder).orderBy("round").collect()
    assert [r["round"] for r in got] == list(range(1, 21))
    for r, before, after in zip(got, steps, steps[1:]):
        moved = [abs(after[v] - before[v]) for v in after]
        assert tuple(r)[1:] == pytest.approx((sum(moved), max(moved), sum(x for v, x in before.items() if v not in sources)), abs=1e-12)


def test_ranking_goes_on_from_any_round(spark, tiny_dir):
    want = scores(RK.pagerank(spark, tiny_dir))
    got = RK.pagerank_resume_any_round(spark, tiny_dir).toPandas()
    assert sorted(got.stop_round.unique()) == list(range(1, 10))
    for _, own in got.groupby("stop_round"):
        assert dict(zip(own.name, own.score)) == pytest.approx(want, abs=1e-12)


def test_runs_from_all_rounds_go_forward_together(spark, tiny_dir, monkeypatch):
    path, stored, store = fresh_dir(spark, "state"), [], R.store_round
    RK.start_pagerank(spark, graph_of(spark, tiny_dir, materialize=True), path, 3)
    monkeypatch.setattr(R, "store_round", lambda graph, ranks, k: stored.append(k) or store(graph, ranks, k))
    got = RK.resume_from_rounds(spark, path, [1, 3], total_rounds=5)
    assert stored == [2, 3, 4, 5] and {r[0] for r in got.select("stop_round").distinct().collect()} == {1, 3}


def test_missing_pages_equal_plain_python(spark, case):
    folder, crawled, edges = case
    ranks, want = bf.pagerank(crawled, edges), {}

    def spelling(name):
        return "".join(x.lower() if "A" <= x <= "Z" else x for x in name).replace(" ", "_")

    for name in {d for _, _, d in edges} - crawled:
        sources = [s for s, _, d in edges if d == name]
        meant = sorted((x for x in crawled if spelling(x) == spelling(name)), key=str.encode)
        want[name] = (len(sources), len(set(sources)), meant[0] if meant else None)
    rows = RK.missing_pages(spark, folder).collect()
    assert {r["name"]: (r["n_links"], r["n_pages"], r["meant"]) for r in rows} == want and len(rows) == len(want)
    assert {r["name"]: r["score"] for r in rows} == pytest.approx({x: ranks[x] for x in want}, abs=1e-12)


def test_ranking_until_converged_runs_on_ids(spark, odd_graph, monkeypatch):
    types, store = set(), R.store_round
    monkeypatch.setattr(R, "store_round", lambda graph, ranks, k: types.add(dict(ranks.dtypes)["name"]) or store(graph, ranks, k))
    graph, _ = odd_graph
    ranks, rounds = R.pagerank_until_converged(graph.crawled, graph.edges)
    assert types == {"bigint"}
    assert scores(ranks) == pytest.approx(scores(R.pagerank(graph.crawled, graph.edges, rounds=rounds)))
