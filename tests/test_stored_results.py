"""Results kept up to date from stored state: rankings, temperature ranges, corrected means."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from quarry.operators import ranges
from quarry.operators.pages import LinkGraph
from quarry.operators.rank_updates import _pass_on, last_changes, update_ranking
from quarry.operators.upserts import stored_table
from quarry.plans import weather

from . import bruteforce as bf


def test_updated_ranking_equals_one_from_scratch(spark, scratch):
    pick = random.Random(3)
    links = {f"p{i}": [f"p{pick.randrange(50)}" for _ in range(pick.randrange(6))] for i in range(40)}
    changed = {**links, "p3": ["new", "p5"], "p7": [], "new": ["p1"]}
    del changed["p9"]
    last = None
    for version in (links, changed, {"p1": []}):
        edges = [(s, i, d) for s, ds in version.items() for i, d in enumerate(ds) if d != s]
        graph = LinkGraph(spark.createDataFrame([(x,) for x in version], "name string"),
                          spark.createDataFrame(edges, "src string, pos int, dst string"))
        scores = update_ranking(graph, f"{scratch}/ranking")
        want = bf.pagerank(set(version), edges, rounds=200)
        assert {r["name"]: r["score"] for r in scores.collect()} == pytest.approx(want, rel=1e-6)
        if last:
            got = {r["name"]: (r["old_score"], r["new_score"]) for r in last_changes(f"{scratch}/ranking", scores).collect()}
            assert got.keys() == last.keys() | want.keys()
            assert all((old is None) == (x not in last) and (new is None) == (x not in want) for x, (old, new) in got.items())
        last = want


def test_few_amounts_do_not_meet_all_links_in_one_task(spark, capsys):
    owed = spark.createDataFrame([(1, 1.0, 0.5), (2, 0.01, 0.0), (4, -2.0, 0.0)], "id long, owed double, gained double")
    lists = spark.createDataFrame([(1, [2, 3]), (2, [1])], "id long, links array<long>")
    step = _pass_on(owed, lists, 0.1, 0.5)
    assert {r["id"]: (r["owed"], r["gained"]) for r in step.collect()} == {
        1: (0.0, 1.5), 2: (pytest.approx(0.26), 0.0), 3: (0.25, 0.0), 4: (0.0, -2.0)}
    step.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def within(values, estimate, share):
    return (estimate in values and sum(x < estimate for x in values) <= (share + 0.01) * len(values)
            and sum(x <= estimate for x in values) >= (share - 0.01) * len(values))


def test_ranges_from_merged_summaries_keep_their_error(spark, small_dir, odd_dir, scratch):
    pick = random.Random(4)
    rows = [("hot", f"{2000 + i % 3}0101", "TMAX", str(int(pick.gauss(100, 80))), f"f{i % 4}") for i in range(30000)]
    busy = spark.createDataFrame(rows, "station string, obs_date string, element string, value string, source_file string")
    while ranges.upsert_temperature_summaries(spark, busy, f"{scratch}/busy", 1):
        pass
    cases = [(busy, ranges.temperature_ranges(stored_table(spark, f"{scratch}/busy", ranges.RANGES_SCHEMA)))]
    cases += [(spark.read.parquet(f"{x}/observations.parquet"), weather.station_temperature_ranges(spark, x)) for x in (small_dir, odd_dir)]
    for raw, found in cases:
        want = defaultdict(list)
        for r in raw.where("element IN ('TMIN', 'TMAX')").select("station", "element", "obs_date", "value").collect():
            if bf.is_int64(r["value"]):
                for period in (r["obs_date"][:4], "all"):
                    want[r["station"], r["element"], period].append(int(r["value"]))
        got = {(r["station"], r["element"], r["period"]): r for r in found.collect()}
        assert got.keys() == want.keys()
        for key, r in got.items():
            assert r["n"] == len(want[key]) and r["low"] <= r["middle"] <= r["high"]
            assert within(want[key], r["low"], 0.05) and within(want[key], r["middle"], 0.5) and within(want[key], r["high"], 0.95)


def corrected(rows):
    """Numbers and means of the latest reading of each station, day and element, in plain Python."""
    best, values = {}, defaultdict(list)
    for r in rows:
        if r["element"] is not None:
            key, rank = (r["station"], r["obs_date"], r["element"]), (r["received_at"], r["value"] is not None, r["value"] or "")
            best[key] = max(best.get(key, rank), rank)
    for (station, _, element), (_, _, value) in best.items():
        if element in ("TMIN", "TMAX") and bf.is_int64(value):
            values[station, element].append(int(value))
    return {key: (len(x), sum(x) / len(x)) for key, x in values.items()}


def as_means(found):
    rows = found.collect()
    got = {(r["station"], e): (r[f"n_{e.lower()}"], r[f"mean_{e.lower()}"]) for r in rows for e in ("TMIN", "TMAX")}
    assert all((n == 0) == (mean is None) for n, mean in got.values())
    return {key: x for key, x in got.items() if x[0]}
