"""Drawing and mixing of documents, and whitening of vectors, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import importance, mixing, whitening
from quarry.llm.rows import totals_before

#: Made-up texts: missing, empty, without words, with odd signs, repeated, long.
TEXTS = [None, "", " \n\t", "One TWO two", "é漢-字 x_y 9", "a b c " * 10, "a b c " * 10, "word " * 3000 + "end"]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with a missing and a repeated doc_id, and columns named like those of the operators."""
    pick = random.Random(3)
    rows = [(i or None, x, "s") for i, x in enumerate(TEXTS)]
    rows += [(10 + i // 2, " ".join(pick.choices("abcdefgh", k=pick.randint(0, 60))), pick.choice(["s", "t", "ü", "", None])) for i in range(80)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({x: F.lit("kept") for x in ("rank", "size", "weight", "row")})


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_prefix_checksums_give_those_of_all_runs():
    crcs, text, words = importance.feature_crcs(TEXTS, 1, 3)
    for i, x in enumerate(TEXTS):
        n, want = runs(x, 3)
        assert words[i] == n and Counter(crcs[text == i].tolist()) == Counter(map(crc32, want))
    assert all(len(x) == 0 for x in importance.feature_crcs([], 1, 2))


@pytest.mark.parametrize("longest", [1, 2])
def test_drawn_documents_equal_brute_force(spark, odd, longest):
    target = spark.createDataFrame([("a b a b",), (None,), ("h é",)], "text string")
    got = importance.importance(odd, target, percent=30, longest=longest, buckets=50).collect()
    docs = [(r.doc_id, *runs(r.text, longest)) for r in odd.collect()]
    own, wanted = ([crc32(x) % 50 for _, _, found in rows for x in found]
                   for rows in (docs, [(0, *runs(r.text, longest)) for r in target.collect()]))
    s, t = Counter(own), Counter(wanted)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (len(own) + 50) / ((s[b] + 1) * (len(wanted) + 50)))) for b in range(50)]
    want = []
    for doc_id, n, found in docs:
        weight = sum(gain[crc32(x) % 50] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    some = sorted((x for x in want if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0]))
    drawn = {i: tuple(x) for i, x in enumerate(some[:30 * len(some) // 100], 1)}
    assert sorted(map(str, [(r.doc_id, r.n_features, r.weight, r.score) for r in got])) == sorted(str((x[0], *x[2:])) for x in want)
    assert {r.rank: (r.doc_id, r.weight, r.score) for r in got if r.rank} == {k: (x[0], x[3], x[4]) for k, x in drawn.items()}
    assert set(importance.resembling(odd, target, percent=30, longest=longest, buckets=50).columns) == set(odd.columns)
    assert importance.importance(odd.limit(0), target).count() == 0
    assert importance.importance(odd, target.limit(0)).count() == odd.count()


def test_mix_takes_blocks_of_all_sources(odd):
    got = mixing.mix_sources(odd, block_words=50)
    rows = got.toPandas()
    words = {i: len(re.findall("[^\x20\x09-\x0D]+", r.text or "")) for i, r in enumerate(odd.collect())}
    docs = rows.drop_duplicates("row")
    assert len(docs) == len(words) and sorted(docs["size"]) == sorted(words.values())
    sizes = docs.groupby("source", dropna=False)["size"].sum()
    assert docs.drop_duplicates("source").target.sum() == pytest.approx(1.5 * sum(words.values()))
    taken = rows.groupby("source", dropna=False).length.sum()
    targets = docs.drop_duplicates("source").set_index("source").target
    assert (taken - targets).abs().max() <= 0.5 and (taken <= 2 * sizes).all()
    assert (rows.groupby("row").length.sum() <= 2 * docs.set_index("row")["size"].sort_index()).all()
    # blocks are filled without gaps, by one source each, and only a source's last one may be shorter
    pieces = rows[rows.length > 0].astype({"start": int}).sort_values(["slot", "place"])
    for _, block in pieces.groupby("slot"):
        assert block.place.tolist() == [0, *block.length.cumsum()[:-1]] and block.source.nunique(dropna=False) == 1
    filled = pieces.groupby("slot").length.sum()
    assert filled.max() == 50 and (filled < 50).sum() <= len(sizes)
    # no part of a document comes up more than twice
    for _, own in pieces.groupby("row"):
        uses = Counter(x for a, n in zip(own.start, own.length) for x in range(a, a + n))
        assert max(uses.values()) <= 2 and max(uses) < own["size"].iloc[0]
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix_sources(odd.repartition(7), block_words=50).collect()))
    assert mixing.mix_sources(odd.limit(0)).count() == 0 == mixing.mix_sources(odd.filter("text = ''")).agg(F.sum("length")).first()[0]


def test_sources_come_up_evenly(spark):
    sources = spark.createDataFrame([(0, 700, 0), (1, 200, 700), (2, 100, 900)], "number long, blocks long, first_point long")
    slots = mixing._slots(sources, 1000).toPandas().sort_values("slot").number.tolist()
    for start in range(0, 1000, 100):
        assert all(abs(slots[start:start + 100].count(i) - n) <= 5 for i, n in enumerate((70, 20, 10)))


def test_targets_stop_at_the_limit(spark):
    rows = [(100, 5.0), (10_000, 2.0), (50, 1.0), (3000, 5.0), (0, 2.0)]
    got = mixing.targets(spark.createDataFrame(rows, "source_size long, weight double"), 1.5, 2).toPandas()
    assert got.target.sum() == pytest.approx(1.5 * 13150) and (got.target <= 2 * got.source_size).all()
    free = got[got.target < 2 * got.source_size]
    assert np.ptp(free.target / free.weight) < 1e-6 and ((got.target / got.weight) <= (free.target / free.weight).max() + 1e-6).all()


def test_running_totals(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("n"), F.lit("x").alias("same"))
    got = totals_before(rows.repartition(5), [F.desc("id")], before="n", place=F.lit(1)).orderBy(F.desc("id")).toPandas()
    assert got.place.tolist() == list(range(1000)) and got.before.tolist() == [0, *np.cumsum(got.n)[:-1]]


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [float(v) for v in x]) for i, x in enumerate(rows)], "id long, vector array<double>")


@pytest.mark.parametrize("kind", ["even", "falling", "alike", "flat"])
def test_components_equal_those_of_the_covariance(spark, kind):
    numbers = np.random.default_rng(7)
    rows = numbers.standard_normal((400, 12)) @ np.diag(3.0 ** -np.arange(12) if kind == "falling" else np.ones(12))
    if kind == "alike":  # four dimensions that follow others, and pairs of equal variance
        half = np.concatenate([rows[:200], -rows[:200]])
        rows = np.column_stack([half[:, :4], half[:, :4], half[:, 8:]])
    if kind == "flat":
        rows[:, 5:] = 3.25
    frame = vectors_of(spark, rows + 1000)
    model = whitening.fit_whitening(frame, components=6)
    values, basis = np.linalg.eigh(np.cov(rows.T, bias=True))
    kept = min(6, int((values > 1e-9).sum()))
    assert len(model.deviations) == kept and model.deviations ** 2 == pytest.approx(values[::-1][:kept], rel=1e-9)
    assert np.abs(np.abs(np.sum(model.components * basis[:, ::-1][:, :kept], axis=0)) - 1).max() < 1e-8
    assert whitening.identity_error(frame, model) < 1e-8
    white = np.array([r.whitened for r in whitening.whiten(frame, model).orderBy("id").collect()])
    assert white == pytest.approx((rows - rows.mean(axis=0)) @ model.components / model.deviations, abs=1e-7)


def test_equal_variances_are_all_found(spark):
    rows = np.concatenate([np.eye(8), -np.eye(8)])
    model = whitening.fit_whitening(vectors_of(spark, rows), components=5)
    assert model.deviations ** 2 == pytest.approx([1 / 8] * 5) and model.components.T @ model.components == pytest.approx(np.eye(5), abs=1e-12)


def test_unsound_vectors_go(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0]), (6, []), (7, [3.0, 1.0])],
                                 "id long, vector array<double>")
    sound = whitening.sound_vectors(rows, "vector")
    assert sorted(r.id for r in sound.collect()) == [0, 7]
    assert len(whitening.fit_whitening(sound).deviations) == 1
    for none in (sound.limit(1), sound.limit(0)):
        model = whitening.fit_whitening(none)
        assert len(model.deviations) == 0 == whitening.identity_error(none, model)
        assert [len(r.whitened) for r in whitening.whiten(none, model).collect()] in ([0], [])
