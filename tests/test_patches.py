"""Patch images, split and forest jobs."""

from __future__ import annotations

import os
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quarry.operators import forest as FO
from quarry.operators import volumes as VO
from quarry.plans import patches as PT


def one(spark, values, dims):
    df = spark.createDataFrame([(1, [float(v) for v in values], 1.0)],
                               "patch_id long, features array<double>, label double")
    return df, dims


def image(spark, values, dims, fn):
    df = spark.createDataFrame([([float(v) for v in values],)], "features array<double>")
    return [x for x in df.select(fn(F.col("features"), dims)).first()[0]]


def together(n, train):
    """``train``, which only goes ahead when ``n`` forests are being trained at once."""
    barrier = Barrier(n, timeout=60)

    def wait_and_train(*args, **params):
        barrier.wait()
        return train(*args, **params)
    return wait_and_train


def test_small_images(spark):
    v = list(range(1, 10))
    dims = (3, 3, 1)
    assert image(spark, v, dims, VO.mirror) == [7, 8, 9, 4, 5, 6, 1, 2, 3]
    assert image(spark, v, dims, lambda c, d: VO.mirror(c, d, zero_center=True)) == \
        [7, 8, 9, 0, 0, 0, 1, 2, 3]
    assert image(spark, v, dims, VO.rotate) == [3, 6, 9, 2, 5, 8, 1, 4, 7]
    expanded = image(spark, v, dims, VO.expand_symmetries)
    assert len(expanded) == 72 and expanded[:27] == v + [7, 8, 9, 4, 5, 6, 1, 2, 3] + [3, 6, 9, 2, 5, 8, 1, 4, 7]


def test_full_patch_laws(spark):
    rng = np.random.default_rng(3)
    v = rng.random(3087).tolist()
    cube = np.array(v).reshape(21, 21, 7)
    m = image(spark, v, VO.DIMS, VO.mirror)
    assert np.allclose(np.array(m).reshape(21, 21, 7), cube[::-1, :, :])
    assert image(spark, m, VO.DIMS, VO.mirror) == v
    r = v
    for _ in range(4):
        r = image(spark, r, VO.DIMS, VO.rotate)
    assert r == v
    r1 = np.array(image(spark, v, VO.DIMS, VO.rotate)).reshape(21, 21, 7)
    x, y = 4, 9
    assert r1[x, y, 2] == cube[y, 20 - x, 2]
    z = image(spark, v, VO.DIMS, lambda c, d: VO.mirror(c, d, zero_center=True))
    assert all(t == 0.0 for t in z[1470:1617])
    assert len(image(spark, v, VO.DIMS, VO.expand_symmetries)) == 24696


def test_split_is_repeatable_and_fair(spark):
    ids = spark.range(0, 20000).select(F.col("id").alias("patch_id"))
    a = PT.assign_split(ids)
    b = PT.assign_split(ids.repartition(7).orderBy(F.rand(1)))
    assert a.exceptAll(b).count() == 0
    shares = {r["split"]: r["count"] / 20000 for r in a.groupBy("split").count().collect()}
    for name, p in PT.SHARES:
        assert abs(shares[name] - p) < 0.02


def test_valid_patches_and_quarantine(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/patches.parquet")
    kept = PT.valid_patches(spark, odd_dir)
    assert kept.count() == kept.select("patch_id").distinct().count()
    bad = PT.patch_quarantine(spark, odd_dir)
    assert set(r["reason"] for r in bad.collect()) <= {"wrong_length", "nan"}
    good_rows = raw.where(VO.well_shaped(F.col("features"))).count()
    assert good_rows + bad.count() == raw.count()


def test_hard_votes_match_trees(spark, small_dir, scratch):
    rows = VO.usable(spark.read.parquet(f"{small_dir}/patches.parquet"))
    model = FO.train_forest(rows, numTrees=9, maxDepth=4)
    path = os.path.join(scratch, "model")
    FO.save_model(model, path)
    scored = FO.predict(model, VO.valid_patches(rows), "hard", FO.leaf_votes(spark, path),
                        keep=("patch_id",)).collect()
    feats = {r["patch_id"]: r["features"] for r in VO.valid_patches(rows).collect()}
    for r in scored:
        v = Vectors.dense(feats[r["patch_id"]])
        share = sum(t.predict(v) for t in model.trees) / len(model.trees)
        assert abs(share - r["probability"]) < 1e-12
        assert r["prediction"] == (1.0 if share > 0.5 else 0.0)
    loaded = FO.load_model(path)
    again = FO.predict(loaded, VO.valid_patches(rows), "hard", FO.leaf_votes(spark, path),
                       keep=("patch_id",))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored))


def test_evaluate_counts(spark):
    pairs = [(1.0, 1.0), (1.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    assert tuple(VO.evaluate(df).first()) == (5, 3, 1, 1, 1, 2)


def test_classify_laws(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    m = PT.classify_patches(spark, folder).first()
    assert m["tp"] + m["tn"] + m["fp"] + m["fn"] == m["n"]
    assert m["errors"] == m["fp"] + m["fn"]
    if m["n"] >= 50:
        assert m["errors"] <= 0.10 * m["n"]


def test_csv_jobs(spark, small_dir, scratch):
    patches = spark.read.parquet(f"{small_dir}/patches.parquet")
    csv = os.path.join(scratch, "all")
    PT.patches_as_csv(VO.usable(patches)).write.text(csv)
    out = os.path.join(scratch, "sets")
    PT.run_split(spark, csv, out)
    counts = {name: spark.read.text(f"{out}/{name}").count() for name, _ in PT.SHARES}
    assert sum(counts.values()) == spark.read.text(csv).count()
    metrics = PT.run_classify(spark, out, os.path.join(scratch, "model-out")).first()
    assert metrics["n"] == counts["validate"]


def test_every_patch_goes_to_one_set_or_is_set_aside(spark, odd_dir):
    patches = spark.read.parquet(f"{odd_dir}/patches.parquet")
    got = {row["patch_id"]: row for row in PT.prepare_patch_sets(spark, odd_dir).collect()}
    sets = {row["patch_id"]: row["split"] for row in PT.split_patches(spark, odd_dir).collect()}
    assert got.keys() == sets.keys() == {row["patch_id"] for row in patches.select("patch_id").collect()}
    for row in patches.collect():
        values, found = row["features"], got[row["patch_id"]]
        reason = "wrong length" if len(values) != 3087 else "NaN" if any(x is None or x != x for x in values) else None
        assert (found["destination"], found["reason"]) == ("quarantine" if reason else sets[row["patch_id"]], reason)


def test_forest_queries_agree_with_each_other(spark, small_dir):
    valid = {row["patch_id"]: row["label"] for row in PT.valid_patches(spark, small_dir).select("patch_id", "label").collect()}
    hard = {row["patch_id"]: row for row in PT.predict_patches(spark, small_dir).collect()}
    assert hard.keys() == valid.keys()
    assert all(row["prediction"] in (0.0, 1.0) for row in hard.values())
    saved = PT.saved_model_roundtrip(spark, small_dir).collect()
    assert {row["patch_id"] for row in saved} == valid.keys()
    assert all(row["prediction"] == row["prediction_loaded"] == hard[row["patch_id"]]["prediction"] for row in saved)
    unlabelled = {row["patch_id"]: row["prediction"] for row in PT.score_unlabelled_patches(spark, small_dir).collect()}
    assert unlabelled == {i: hard[i]["prediction"] for i, label in valid.items() if label is None}


def test_described_trees_have_one_leaf_more_than_splits(spark, small_dir):
    trees = PT.train_forest(spark, small_dir).collect()
    assert {row["tree"] for row in trees} == set(range(128))
    assert all(row["nodes"] == 2 * row["leaves"] - 1 for row in trees)
    assert PT.describe_forest(spark, small_dir).count() == sum(row["nodes"] for row in trees)


def test_chosen_model_is_the_better_one(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/patches.parquet")
    got = {r["form"]: r for r in PT.choose_model(rows, f"{scratch}/choice", numTrees=8).collect()}
    chosen, other = sorted(got.values(), key=lambda r: not r["chosen"])
    assert got.keys() == {"plain", "expanded"} and chosen["chosen"] and not other["chosen"]
    assert chosen["errors_validate"] <= other["errors_validate"] and chosen["n_validate"] == other["n_validate"]
    usable = PT.assign_split(VO.usable(rows)).where("split = 'test'").count()
    assert chosen["n_test"] == usable and chosen["errors_test"] <= usable and other["n_test"] is None


def test_features_made_while_training_give_the_same_forest(spark):
    rows = spark.range(60).select(F.array(*[(F.col("id") * i % 17).cast("double") for i in (3, 5, 7)]).alias("features"),
                                  (F.col("id") % 2).cast("double").alias("label"))
    both = F.concat("features", F.reverse("features"))
    before, later = (FO.train_forest(samples, features=x, numTrees=5) for samples, x in ((rows.withColumn("features", both), None), (rows, both)))
    assert later.numFeatures == 6 and later.toDebugString.split("\n")[1:] == before.toDebugString.split("\n")[1:]


def test_soft_votes_are_the_mean_of_leaf_shares(spark, tiny_dir, scratch):
    rows = spark.read.parquet(f"{tiny_dir}/patches.parquet")
    model = FO.train_forest(VO.usable(rows), numTrees=5)
    samples = VO.valid_patches(rows)
    got = {r["patch_id"]: (r["probability"], r["prediction"]) for r in FO.predict(model, samples, "soft").collect()}
    FO.save_model(model, f"{scratch}/forest")
    nodes = {(r["tree"], r["node"]): r for r in FO.describe_forest(spark, f"{scratch}/forest").collect()}
    stats = {(r["treeID"], r["id"]): list(r["impurityStats"]) for r in
             spark.read.parquet(f"{scratch}/forest/data").selectExpr("treeID", "nodeData.id", "nodeData.impurityStats").collect()}
    for r in samples.collect():
        shares = []
        for tree in range(5):
            at = 0
            while not nodes[tree, at]["is_leaf"]:
                node = nodes[tree, at]
                at = node["left"] if r["features"][node["feature"]] <= node["threshold"] else node["right"]
            shares.append(stats[tree, at][1] / sum(stats[tree, at]))
        assert got[r["patch_id"]] == (pytest.approx(np.mean(shares)), float(np.mean(shares) > 0.5))


def test_tables_without_sound_patches(spark, tiny_dir, scratch):
    rows = spark.read.parquet(f"{tiny_dir}/patches.parquet")
    rows.limit(0).write.parquet(f"{scratch}/empty/patches.parquet")
    rows.limit(3).withColumn("features", F.array(F.lit(1.0))).write.parquet(f"{scratch}/short/patches.parquet")
    assert PT.prepare_patch_sets(spark, f"{scratch}/empty").count() == 0
    assert {r["destination"] for r in PT.prepare_patch_sets(spark, f"{scratch}/short").collect()} == {"quarantine"}
    with pytest.raises(ValueError, match="no labelled patches"):
        PT.classify_patches(spark, f"{scratch}/short")


def test_scans_are_left_out_in_turn(spark, tiny_dir, scratch):
    rows = spark.read.parquet(f"{tiny_dir}/patches.parquet")
    usable = VO.usable(rows).dropDuplicates(["patch_id"]).select("scan_id", "label").collect()
    fold = {scan: i % 5 + 1 for i, scan in enumerate(sorted({r["scan_id"] for r in usable}))}
    got = {r["fold"]: r for r in PT.validate_by_scan(rows, f"{scratch}/folds", numTrees=8).collect()}
    assert got.keys() == set(fold.values())
    for k, r in got.items():
        labels = [x["label"] for x in usable if fold[x["scan_id"]] == k]
        assert (r["n_scans"], r["n"], r["tp"] + r["fn"]) == (list(fold.values()).count(k), len(labels), labels.count(1.0))
        assert r["errors"] == r["fp"] + r["fn"] and r["tp"] + r["tn"] + r["errors"] == r["n"]
    one = rows.where(F.col("scan_id") == usable[0]["scan_id"])
    assert PT.validate_by_scan(one, f"{scratch}/one", numTrees=2).count() == 0


def test_forests_of_all_folds_grow_side_by_side(spark, tiny_dir, scratch, monkeypatch):
    rows = spark.read.parquet(f"{tiny_dir}/patches.parquet")
    scans = VO.usable(rows).select("scan_id").distinct().count()
    monkeypatch.setattr(FO, "train_forest", together(min(scans, 5), FO.train_forest))
    assert PT.validate_by_scan(rows, f"{scratch}/folds", numTrees=2, maxDepth=2).count() == min(scans, 5)


def test_both_forms_of_forest_grow_side_by_side(spark, small_dir, scratch, monkeypatch):
    rows = spark.read.parquet(f"{small_dir}/patches.parquet")
    monkeypatch.setattr(FO, "train_forest", together(2, FO.train_forest))
    assert PT.choose_model(rows, f"{scratch}/choice", numTrees=2, maxDepth=2).where("chosen").count() == 1
