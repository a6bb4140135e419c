"""Word jobs against plain-Python counts."""

from __future__ import annotations

import bz2
import os
from collections import Counter

import pandas as pd
import pytest

from quarry.plans import text as TX

from . import bruteforce as bf


@pytest.fixture(scope="module")
def truth(small_dir):
    lines = pd.read_parquet(f"{small_dir}/text_lines.parquet")
    return lines, Counter(w for line in lines["line"] for w in bf.words(line))


def test_word_count(spark, small_dir, truth):
    _, want = truth
    got = {r["word"]: r["n"] for r in TX.word_count_report(spark, small_dir).collect()}
    assert got == dict(want)


def test_tokenize_positions(spark, small_dir, truth):
    lines, want = truth
    toks = TX.tokenize(spark, small_dir)
    assert toks.count() == sum(want.values())
    sample = lines.iloc[3]
    got = [r["word"] for r in toks.where(f"file = '{sample.file}' and line_no = {sample.line_no}")
           .orderBy("pos").collect()]
    assert got == bf.words(sample.line)


def test_top_words(spark, small_dir, truth):
    _, want = truth
    expect = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    assert [tuple(r) for r in TX.top_words(spark, small_dir).collect()] == expect


def test_approximations(spark, small_dir, truth):
    _, want = truth
    n = TX.approx_distinct_words(spark, small_dir).first()["n_words"]
    assert abs(n - len(want)) <= 0.05 * len(want)
    total = sum(want.values())
    got = {r["word"]: r["n_est"] for r in TX.approx_frequent_words(spark, small_dir).collect()}
    for word, c in want.items():
        if c >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert want[word] >= 0.0005 * total
        assert abs(est - want[word]) <= 0.0005 * total


def test_word_count_job_reads_bz2(spark, scratch, truth):
    lines, want = truth
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    half = len(lines) // 2
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines["line"][:half].str.replace("\r", " ").str.replace("\n", " ")) + "\n")
    with bz2.open(os.path.join(src, "b.txt.bz2"), "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines["line"][half:].str.replace("\r", " ").str.replace("\n", " ")) + "\n")
    out = os.path.join(scratch, "out")
    TX.run_word_count(spark, src, out)
    text = spark.read.text(out).collect()
    total = sum(int(r["value"].rsplit("\t", 1)[1]) for r in text)
    assert total == sum(want.values())
