"""Observation jobs on small hand-made feeds and on the odd tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import observations as obs
from quarry.operators import upserts as U
from quarry.operators.feed_tables import load_feed, loaded_table
from quarry.plans import weather as W
from quarry.sources.readers import OBSERVATION_SCHEMA, read_observation_csv
from quarry.sources import reports

# Made-up observation lines: two stations with readings, one with only
# precipitation and a lower-case element, one short line and one bad value.
LINES = [
    "X,20010101,TMIN,-10,,,E,",
    "X,20010102,TMIN,-5",
    "X,20010101,TMAX,20",
    "X,20030101,TMAX,31",
    "Y,20010101,TMIN,-2",
    "Z,20010101,PRCP,9",
    "Z,20010101,tmax,9",
    "Q,20010101,TMAX",
    "Q,20010101,TMAX, 31",
]


@pytest.fixture()
def csv_feed(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    return read_observation_csv(spark, path)


def test_small_feed(csv_feed):
    temps = obs.select_temperatures(csv_feed)
    assert {tuple(r) for r in obs.station_element_mean(temps, "TMAX").collect()} == {("X", 25.5)}
    assert {tuple(r) for r in obs.station_means(temps).collect()} == {("X", -7.5, 25.5), ("Y", -2.0, None)}
    assert {tuple(r) for r in obs.station_summary(temps).collect()} == {("X", -15, 2, 51, 2), ("Y", -2, 1, 0, 0)}
    g = obs.global_means(temps).first()
    assert g["mean_tmax"] == 25.5 and math.isclose(g["mean_tmin"], -17 / 3)
    assert tuple(obs.global_means(temps, truncate=True).first()) == (25, -5)
    line = reports.station_series_lines(obs.station_series(temps)).where(
        F.col("value").startswith("X")).first()["value"]
    assert line == "X\t(2001, -7.5, 20.0)(2003, NaN, 31.0)"


def test_quarantine_accounts_for_every_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/observations.parquet")
    assert W.read_observations(spark, odd_dir).count() + \
        W.observation_quarantine(spark, odd_dir).count() == raw.count()


def test_strict_mode_fails(csv_feed):
    with pytest.raises(Exception):
        obs.read_observations(csv_feed, strict=True).collect()


def test_station_means_job(spark, scratch, csv_feed):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    n_bad = W.run_station_means(spark, src, os.path.join(scratch, "out"))
    assert n_bad == 2
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(scratch, "out", "report")).collect())
    assert lines == ["X\t-7.5, 25.5", "Y\t-2.0, NaN"]


def test_merge_equals_whole(spark, small_dir):
    a = W.merge_station_summaries(spark, small_dir)
    b = W.station_means_report(spark, small_dir)
    joined = a.join(b.withColumnRenamed("mean_tmin", "b_min").withColumnRenamed("mean_tmax", "b_max"),
                    "station", "full")
    bad = joined.where(~(F.abs(F.col("mean_tmin") - F.col("b_min")) < 1e-9).eqNullSafe(True)
                       & ~(F.col("mean_tmin").isNull() & F.col("b_min").isNull()))
    assert bad.count() == 0 and a.count() == b.count()


def test_upsert_resumes_without_double_counting(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/observations.parquet")
    store = os.path.join(scratch, "summary")
    assert U.upsert_station_summaries(spark, feed, store, max_files=500) == 500
    # a rerun after a stop continues with the files not yet merged
    U.merge_all(U.upsert_station_summaries, spark, feed, store, 2000)
    assert U.upsert_station_summaries(spark, feed, store) == 0
    got = {tuple(r) for r in U.stored_table(spark, store, U.SUMMARY_SCHEMA).collect()}
    want = {tuple(r) for r in W.station_summary(spark, small_dir).collect()}
    assert got == want


def test_latest_merge_is_order_free(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/observations.parquet")
    store = os.path.join(scratch, "latest")
    U.merge_all(U.upsert_latest_observations, spark, feed, store, 1500)
    again = U.upsert_latest_observations(spark, feed, store)
    assert again == 0
    got = U.current_readings(spark, store)
    want = W.latest_observations(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approximations(spark, small_dir):
    temps = W.select_temperatures(spark, small_dir).where("element = 'TMAX'")
    values = {}
    for r in temps.collect():
        values.setdefault(r["station"], []).append(r["value"])
    for r in W.approx_station_tmax_median(spark, small_dir).collect():
        v = values[r["station"]]
        n = len(v)
        assert sum(x < r["median_tmax"] for x in v) <= n / 2 + 0.01 * n
        assert sum(x <= r["median_tmax"] for x in v) >= n / 2 - 0.01 * n
    exact = {r["year"]: r["n"] for r in W.select_temperatures(spark, small_dir)
             .groupBy("year").agg(F.count_distinct("station").alias("n")).collect()}
    for r in W.approx_stations_per_year(spark, small_dir).collect():
        assert abs(r["n_stations"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]


def test_station_year_order(spark, small_dir):
    rows = W.station_year_order(spark, small_dir).collect()
    keys = [(r["station"], r["year"]) for r in rows]
    assert keys == sorted(keys)


def test_observation_schema_matches_table(spark, small_dir):
    assert spark.read.parquet(f"{small_dir}/observations.parquet").schema.simpleString() == \
        OBSERVATION_SCHEMA.simpleString()


def test_report_jobs(spark, scratch, capsys):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    W.run_station_tmax_means(spark, src, os.path.join(scratch, "tmax"))
    assert [r["value"] for r in spark.read.text(os.path.join(scratch, "tmax")).collect()] == ["X\t25.5"]
    W.run_station_series(spark, src, os.path.join(scratch, "series"))
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(scratch, "series")).collect())
    assert lines == ["X\t(2001, -7.5, 20.0)(2003, NaN, 31.0)", "Y\t(2001, -2.0, NaN)"]
    assert W.run_global_means(spark, src, truncate=True) == (25, -5)
    assert "(25, -5)" in capsys.readouterr().out


def test_merging_file_by_file_keeps_readings_without_a_date(spark, scratch, monkeypatch):
    rows = [("S1", date, "TMAX", str(i), f"file{i % 2}", f"2024-01-0{1 + i}") for i, date in enumerate(["20240101", "", "", "20240201"])]
    feed = spark.createDataFrame([(s if i != 2 else "S2", *rest) for i, (s, *rest) in enumerate(rows)],
                                 "station string, obs_date string, element string, value string, source_file string, received string")
    feed = feed.withColumn("received_at", F.col("received").cast("timestamp_ntz"))
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    U.upsert_latest_observations(spark, feed, whole)
    assert U.upsert_latest_observations(spark, feed, parts, max_files=1) == 1
    before = sorted(map(str, U.current_readings(spark, parts).collect()))

    def stop(*args):
        raise RuntimeError("stopped before the table is published")

    with monkeypatch.context() as patched:
        patched.setattr(U, "commit_version", stop)
        with pytest.raises(RuntimeError):
            U.upsert_latest_observations(spark, feed, parts, max_files=1)
    assert sorted(map(str, U.current_readings(spark, parts).collect())) == before
    assert U.upsert_latest_observations(spark, feed, parts, max_files=1) == 1
    got = sorted(map(str, U.current_readings(spark, parts).collect()))
    assert got == sorted(map(str, U.current_readings(spark, whole).collect())) and len(got) == 4


def test_loading_a_feed_file_again_replaces_its_rows(spark, odd_dir, scratch):
    feed = spark.read.parquet(f"{odd_dir}/observations.parquet")
    load_feed(spark, feed, scratch)
    tables = ("readings", "quarantine", "files")
    before = [sorted(map(str, loaded_table(spark, scratch, name).collect())) for name in tables]
    assert len(before[0]) + len(before[1]) == feed.count() and before[1]
    one = feed.where(F.col("source_file") == feed.first()["source_file"])
    load_feed(spark, one, scratch)
    assert [sorted(map(str, loaded_table(spark, scratch, name).collect())) for name in tables] == before
    load_feed(spark, one.withColumn("value", F.lit("x")), scratch)
    files = {r["source_file"]: r for r in loaded_table(spark, scratch, "files").collect()}
    assert len(files) == len(before[2]) and files[one.first()["source_file"]]["n_good"] == 0


def test_station_series_lines_are_written_in_the_shortest_digits(spark, small_dir):
    def written(x):
        if x != x or x == 0 or 1e-3 <= abs(x) < 1e7:
            return "NaN" if x != x else repr(x)
        sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
        first, *rest = map(str, digits)
        return f"{'-' * sign}{first}.{''.join(rest) or 0}E{len(rest) + exponent}"

    def line(row):
        means = [[float("nan") if x is None else x for x in (y["mean_tmin"], y["mean_tmax"])] for y in row["series"]]
        text = [written(x) for pair in means for x in pair]
        return row["station"] + "\t" + "".join(
            f"({y['year']}, {text[2 * i]}, {text[2 * i + 1]})" for i, y in enumerate(row["series"]))

    got = [row["line"] for row in W.station_series_report_text(spark, small_dir).collect()]
    assert sorted(got) == sorted(map(line, W.station_series_report(spark, small_dir).collect()))
