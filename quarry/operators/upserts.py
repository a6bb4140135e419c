"""Keeping stored tables current as feed files arrive.

Station summaries: each merge reads the latest committed snapshot and the
ledger of feed files already merged, adds the summaries of files not yet in
the ledger, and commits table and ledger together as the next snapshot. A
file is never added twice: a rerun after a stop finds it in the ledger, and a
stop before the commit leaves no trace. The table has one row per station.

Current readings: the table can be as large as the feed, so it is stored by
observation month, and a merge writes only the months the new rows touch, each
into a new folder. A list of months and folders is committed last, together with
the ledger: readers see either the table before the merge or the one after it,
and a stop in between loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.observations import (LATEST_COLUMNS, OBSERVATION_KEY, add_summaries, latest_readings,
                                           select_temperatures, station_summary)
from quarry.session import materialize
from quarry.sources.stores import commit_version, latest_version, read_version

SUMMARY_SCHEMA = "station string, sum_tmin bigint, n_tmin bigint, sum_tmax bigint, n_tmax bigint"
LATEST_SCHEMA = ("station string, obs_date string, element string, value string, "
                 "source_file string, received_at timestamp_ntz")
LEDGER_SCHEMA = "source_file string"


def merge_feed(spark: SparkSession, feed: DataFrame, store: str, table_schema: str,
               fold: Callable[[DataFrame, DataFrame], DataFrame],
               max_files: int | None = None) -> int:
    """Merge unmerged feed files into ``store``; returns how many were merged.

    ``fold(table, rows)`` gives the new table from the stored one and the new
    rows. With ``max_files`` only that many pending files, in ascending name
    order, go into this snapshot.
    """
    version = latest_version(spark, store)
    empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    table = read_version(spark, store, "table", version, table_schema) \
        if version is not None else spark.createDataFrame([], table_schema)
    ledger = read_version(spark, store, "files", version, LEDGER_SCHEMA) \
        if version is not None else empty_ledger
    pending = _pending_files(spark, feed, ledger, max_files)
    n = pending.count()
    if n == 0:
        return 0
    rows = feed.join(pending, "source_file", "left_semi")
    commit_version(spark, store, (version or 0) + 1,
                   {"table": fold(table, rows), "files": ledger.unionByName(pending)})
    return n


def _add_summary(table: DataFrame, rows: DataFrame) -> DataFrame:
    return add_summaries(table, station_summary(select_temperatures(rows)))


def upsert_station_summaries(spark: SparkSession, feed: DataFrame, store: str,
                             max_files: int | None = None) -> int:
    """Add the station summaries of unmerged feed files into the stored summary."""
    return merge_feed(spark, feed, store, SUMMARY_SCHEMA, _add_summary, max_files)


MONTH = "obs_month"
MONTHS_SCHEMA = f"{MONTH} string, merge string"


def _pending_files(spark: SparkSession, feed: DataFrame, ledger: DataFrame,
                   max_files: int | None) -> DataFrame:
    pending = feed.select("source_file").distinct().join(ledger, "source_file", "left_anti")
    if max_files:
        pending = pending.orderBy("source_file").limit(max_files)
    return materialize(pending, "pending-files")


def upsert_latest_observations(spark: SparkSession, feed: DataFrame, store: str,
                               max_files: int | None = None) -> int:
    """Upsert unmerged feed files into the current-reading table of ``store``.

    Returns the number of files merged.
    """
    version = latest_version(spark, store)
    ledger = read_version(spark, store, "files", version, LEDGER_SCHEMA) \
        if version is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    pending = _pending_files(spark, feed, ledger, max_files)
    n = pending.count()
    if n:
        merge_readings(spark, feed.join(pending, "source_file", "left_semi"), store,
                       (version or 0) + 1, {"files": ledger.unionByName(pending)})
    return n


def _month() -> Column:
    """A reading's month as a folder name, which is never empty or null."""
    return F.concat(F.lit("m"), F.coalesce(F.substring("obs_date", 1, 6), F.lit("")))


def _stored_months(spark: SparkSession, store: str, months: DataFrame) -> DataFrame:
    """Readings of the listed ``(obs_month, merge)``."""
    merges = [row["merge"] for row in months.select("merge").distinct().collect()]
    if not merges:
        return spark.createDataFrame([], LATEST_SCHEMA)
    base = f"{store}/readings"
    rows = (spark.read.option("basePath", base).schema(f"{LATEST_SCHEMA}, {MONTHS_SCHEMA}")
            .parquet(*[f"{base}/merge={merge}" for merge in merges]))
    return rows.join(months, [MONTH, "merge"], "left_semi").select(*LATEST_COLUMNS)


def stored_versions_of(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """The current readings that have the station, day and element of one of ``rows``; only their months are read."""
    months = read_version(spark, store, "months", schema=MONTHS_SCHEMA)
    if months is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    stored = _stored_months(spark, store, months.join(rows.select(_month().alias(MONTH)).distinct(), MONTH, "left_semi"))
    keys = rows.select(*[F.col(x).alias(f"{x}_") for x in OBSERVATION_KEY]).distinct()
    return stored.join(keys, [F.col(x).eqNullSafe(F.col(f"{x}_")) for x in OBSERVATION_KEY], "left_semi")


def merge_readings(spark: SparkSession, rows: DataFrame, store: str, version: int,
                   parts: dict[str, DataFrame] | None = None) -> None:
    """Fold raw rows into the current-reading table and commit it as ``version``.

    Only the months present in ``rows`` are read and written anew. ``parts`` are
    datasets to commit with the table.
    """
    before = latest_version(spark, store)
    months = read_version(spark, store, "months", before, MONTHS_SCHEMA) \
        if before is not None else spark.createDataFrame([], MONTHS_SCHEMA)
    incoming = materialize(latest_readings(rows).withColumn(MONTH, _month()), "incoming-readings")
    touched = incoming.select(MONTH).distinct()
    stored = _stored_months(spark, store, months.join(touched, MONTH, "left_semi"))
    merged = latest_readings(stored.unionByName(incoming.drop(MONTH))).withColumn(MONTH, _month())
    merge = uuid.uuid4().hex
    # Rebalance clusters each month into few files while letting adaptive
    # execution split a crowded month across several tasks.
    merged.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{store}/readings/merge={merge}")
    kept = months.join(touched, MONTH, "left_anti").unionByName(
        touched.withColumn("merge", F.lit(merge)))
    commit_version(spark, store, version, {"months": kept, **(parts or {})})


def current_readings(spark: SparkSession, store: str) -> DataFrame:
    """The current-reading table of a store (empty before the first merge)."""
    months = read_version(spark, store, "months", schema=MONTHS_SCHEMA)
    return spark.createDataFrame([], LATEST_SCHEMA) if months is None \
        else _stored_months(spark, store, months)


def merge_all(merge: Callable[..., int], spark: SparkSession, feed: DataFrame, store: str,
              files_per_commit: int | None = None) -> None:
    """Run ``merge`` until every feed file is in the store."""
    while merge(spark, feed, store, files_per_commit) > 0:
        if not files_per_commit:
            break


def stored_table(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The latest committed table of a store (empty if nothing was merged)."""
    table = read_version(spark, store, "table", schema=schema)
    return table if table is not None else spark.createDataFrame([], schema)


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """The ledger of feed files in the latest committed snapshot."""
    files = read_version(spark, store, "files", schema=LEDGER_SCHEMA)
    return files if files is not None else spark.createDataFrame([], LEDGER_SCHEMA)
