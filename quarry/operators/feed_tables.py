"""Stored tables of an observation feed: clean readings, rows set aside, counts per feed file.

Each load writes only the rows it was given. A feed file counts as it was last
loaded, so loading it again replaces its rows without rewriting those of others.
A load becomes visible with its commit marker; one that stopped before it leaves
nothing that readers see, and the next load writes over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import strict_long
from quarry.operators.observations import quarantine_reason
from quarry.sources.stores import commit_version, latest_version

REASONS = ("missing_element", "missing_value", "bad_value")


def load_feed(spark: SparkSession, feed: DataFrame, store: str) -> None:
    """Load all rows of ``feed`` into the tables of ``store``, one load at a time."""
    load = (latest_version(spark, store) or 0) + 1
    rows = feed.withColumn("reason", quarantine_reason()).withColumn("load", F.lit(load).cast("long"))
    good = F.col("reason").isNull()
    counts = rows.groupBy("source_file", "load").agg(
        F.count("*").alias("n_rows"), F.count_if(good).alias("n_good"),
        *[F.count_if(F.col("reason").eqNullSafe(reason)).alias(f"n_{reason}") for reason in REASONS])
    commit_version(spark, store, load, {
        "readings": rows.where(good).withColumn("value", strict_long(F.col("value"))).drop("reason"),
        "quarantine": rows.where(~good), "files": counts})


def loaded_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The table ``readings``, ``quarantine`` or ``files`` of ``store``, each feed file as last loaded."""
    last = latest_version(spark, store)
    current = (spark.read.parquet(f"{store}/v=*/files").where(F.col("load") <= last)
               .groupBy("source_file").agg(F.max("load").alias("load")))
    return spark.read.parquet(f"{store}/v=*/{name}").join(current, ["source_file", "load"], "left_semi").drop("load")
