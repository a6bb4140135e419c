"""Usual ranges of temperatures from small stored summaries.

A summary is a quantile sketch of one station, element and year. Its size is bounded
however many readings it covers, and summaries can be merged in any order, so later
feed files and longer periods never need the old readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import strict_long
from quarry.operators.observations import TEMPERATURE_ELEMENTS
from quarry.operators.upserts import merge_feed

KEYS = ("station", "element", "year")
RANGES_SCHEMA = "station string, element string, year string, summary binary"
#: Size of a summary: up to about this many readings are kept exactly, beyond it ranks are off by some 0.3 %.
SUMMARY_SIZE = 1000


def yearly_summaries(raw: DataFrame) -> DataFrame:
    """``(station, element, year, summary)`` of the minimum and maximum temperatures in raw observation rows."""
    return (raw.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
            .select("station", "element", F.substring("obs_date", 1, 4).alias("year"), strict_long(F.col("value")).alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy(*KEYS).agg(F.kll_sketch_agg_bigint("value", SUMMARY_SIZE).alias("summary")))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"))


def upsert_temperature_summaries(spark: SparkSession, feed: DataFrame, store: str, max_files: int | None = None) -> int:
    """Merge the summaries of feed files that ``store`` doesn't have yet into the stored ones; returns their number."""
    return merge_feed(spark, feed, store, RANGES_SCHEMA,
                      lambda table, rows: _merged(table.unionByName(yearly_summaries(rows)), *KEYS), max_files)


def temperature_ranges(summaries: DataFrame) -> DataFrame:
    """``(station, element, period, n, low, middle, high)`` for each year and for ``all`` years together.

    ``low``, ``middle`` and ``high`` are readings that 5 %, 50 % and 95 % of the readings don't exceed.
    """
    years = summaries.withColumnRenamed("year", "period")
    both = years.unionByName(_merged(summaries, "station", "element").withColumn("period", F.lit("all")))
    shares = {"low": 0.05, "middle": 0.5, "high": 0.95}
    return both.select("station", "element", "period", F.kll_sketch_get_n_bigint("summary").alias("n"),
                       *[F.kll_sketch_get_quantile_bigint("summary", F.lit(x)).alias(name) for name, x in shares.items()])
