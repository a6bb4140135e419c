"""Text reports in the ``key<TAB>value`` layouts the jobs publish.

Large reports are written in parallel, one part file per task, like any
MapReduce-style output. Rankings are at most k rows and go to one file in rank
order. Doubles print as Java does (``6.005381284275226E-4``) and a missing mean
prints as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NaN"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>n``."""
    return counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))


def station_means_lines(means: DataFrame) -> DataFrame:
    """``station<TAB>mean_tmin, mean_tmax``."""
    return means.select(F.concat(F.col("station"), F.lit("\t"), _num(F.col("mean_tmin")),
                                 F.lit(", "), _num(F.col("mean_tmax"))).alias("value"))


def station_mean_lines(means: DataFrame, column: str = "mean_tmax") -> DataFrame:
    """``station<TAB>mean``."""
    return means.select(F.concat(F.col("station"), F.lit("\t"), _num(F.col(column))).alias("value"))


def station_series_lines(series: DataFrame) -> DataFrame:
    """``station<TAB>(year, min, max)(year, min, max)...``."""
    groups = F.transform("series", lambda s: F.concat(
        F.lit("("), s["year"].cast("string"), F.lit(", "), _num(s["mean_tmin"]),
        F.lit(", "), _num(s["mean_tmax"]), F.lit(")")))
    return series.select(F.concat(F.col("station"), F.lit("\t"),
                                  F.array_join(groups, "")).alias("value"))


def ranking_lines(ranks: DataFrame, layout: str = "tab") -> DataFrame:
    """``name<TAB>score`` (layout ``tab``) or ``(name,score)`` (``tuple``)."""
    score = F.col("score").cast("string")
    if layout == "tab":
        line = F.concat(F.col("name"), F.lit("\t"), score)
    elif layout == "tuple":
        line = F.concat(F.lit("("), F.col("name"), F.lit(","), score, F.lit(")"))
    else:
        raise ValueError(f"unknown ranking layout {layout!r}")
    return ranks.select(F.col("name"), F.col("score"), line.alias("value"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a ``value`` column as text part files, replacing earlier output."""
    writer = lines.select("value").write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_ranking(ranks: DataFrame, path: str, layout: str = "tab") -> None:
    """Write an already-limited ranking to one file, highest score first.

    Ties are broken by name so that the file is reproducible.
    """
    (ranking_lines(ranks, layout)
     .repartition(1)
     .sortWithinPartitions(F.desc("score"), F.asc("name"))
     .select("value")
     .write.mode("overwrite").text(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a report as ``line``; only a line feed ends one."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
