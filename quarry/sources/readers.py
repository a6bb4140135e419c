"""Input readers.

Raw feeds arrive either as Parquet tables (one row per raw line, fields kept as
text) or as plain or bz2-compressed text files; Hadoop picks the codec from the
file extension and splits plain files across tasks. Readers only parse: they
keep every row they are given and leave cleaning to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATION_FIELDS = ("station", "obs_date", "element", "value")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines of a file or folder, plain or bz2: one ``value`` per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths)


def observation_fields(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Headerless observation CSV lines to their first four fields, as text.

    ``station,date,element,value[,...]``: further fields are ignored and a
    short line leaves the missing fields null.
    """
    parts = F.split(F.col(line_col), ",")
    return lines.select(*[F.get(parts, i).alias(name)
                          for i, name in enumerate(OBSERVATION_FIELDS)])


def read_observation_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Observation CSV files as ``(station, obs_date, element, value)`` text."""
    return observation_fields(read_lines(spark, path))


def split_dump_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Dump lines split at the first colon into ``(name, html)``.

    A line without a colon gives no row; nothing else is checked, so
    ``name + ':' + html`` always equals the input line.
    """
    parts = F.split(F.col(line_col), ":", 2)
    return (lines.select(parts.alias("_p"))
            .where(F.size("_p") == 2)
            .select(F.col("_p")[0].alias("name"), F.col("_p")[1].alias("html")))


def read_page_dump(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A page dump (``name:xhtml`` per line, plain or bz2) as ``(name, html)``."""
    return split_dump_lines(read_lines(spark, path))


def read_labeled_vectors(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Numeric CSV of any width whose last field is the label.

    Returns ``(features array<double>, label double)``; a field that is not a
    number becomes null, which the patch validity check then rejects.
    """
    values = F.transform(F.split(F.col("value"), ","),
                         lambda v: F.trim(v).try_cast("double"))
    return (read_lines(spark, path)
            .where(F.length(F.trim("value")) > 0)
            .select(values.alias("_v"))
            .select(F.slice("_v", 1, F.size("_v") - 1).alias("features"),
                    F.element_at("_v", -1).alias("label")))


def labeled_vector_lines(samples: DataFrame) -> DataFrame:
    """Inverse of ``read_labeled_vectors``: one CSV line per sample."""
    return samples.select(F.array_join(
        F.concat(F.transform("features", lambda v: v.cast("string")),
                 F.array(F.col("label").cast("string"))), ",").alias("value"))


OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
