"""Stored datasets: graph state, matrix bundles and versioned tables.

Everything is Parquet by default, which keeps names exactly (commas, bars,
colons, non-ASCII) and empty lists. Text layouts are offered for interchange
with line-oriented tools. Signs that would break a line or a list are written as a
backslash and a letter there, so all names come back as they were.

A versioned table is a folder of numbered snapshots. A writer puts the next
snapshot in a new folder and marks it committed last, so a reader (or a rerun
after a crash) only ever sees complete snapshots, and an interrupted write is
simply redone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAPH_STATE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("links", T.ArrayType(T.StringType())),
])

# What a backslash and each letter stand for; the backslash itself comes first when written, last when read.
_ESCAPES = {"b": "\\", "n": "\n", "r": "\r", "t": "\t", "c": ", "}


def _escaped(name: Column) -> Column:
    for letter, sign in _ESCAPES.items():
        name = F.replace(name, F.lit(sign), F.lit("\\" + letter))
    return F.when(name == "", F.lit("\\e")).otherwise(name)


def _restored(text: Column) -> Column:
    plain = F.replace(text, F.lit("\\e"), F.lit(""))
    for letter, sign in reversed(_ESCAPES.items()):
        plain = F.replace(plain, F.lit("\\" + letter), F.lit(sign))
    return plain


def write_graph_state(state: DataFrame, path: str, layout: str = "parquet") -> None:
    """Write ``(name, score, links)``; ``layout='text'`` gives ``name<TAB>score|[a, b]``."""
    state = state.select("name", "score", "links")
    if layout == "parquet":
        state.write.mode("overwrite").parquet(path)
    elif layout == "text":
        line = F.concat(_escaped(F.col("name")), F.lit("\t"), F.col("score").cast("string"), F.lit("|["),
                        F.array_join(F.transform("links", _escaped), ", "), F.lit("]"))
        state.select(line.alias("value")).write.mode("overwrite").text(path)
    else:
        raise ValueError(f"unknown layout {layout!r}")


def read_graph_state(spark: SparkSession, path: str, layout: str = "parquet") -> DataFrame:
    """Read what ``write_graph_state`` wrote, with a fixed schema."""
    if layout == "parquet":
        return spark.read.schema(GRAPH_STATE_SCHEMA).parquet(path)
    head = F.split(F.col("value"), "\t", 2)
    rest = F.split(head[1], r"\|", 2)
    inner = F.regexp_extract(rest[1], r"(?s)\A\[(.*)\]\z", 1)
    links = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.transform(F.split(inner, ", "), _restored))
    return spark.read.text(path).select(_restored(head[0]).alias("name"),
                                        rest[0].cast("double").alias("score"),
                                        links.alias("links"))


def write_matrix_bundle(dictionary: DataFrame, matrix: DataFrame, vector: DataFrame,
                        path: str, layout: str = "rows") -> None:
    """Write dictionary ``(id, name)``, grouped matrix and vector ``(id, score)``.

    ``layout`` names the matrix grouping, ``rows`` ``(i, entries<j, w>)`` or
    ``columns`` ``(j, entries<i, w>)``; it is recorded in the folder name.
    """
    if layout not in ("rows", "columns"):
        raise ValueError(f"unknown matrix layout {layout!r}")
    dictionary.select("id", "name").write.mode("overwrite").parquet(f"{path}/dictionary")
    matrix.write.mode("overwrite").parquet(f"{path}/matrix_{layout}")
    vector.select("id", "score").write.mode("overwrite").parquet(f"{path}/vector")


def read_matrix_bundle(spark: SparkSession, path: str, layout: str = "rows"):
    """``(dictionary, grouped matrix, vector)`` as written by ``write_matrix_bundle``."""
    return (spark.read.parquet(f"{path}/dictionary"),
            spark.read.parquet(f"{path}/matrix_{layout}"),
            spark.read.parquet(f"{path}/vector"))


def matrix_bundle_text(dictionary: DataFrame, grouped: DataFrame, vector: DataFrame,
                       path: str, key: str = "i", other: str = "j") -> None:
    """Text form of a bundle: ``id:name``, ``id:other,w|other,w`` and ``id:score``.

    Every grouped row is written with its colon, an empty list included, so
    a reader can parse dangling columns too.
    """
    dictionary.select(F.concat(F.col("id").cast("string"), F.lit(":"), _escaped(F.col("name"))).alias("value")) \
        .write.mode("overwrite").text(f"{path}/dictionary")
    entries = F.array_join(F.transform("entries", lambda e: F.concat(
        e[other].cast("string"), F.lit(","), e["w"].cast("string"))), "|")
    grouped.select(F.concat(F.col(key).cast("string"), F.lit(":"), entries).alias("value")) \
        .write.mode("overwrite").text(f"{path}/matrix")
    vector.select(F.concat(F.col("id").cast("string"), F.lit(":"),
                           F.col("score").cast("string")).alias("value")) \
        .write.mode("overwrite").text(f"{path}/vector")


def read_matrix_bundle_text(spark: SparkSession, path: str, key: str = "i", other: str = "j"):
    """``(dictionary, grouped matrix, vector)`` as written by ``matrix_bundle_text``."""
    def parts(name: str) -> DataFrame:
        value = F.split("value", ":", 2)
        return spark.read.text(f"{path}/{name}").select(value[0].cast("long").alias("id"), value[1].alias("rest"))

    def entry(text):
        pair = F.split(text, ",")
        return F.struct(pair[0].cast("long").alias(other), pair[1].cast("double").alias("w"))

    entries = F.transform(F.filter(F.split("rest", r"\|"), lambda x: x != ""), entry)
    return (parts("dictionary").select("id", _restored(F.col("rest")).alias("name")),
            parts("matrix").select(F.col("id").alias(key), entries.alias("entries")),
            parts("vector").select("id", F.col("rest").cast("double").alias("score")))


# ---------------------------------------------------------------- versions

def committed_versions(spark: SparkSession, path: str) -> DataFrame:
    """``(version)`` of every committed snapshot of a versioned table."""
    try:
        return spark.read.parquet(f"{path}/v=*/_commit").select("version")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "version long")


def latest_version(spark: SparkSession, path: str) -> int | None:
    row = committed_versions(spark, path).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_version(spark: SparkSession, path: str, part: str, version: int | None = None,
                 schema: str | T.StructType | None = None) -> DataFrame | None:
    """One dataset (``part``) of a snapshot, the latest committed by default."""
    version = latest_version(spark, path) if version is None else version
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/v={version:08d}/{part}")


def commit_version(spark: SparkSession, path: str, version: int,
                   parts: dict[str, DataFrame]) -> None:
    """Write every dataset of a snapshot, then its commit marker."""
    folder = f"{path}/v={version:08d}"
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark.range(1).select(F.lit(version).cast("long").alias("version")) \
        .write.mode("overwrite").parquet(f"{folder}/_commit")
