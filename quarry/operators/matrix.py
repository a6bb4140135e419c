"""Sparse transition matrix on integer vertex ids and matrix-vector products.

The matrix is stored flat as ``(i, j, w)``, grouped by row ``i`` (the link
target) or by column ``j`` (the link source). Column lists are bounded by the
length of one page; row lists are not (a hub's row holds every link it
receives), so products always run on the flat form: grouped layouts are a
storage format, exploded once when a job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.pagerank import RankGraph, bucket_count
from quarry.session import bucketed, fresh_dir

# Parts of every stored matrix row.
ROW_PARTS = 32


def group_rows(matrix: DataFrame, parts: int = ROW_PARTS) -> DataFrame:
    """``(i, part, entries array<struct<j, w>>)``: each row's entries, grouped.

    Every row is split into ``parts`` by a hash of ``j``, so a hub that many
    pages link to is spread over as many tasks and arrays.
    """
    return (matrix.withColumn("part", F.pmod(F.xxhash64("j"), F.lit(parts)).cast("int"))
            .groupBy("i", "part").agg(F.array_sort(F.collect_list(F.struct("j", "w"))).alias("entries")))


def group_columns(matrix: DataFrame, ids: DataFrame) -> DataFrame:
    """``(j, entries array<struct<i, w>>)`` for every vertex id.

    Dangling vertices get an empty list, so every column, sinks included, is
    written and read back the same way.
    """
    cols = matrix.groupBy("j").agg(F.array_sort(F.collect_list(F.struct("i", "w"))).alias("entries"))
    return (ids.select(F.col("id").alias("j")).join(cols, "j", "left")
            .select("j", F.coalesce("entries", F.array().cast("array<struct<i:bigint,w:double>>"))
                    .alias("entries")))


def rows_to_flat(rows: DataFrame) -> DataFrame:
    return rows.select("i", F.inline("entries")).select("i", "j", "w")


def columns_to_flat(cols: DataFrame) -> DataFrame:
    return cols.select("j", F.inline("entries")).select("i", "j", "w")


def matvec(matrix: DataFrame, vector: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(id, value)`` = M * v for flat ``M(i, j, w)`` and ``v(id, score)``.

    The join is on ``j``, the link source, whose entries are bounded by the
    length of one page. Every id of ``ids`` (default: the vector's ids)
    gets a row, 0.0 when its matrix row is empty.
    """
    v = vector.select(F.col("id").alias("j"), "score")
    sums = (matrix.join(v, "j").groupBy(F.col("i").alias("id"))
            .agg(F.sum(F.col("w") * F.col("score")).alias("value")))
    keys = (ids if ids is not None else vector).select("id")
    return (keys.join(sums, "id", "left")
            .select("id", F.coalesce("value", F.lit(0.0)).alias("value")))


def matvec_by_columns(cols: DataFrame, vector: DataFrame) -> DataFrame:
    """M * v from the column-grouped matrix: scale each column by v(j), then sum.

    The join is one row per column on each side (no skew); the scaled
    entries are combined map-side before the shuffle by row. The product is
    the true one, not its transpose.
    """
    scaled = (cols.join(vector.select(F.col("id").alias("j"), "score"), "j")
              .select(F.inline("entries"), "score")
              .select("i", (F.col("w") * F.col("score")).alias("c")))
    sums = scaled.groupBy(F.col("i").alias("id")).agg(F.sum("c").alias("value"))
    return (vector.select("id").join(sums, "id", "left")
            .select("id", F.coalesce("value", F.lit(0.0)).alias("value")))


def matrix_rank_graph(matrix: DataFrame, dictionary: DataFrame, dangling: str = "all",
                      partitions: int | None = None) -> RankGraph:
    """A rank graph on integer ids from a flat matrix and the dictionary.

    The matrix is partitioned by column (link source) at every size: columns are
    short, while a hub's row would fill one partition.
    """
    p = bucket_count(matrix, partitions)
    folder = fresh_dir(matrix.sparkSession, "matrix-ranks")
    sources = matrix.select(F.col("j").alias("id")).distinct().withColumn("_has_out", F.lit(True))
    verts = dictionary.select("id").join(sources, "id", "left")
    if dangling == "all":
        spread = F.col("_has_out").isNull()
    elif dangling == "none":
        spread = F.lit(False)
    else:
        raise ValueError("matrix ranks spread all dangling mass or none")
    verts = bucketed(verts.select(F.col("id").alias("name"), spread.alias("spread")),
                     f"{folder}/vertices", "name", p)
    n = max(1, verts.count())
    verts = verts.withColumn("start", F.lit(1.0 / n))
    weights = bucketed(matrix.select(F.col("j").alias("src"), F.col("i").alias("dst"), "w"),
                       f"{folder}/weights", "src", p)
    return RankGraph(weights, verts, n, p, folder)


def decode_ids(vector: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(name, score)`` from ``(id, score)`` through the dictionary."""
    return vector.join(dictionary, "id").select("name", "score")


def top_k_named(vector: DataFrame, dictionary: DataFrame, k: int) -> DataFrame:
    """The k best ``(name, score)`` of an id-keyed vector, ties by name.

    Only the ids scoring at least the k-th best score are looked up in the
    dictionary, so the full vector is never joined with the names.
    """
    cutoff = vector.orderBy(F.desc("score")).limit(k).agg(F.min("score").alias("c")).first()["c"]
    head = vector if cutoff is None else vector.where(F.col("score") >= F.lit(cutoff))
    return decode_ids(head.select("id", "score"), dictionary) \
        .orderBy(F.desc("score"), F.asc("name")).limit(k)
