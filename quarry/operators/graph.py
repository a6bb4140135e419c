"""Link-graph tables: adjacency, inversion, degrees, vertices, dense ids.

Terms: a crawled page has a valid record; a ghost is a link target that was
never crawled; a sink is a crawled page without edges. Ghosts and sinks are
the dangling vertices. Out-degree is bounded by the length of one page, but
in-degree is not (hub pages receive a large share of all links), so every
aggregation keyed by link target relies on map-side partial aggregation, and
every join on the target sets the hubs apart.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.hubs import join_with_hubs
from quarry.session import materialize


def adjacency_lists(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, links)`` per crawled page in document order; sinks get ``[]``."""
    grouped = edges.groupBy("src").agg(
        F.array_sort(F.collect_list(F.struct("pos", "dst"))).alias("_l"))
    return (crawled.join(grouped, crawled["name"] == grouped["src"], "left")
            .select("name", F.coalesce(F.transform("_l", lambda e: e["dst"]),
                                       F.array().cast("array<string>")).alias("links")))


def inlink_lists(edges: DataFrame) -> DataFrame:
    """``(name, sources)``: every linking page per target, sorted, repeats kept.

    The list of a hub holds one entry per link it receives; that list is the
    requested result, so its size follows the data.
    """
    return edges.groupBy(F.col("dst").alias("name")).agg(
        F.array_sort(F.collect_list("src")).alias("sources"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(name, out_degree)`` for every page with an edge, repeats counted."""
    return edges.groupBy(F.col("src").alias("name")).agg(F.count("*").alias("out_degree"))


def graph_vertices(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct crawled pages and link targets."""
    return crawled.select("name").union(edges.select(F.col("dst").alias("name"))).distinct()


def vertex_table(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, kind, out_degree)``; kind is ``page``, ``sink`` or ``ghost``."""
    degrees = out_degrees(edges)
    pages = (crawled.select("name", F.lit(True).alias("_crawled"))
             .join(degrees, "name", "left"))
    ghosts = (edges.select(F.col("dst").alias("name")).distinct()
              .join(crawled, "name", "left_anti")
              .select("name", F.lit(False).alias("_crawled"),
                      F.lit(None).cast("bigint").alias("out_degree")))
    return pages.unionByName(ghosts).select(
        "name",
        F.when(~F.col("_crawled"), F.lit("ghost"))
         .when(F.col("out_degree").isNull(), F.lit("sink"))
         .otherwise(F.lit("page")).alias("kind"),
        F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"))


def dangling_vertices(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, kind)`` of every vertex with no out-edge: sinks and ghosts."""
    return vertex_table(crawled, edges).where(F.col("kind") != "page").select("name", "kind")


def missing_pages(crawled: DataFrame, edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(name, n_links, n_pages, score, meant)`` of every ghost, with its score in ``ranks``.

    ``meant`` is the crawled page whose name differs only in the case of A to Z and in
    spaces for underscores, the first one in binary order if there are several.
    """
    def spelling(name: str) -> Column:
        return F.translate(name, f"{ascii_uppercase} ", f"{ascii_lowercase}_").alias("spelling")

    links = edges.groupBy(F.col("dst").alias("name"), "src").agg(F.count("*").alias("n"))
    ghosts = (links.groupBy("name").agg(F.sum("n").alias("n_links"), F.count("*").alias("n_pages"))
              .join(crawled, "name", "left_anti").join(ranks.select("name", "score"), "name"))
    pages = crawled.groupBy(spelling("name")).agg(F.min("name").alias("meant"))
    return (ghosts.withColumn("spelling", spelling("name")).join(pages, "spelling", "left")
            .select("name", "n_links", "n_pages", "score", "meant"))


def graph_counts(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: ``(n_pages, n_sinks, n_vertices)``."""
    return vertex_table(crawled, edges).agg(
        F.count_if(F.col("kind") != "ghost").alias("n_pages"),
        F.count_if(F.col("kind") == "sink").alias("n_sinks"),
        F.count("*").alias("n_vertices"))


def dense_ids(keys: DataFrame, order_col: str, id_col: str = "id") -> DataFrame:
    """Number rows 0..n-1 in ascending ``order_col`` without a one-task window.

    The rows are range-partitioned and sorted (sampled bounds, so a crowded
    range is split), materialised so that every later step sees the same
    partitioning, numbered within each partition, and shifted by the row
    counts of all earlier partitions; only one count per partition is
    gathered into a single task.
    """
    ranged = materialize(keys.orderBy(order_col)
                         .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(order_col))
    return (ranged.withColumn("_rn", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_pid", "_rn", "_off"))


def vertex_dictionary(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, name)``: ids 0..V-1 in first-seen order.

    The walk visits crawled pages in ascending binary order of name, each
    page itself first and then its link targets in document order. A vertex's
    first visit is the least (page, pos) over its visits, with a page's own
    visit at pos -1; ordering by that key gives each vertex the number of
    distinct vertices seen before it.
    """
    visits = (crawled.select(F.col("name"), F.struct(F.col("name").alias("page"),
                                                     F.lit(-1).alias("pos")).alias("first"))
              .union(edges.select(F.col("dst").alias("name"),
                                  F.struct(F.col("src").alias("page"), F.col("pos")).alias("first"))))
    keys = visits.groupBy("name").agg(F.min("first").alias("first"))
    return dense_ids(keys, "first").select("id", "name")


def encode_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(src_id, dst_id)`` per edge, repeats kept."""
    src = dictionary.select(F.col("name").alias("src"), F.col("id").alias("src_id"))
    dst = dictionary.select(F.col("name").alias("dst"), F.col("id").alias("dst_id"))
    return join_with_hubs(edges.select("src", "dst"), dst, "dst").join(src, "src").select("src_id", "dst_id")


def number_vertices(crawled: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(name, id)`` of every vertex, and ``(src, dst)`` of every edge by these ids, repeats kept; both are stored.

    For work that goes over all edges many times: ids are much cheaper to compare and to
    shuffle than names. They are in no order and have gaps, unlike those of ``vertex_dictionary``.
    """
    names = materialize(graph_vertices(crawled, edges).withColumn("id", F.monotonically_increasing_id()), "vertex-ids")
    return names, materialize(encode_edges(edges, names).toDF("src", "dst"), "edges-by-id")


def edge_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: share of src's edges that go to dst (repeats add up)."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("_c"))
    return (pairs.join(out_degrees(edges).withColumnRenamed("name", "src"), "src")
            .select("src", "dst", (F.col("_c") / F.col("out_degree")).alias("w")))


def transition_matrix(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(i, j, w)``: column-stochastic matrix on ids, i = dst id, j = src id.

    Columns of dangling vertices stay empty; their mass is handled as a
    scalar by the rank iterations instead of dense columns.
    """
    src = dictionary.select(F.col("name").alias("src"), F.col("id").alias("j"))
    dst = dictionary.select(F.col("name").alias("dst"), F.col("id").alias("i"))
    weights = materialize(edge_weights(edges), "edge-weights")
    return join_with_hubs(weights, dst, "dst").join(src, "src").select("i", "j", "w")
