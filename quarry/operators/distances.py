"""Numbers of clicks between pages, by breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import graph_vertices
from quarry.operators.pagerank import bucket_count
from quarry.session import bucketed, fresh_dir

REACHED = "name string, clicks int"


def most_linked_page(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """The crawled page with the most edges to it, repeats counted; ties go to the first name in binary order."""
    received = edges.groupBy(F.col("dst").alias("name")).agg(F.count("*").alias("n"))
    return (crawled.join(received, "name", "left")
            .orderBy(F.desc(F.coalesce("n", F.lit(0))), "name").limit(1).select("name"))


def click_distances(crawled: DataFrame, edges: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """``(name, clicks)``: the fewest links from a ``start`` page (name) to every vertex; null if there is no path.

    The different links are stored once, bucketed by their source. Each round follows
    only the links of the pages that the last one reached, and stores the new pages, so
    a lost executor costs at most one round. ``start`` defaults to the most linked page.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "clicks")
    links = bucketed(edges.select("src", "dst").distinct(), f"{folder}/links", "src", bucket_count(edges, None))
    start = most_linked_page(crawled, edges) if start is None else start
    start.select("name").distinct().write.parquet(f"{folder}/reached/clicks=0")
    reached, clicks = spark.read.schema(REACHED).parquet(f"{folder}/reached"), 0
    while not reached.where(F.col("clicks") == clicks).isEmpty():
        clicks += 1
        last = reached.where(F.col("clicks") == clicks - 1).select(F.col("name").alias("src"))
        found = links.join(last, "src").select(F.col("dst").alias("name")).distinct()
        found.join(reached, "name", "left_anti").write.parquet(f"{folder}/reached/clicks={clicks}")
        reached = spark.read.schema(REACHED).parquet(f"{folder}/reached")
    return graph_vertices(crawled, edges).join(reached, "name", "left").select("name", "clicks")
