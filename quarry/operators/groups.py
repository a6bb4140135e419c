"""Groups of pages that can all reach each other, and those that trap ranking score.

Each pass gives every vertex the least mark among the vertices that reach it. A group
lies within one mark, so links between different marks are dropped. From the vertex
that owns a mark, links with that mark are followed backwards: who reaches it is in its
group. What is left goes to the next pass with new random marks, which split long
chains of groups in the middle rather than at their ends.

Each round follows links only from the vertices that the round before changed, and is
stored. There are about as many rounds in a pass as links on the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import graph_vertices
from quarry.session import materialize


def _between_linked(links: DataFrame) -> DataFrame:
    """Links that can be on a round trip: their source is linked to, and their target has links."""
    return (links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))


def _marked(links: DataFrame, seed: int) -> DataFrame:
    """``(name, mark)``: for each vertex of ``links``, the least mark of those that reach it. A mark ends with its owner's name."""
    names = links.select(F.col("src").alias("name")).union(links.select("dst")).distinct()
    marks = materialize(names.select("name", F.struct(F.xxhash64("name", F.lit(seed)).alias("order"), F.col("name").alias("owner")).alias("mark"),
                                     F.lit(True).alias("moved")), "marks")
    while not marks.where("moved").isEmpty():
        offers = links.join(marks.where("moved").select(F.col("name").alias("src"), "mark"), "src").groupBy(
            F.col("dst").alias("name")).agg(F.min("mark").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("mark"), F.lit(False))
        marks = materialize(marks.join(offers, "name", "left").select(
            "name", F.when(better, F.col("offer")).otherwise(F.col("mark")).alias("mark"), better.alias("moved")), "marks")
    return marks.select("name", F.col("mark.owner").alias("owner"))


def _reaching_owner(links: DataFrame, marks: DataFrame) -> DataFrame:
    """``(name, owner)`` of the vertices that reach the owner of their mark by ``links`` within it."""
    found = last = materialize(marks.where(F.col("name") == F.col("owner")), "owners")
    while not last.isEmpty():
        sources = links.join(last.select(F.col("name").alias("dst")), "dst").select(F.col("src").alias("name"), "owner").distinct()
        last = materialize(sources.join(found, "name", "left_anti"), "reaching")
        found = found.unionByName(last)
    return materialize(found, "groups")


def link_groups(crawled: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, group_name, group_size, trap)`` for every vertex.

    Two vertices share a group if each can be reached from the other. ``group_name`` is the
    group's first name in binary order; a ``trap`` has two vertices or more and no link out.
    """
    all_links = materialize(edges.where("src != dst").select("src", "dst").distinct(), "links")
    links, found, seed = materialize(_between_linked(all_links), "open-links"), None, 0
    while not links.isEmpty():
        marks = _marked(links, seed)
        inner = materialize(links.join(marks.withColumnRenamed("name", "src"), "src")
                            .join(marks.select(F.col("name").alias("dst"), F.col("owner").alias("dst_owner")), "dst")
                            .where("owner = dst_owner").select("src", "dst", "owner"), "inner-links")
        groups = _reaching_owner(inner, marks)
        found = groups if found is None else found.unionByName(groups)
        rest = inner.select("src", "dst").join(groups.select(F.col("name").alias("src")), "src", "left_anti").join(
            groups.select(F.col("name").alias("dst")), "dst", "left_anti")
        links, seed = materialize(_between_linked(rest), "open-links"), seed + 1
    vertices = graph_vertices(crawled, edges)
    members = vertices.withColumn("owner", F.col("name")) if found is None else \
        vertices.join(found, "name", "left").select("name", F.coalesce("owner", "name").alias("owner"))
    members = materialize(members, "members")
    leaving = (all_links.join(members.select(F.col("name").alias("src"), "owner"), "src")
               .join(members.select(F.col("name").alias("dst"), F.col("owner").alias("dst_owner")), "dst")
               .where("owner != dst_owner").select("owner", F.lit(True).alias("leaves")).distinct())
    sizes = members.groupBy("owner").agg(F.min("name").alias("group_name"), F.count("*").alias("group_size"))
    return members.join(sizes.join(leaving, "owner", "left"), "owner").select(
        "name", "group_name", "group_size", ((F.col("group_size") > 1) & F.col("leaves").isNull()).alias("trap"))
