"""Pages that are often linked together.

Two pages are as similar as the sets of pages that link to them: the number of pages
in both sets over the number in at least one. Pairs come from the pages that link to
both. A page with n links has n * n / 2 pairs, so pages with very many links are
treated in another way, which needs no pairs of its links and loses none of the best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import dense_ids, encode_edges
from quarry.operators.hubs import join_with_hubs
from quarry.session import materialize


def _pairs(items: Column, *columns: str) -> list[Column]:
    """For ``posexplode``d ``items`` at ``at``: every later item as ``b``."""
    return [*columns, F.col("item").alias("a"), F.explode(F.slice(items, F.col("at") + 2, F.size(items))).alias("b")]


def _shared_short(links: DataFrame, long_sets: DataFrame) -> DataFrame:
    """``(a, b, shared)``, each a struct of name and size, for pages that some page with few links has."""
    lists = links.groupBy("page").agg(F.sort_array(F.collect_list(F.struct("name", "n", "on_long"))).alias("items"))
    # plain columns take less room in a shuffle than structs
    parts = ("name", "n", "on_long")
    pairs = (lists.select("items", F.posexplode("items").alias("at", "item")).select(*_pairs(F.col("items")))
             .groupBy(*[F.col(f"{x}.{part}").alias(f"{x}_{part}") for x in "ab" for part in parts]).agg(F.count("*").alias("shared"))
             .select(*[F.struct(*[F.col(f"{x}_{part}").alias(part) for part in parts]).alias(x) for x in "ab"], "shared"))
    pairs = materialize(pairs, "page-pairs")
    # pages with very many links count too where both are on some
    both = F.col("a.on_long") & F.col("b.on_long")
    first, second = (long_sets.select(F.col("name").alias(f"{x}_name"), F.col("pages").alias(f"{x}_pages")) for x in "ab")
    more = (pairs.where(both).withColumns({"a_name": F.col("a.name"), "b_name": F.col("b.name")})
            .join(first, "a_name").join(second, "b_name")
            .select("a", "b", (F.col("shared") + F.size(F.array_intersect("a_pages", "b_pages"))).alias("shared")))
    return pairs.where(~both).unionByName(more).select(
        *[F.struct(f"{x}.name", f"{x}.n").alias(x) for x in "ab"], "shared")


def _shared_long(long_sets: DataFrame, k: int) -> DataFrame:
    """``(a, b, shared)`` for each page on pages with very many links and the best partners found through these alone.

    Pages on the same set of such pages are alike here but for their size. Of all with
    the same number of shared pages, the smallest are the most similar, so for each
    set and number the ``k`` + 1 smallest partners are enough (one may be the page itself).
    """
    smallest = Window.partitionBy("pages").orderBy("n", "name")
    sets = long_sets.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1).groupBy("pages").agg(
        F.collect_list(F.struct("n", "name")).alias("members"))
    sets = materialize(sets.withColumn("id", F.monotonically_increasing_id()), "page-sets")
    on = sets.select("id", F.explode("pages").alias("page"))
    shared = on.join(on.withColumnRenamed("id", "other"), "page").groupBy("id", "other").agg(F.count("*").alias("shared"))
    members = sets.select(F.col("id").alias("other"), F.explode("members").alias("b"))
    best = Window.partitionBy("id", "shared").orderBy("b.n", "b.name")
    partners = (shared.join(members, "other").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
                .groupBy("id").agg(F.collect_list(F.struct("b", "shared")).alias("partners")))
    return (long_sets.join(partners.join(sets.select("id", "pages"), "id"), "pages")
            .select(F.struct("name", "n").alias("a"), F.inline("partners")).where("a.name != b.name")
            .select("a", F.struct("b.name", "b.n").alias("b"), "shared"))


def related_pages(edges: DataFrame, k: int = 10, most_links: int = 500) -> DataFrame:
    """The ``k`` pages most similar to each page of ``edges`` (src, dst): ``name``, ``position``, ``related``, ``shared``, ``similarity``.

    Ties go to the name that is first in binary order; a page without a related one
    has no row. Pairs are made of the links of pages with at most ``most_links`` different
    ones. For longer pages, whole sets of them are compared instead; the result is the same.

    Every pair of links is shuffled, so pairs hold ids instead of names. Ids are in the order of the names.
    """
    edges = materialize(edges.select("src", "dst").distinct(), "distinct-edges")
    names = edges.select(F.col("src").alias("name")).union(edges.select("dst")).distinct()
    names = materialize(dense_ids(names, "name").select("id", "name"), "ordered-ids")
    links = materialize(encode_edges(edges, names).toDF("page", "name"), "links")
    long_pages = materialize(links.groupBy("page").agg(F.count("*").alias("links")).where(F.col("links") > most_links).select("page"), "long-pages")
    long_sets = links.join(long_pages, "page", "left_semi").groupBy("name").agg(F.sort_array(F.collect_list("page")).alias("pages"))
    sizes = links.groupBy("name").agg(F.count("*").alias("n"))
    sizes = materialize(sizes.join(long_sets, "name", "left"), "set-sizes")
    sized = join_with_hubs(links.join(long_pages, "page", "left_anti"),
                           sizes.select("name", "n", F.col("pages").isNotNull().alias("on_long")), "name")
    long_sets = sizes.where("pages IS NOT NULL")
    short = materialize(_shared_short(sized, long_sets), "shared-pages")
    found = short.unionByName(short.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared")).unionByName(_shared_long(long_sets, k))
    similarity = F.col("shared") / (F.col("n") + F.col("related_n") - F.col("shared"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("similarity"), "related"))
    best = (found.groupBy("a.name", "a.n", F.col("b.name").alias("related"), F.col("b.n").alias("related_n")).agg(F.max("shared").alias("shared"))
            .select("name", "related", "shared", similarity.alias("similarity"))
            .withColumn("position", place).where(F.col("position") <= k))
    return (best.withColumnsRenamed({"name": "id", "related": "related_id"}).join(names, "id")
            .join(names.toDF("related_id", "related"), "related_id")
            .select("name", "position", "related", "shared", "similarity"))
