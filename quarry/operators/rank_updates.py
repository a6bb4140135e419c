"""Final page scores, kept up to date from what changed since the last dump.

Final damped scores satisfy ``r(v) = (a + b*D)/N + b*S(v)`` with ``a + b = 1``. The first
term is the same for all vertices, so ``r`` is in proportion to the weights ``x`` with
``x(v) = 1 + b*S(v)``, ``S`` taken from ``x``. These depend on no total: a changed link
moves only the weights of the vertices behind it.

Each vertex has a weight and an amount still owed to it. A vertex that is owed more than
the tolerance takes it and passes its share on along its links. When nobody is owed more,
each weight is within that tolerance, as a share of itself. What stays owed is saved too,
so errors don't add up over many updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import adjacency_lists, number_vertices
from quarry.operators.pagerank import ALPHA, bucket_count
from quarry.operators.pages import LinkGraph, adjacency_from_targets
from quarry.session import bucketed, fresh_dir, materialize
from quarry.sources.stores import commit_version, latest_version, read_version

LINKS_SCHEMA = "name string, links array<string>"
SCORES_SCHEMA = "name string, weight double, score double"
OWED_SCHEMA = "name string, owed double"
TOLERANCE = 1e-7


def _owed(before: DataFrame, links: DataFrame, weights: DataFrame, new: DataFrame, owed: DataFrame, alpha: float) -> DataFrame:
    """What each vertex is owed after a change of link lists from ``before`` to ``links``."""
    changed = (before.select("name", F.col("links").alias("old")).join(links, "name", "full")
               .where(~F.col("old").eqNullSafe(F.col("links"))).join(weights, "name"))

    def shares(column: str, factor: float) -> DataFrame:
        return changed.where(F.size(column) > 0).select(
            F.explode(column).alias("name"), (F.lit(factor) * F.col("weight") / F.size(column)).alias("owed"))

    parts = owed.unionByName(new.select("name", F.lit(1.0).alias("owed")))
    parts = parts.unionByName(shares("old", alpha - 1)).unionByName(shares("links", 1 - alpha))
    return parts.groupBy("name").agg(F.sum("owed").alias("owed"))


def _pass_on(owed: DataFrame, lists: DataFrame, tolerance: float, alpha: float) -> DataFrame:
    """One step: who is owed more than ``tolerance`` takes it, and owes its share to the vertices it links to.

    Link lists are stored by id, as the sums of the step before are, so only these sums are shuffled.
    The lists are never sent to all tasks, however small: the few sums would then meet them in one task.
    """
    large, own = F.abs("owed") > tolerance, F.col("at") == 0
    share = F.lit(1 - alpha) * F.col("owed") / F.size("links")
    # each vertex comes first among those that it sends to
    receivers = F.when(large & F.col("links").isNotNull(), F.concat(F.array("id"), "links")).otherwise(F.array("id"))
    return (owed.join(lists.hint("merge"), "id", "left")
            .select("owed", "gained", share.alias("share"), F.posexplode(receivers).alias("at", "id"))
            .select("id", F.when(~own, F.col("share")).when(large, 0.0).otherwise(F.col("owed")).alias("owed"),
                    F.when(~own, 0.0).when(large, F.col("gained") + F.col("owed")).otherwise(F.col("gained")).alias("gained"))
            .groupBy("id").agg(F.sum("owed").alias("owed"), F.sum("gained").alias("gained")))


def _settle(lists: DataFrame, owed: DataFrame, tolerance: float, alpha: float, steps: int = 5) -> DataFrame:
    """Pass on what is owed until no vertex is owed more than ``tolerance``: ``(id, owed, gained)``.

    There are rows only for vertices that were owed something. Every ``steps`` steps they are stored.
    """
    owed = materialize(owed.withColumn("gained", F.lit(0.0)), "owed")
    while not owed.where(F.abs("owed") > tolerance).isEmpty():
        for _ in range(steps):
            owed = _pass_on(owed, lists, tolerance, alpha)
        owed = materialize(owed, "owed")
    return owed


def update_ranking(graph: LinkGraph, store: str, tolerance: float = TOLERANCE, alpha: float = ALPHA) -> DataFrame:
    """Rank ``graph`` from the scores saved in ``store``, and save its links and scores there as the next version.

    Returns ``(name, weight, score)`` for every vertex. Scores add up to 1, and each is
    within about twice ``tolerance`` of the final one, as a share of itself. An empty
    store gives a ranking from scratch, by the same steps: then every vertex is new.
    """
    spark = graph.edges.sparkSession
    version = latest_version(spark, store)

    def saved(part: str, schema: str) -> DataFrame:
        return spark.createDataFrame([], schema) if version is None else read_version(spark, store, part, version, schema)

    links = adjacency_lists(graph.crawled, graph.edges) if graph.targets is None else adjacency_from_targets(graph.targets)
    links = materialize(links, "link-lists")
    vertices, edges = number_vertices(graph.crawled, graph.edges)
    weights = saved("scores", SCORES_SCHEMA).select("name", "weight")
    owed = _owed(saved("links", LINKS_SCHEMA), links, weights, vertices.join(weights, "name", "left_anti"),
                 saved("owed", OWED_SCHEMA), alpha)
    lists = bucketed(edges.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("links")),
                     fresh_dir(spark, "links-by-id"), "id", bucket_count(links, None))
    settled = _settle(lists, owed.join(vertices, "name").select("id", "owed"), tolerance, alpha)
    weights = materialize(vertices.join(weights, "name", "left").join(settled, "id", "left").select(
        "name", (F.coalesce("weight", F.lit(0.0)) + F.coalesce("gained", F.lit(0.0))).alias("weight")), "weights")
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    commit_version(spark, store, (version or 0) + 1, {
        "links": links, "scores": weights.withColumn("score", F.col("weight") / total),
        "owed": settled.join(vertices, "id").select("name", "owed")})
    return read_version(spark, store, "scores", (version or 0) + 1, SCORES_SCHEMA)


def last_changes(store: str, scores: DataFrame) -> DataFrame:
    """``(name, old_score, new_score)``: the last saved ``scores`` beside those of the version before; null where a vertex is missing."""
    spark = scores.sparkSession
    before = read_version(spark, store, "scores", latest_version(spark, store) - 1, SCORES_SCHEMA)
    return before.select("name", F.col("score").alias("old_score")).join(
        scores.select("name", F.col("score").alias("new_score")), "name", "full")
