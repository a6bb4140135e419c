"""PageRank over the link graph, in the forms the ranking jobs use.

Damped form, per round: ``r'(v) = a/N + (1-a) * (S(v) + D/N)`` where
``S(v) = sum of r(u) * w(u, v)`` over edges (``w`` = share of u's edges going
to v, repeats adding up) and ``D`` is the score held by the vertices whose
mass is spread evenly.

Plan per round: the weighted edges are written once as a table bucketed by
source, the vertices as a table bucketed by name. Only the ranks, one row per
vertex, are shuffled to meet the edges; contributions are combined map-side
before the shuffle by target. Each round's ranks live in the shared folder, so
the plan stays the same size however many rounds run and a lost executor costs
at most one round.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import edge_weights, number_vertices, vertex_table
from quarry.session import bucketed, fresh_dir

ALPHA = 0.15
ROUNDS = 10


class RankGraph(NamedTuple):
    """A graph prepared for rank rounds.

    ``weights``: ``(src, dst, w)`` partitioned by src. ``vertices``:
    ``(name, spread, start)`` partitioned by name, where ``spread`` marks the
    vertices whose score is spread evenly over all N and ``start`` is the
    initial score. ``n``: the N of the formula, at least 1.
    """
    weights: DataFrame
    vertices: DataFrame
    n: int
    partitions: int
    folder: str


def bucket_count(df: DataFrame, partitions: int | None) -> int:
    """Buckets of the edge and vertex tables: as given, else the session's shuffle partitions."""
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare(crawled: DataFrame, edges: DataFrame, dangling: str = "all",
            universe: str = "all", partitions: int | None = None) -> RankGraph:
    """Build the rank graph from crawled pages and edges.

    ``dangling``: whose score is spread evenly -- ``all`` (sinks and ghosts),
    ``ghosts`` (sink mass is lost) or ``none`` (all dangling mass is lost).
    ``universe``: who counts in N and starts at 1/N -- ``all`` vertices or
    only ``crawled`` pages (ghosts then start at 0).
    """
    p = bucket_count(crawled, partitions)
    folder = fresh_dir(crawled.sparkSession, "ranks")
    verts = vertex_table(crawled, edges)
    spread = {"all": F.col("kind") != "page", "ghosts": F.col("kind") == "ghost",
              "none": F.lit(False)}[dangling]
    counted = {"all": F.lit(True), "crawled": F.col("kind") != "ghost"}[universe]
    verts = bucketed(verts.select("name", spread.alias("spread"), counted.alias("_counted")),
                     f"{folder}/vertices", "name", p)
    n = max(1, verts.where("_counted").count())
    verts = verts.select("name", "spread",
                         F.when(F.col("_counted"), F.lit(1.0 / n)).otherwise(F.lit(0.0)).alias("start"))
    weights = bucketed(edge_weights(edges), f"{folder}/weights", "src", p)
    return RankGraph(weights, verts, n, p, folder)


def start_ranks(graph: RankGraph) -> DataFrame:
    """``(name, spread, score)`` of the starting vector.

    Ranks carry the ``spread`` flag so that the dangling mass of a round is a
    filter and a sum over the ranks alone, with no join.
    """
    return graph.vertices.select("name", "spread", F.col("start").alias("score"))


def received(graph: RankGraph, ranks: DataFrame, scores: Sequence[str] = ("score",)) -> DataFrame:
    """``name`` and, for each column of ``scores``, the sum each vertex receives from ``ranks`` along edges."""
    return (graph.weights.join(ranks.select(F.col("name").alias("src"), *scores), "src")
            .groupBy(F.col("dst").alias("name")).agg(*[F.sum(F.col("w") * F.col(x)).alias(x) for x in scores]))


def damped_round(graph: RankGraph, ranks: DataFrame, alpha: float = ALPHA, keep_before: bool = False,
                 scores: Sequence[str] = ("score",)) -> DataFrame:
    """One damped update of ranks; every vertex keeps a row.

    Takes ``(name, score)`` or ``(name, spread, score)`` ranks and returns
    ``(name, spread, score)``. The dangling mass is one scalar aggregate over
    the (stored) ranks, read before the round is planned. ``keep_before`` adds each
    vertex's score from before the round as ``before``; the ranks need ``spread`` then.
    Several rankings of one graph can go forward together, with a column of ``scores`` each.
    """
    n = graph.n
    if "spread" in ranks.columns:
        held = ranks.where("spread")
    else:
        held = ranks.join(graph.vertices.where("spread").select("name"), "name")
    masses = held.agg(*[F.sum(x) for x in scores]).first()
    vertices = ranks.select("name", "spread", F.col("score").alias("before")) if keep_before \
        else graph.vertices.select("name", "spread")
    return (vertices.join(received(graph, ranks, scores), "name", "left")
            .select(*vertices.columns,
                    *[(F.lit(alpha / n + (1.0 - alpha) * (mass or 0.0) / n) +
                       F.lit(1.0 - alpha) * F.coalesce(x, F.lit(0.0))).alias(x) for x, mass in zip(scores, masses)]))


def run_rounds(graph: RankGraph, ranks: DataFrame, rounds: int,
               step: Callable[[RankGraph, DataFrame], DataFrame] = damped_round,
               on_round: Callable[[int, DataFrame], None] | None = None,
               first_round: int = 1) -> DataFrame:
    """Apply ``step`` ``rounds`` times, storing every round's ranks."""
    for k in range(first_round, first_round + rounds):
        ranks = store_round(graph, step(graph, ranks), k)
        if on_round:
            on_round(k, ranks)
    return ranks


def store_round(graph: RankGraph, ranks: DataFrame, k: int) -> DataFrame:
    """Write one round's ranks to the shared folder and read them back.

    The ranks (one row per vertex) are the only table shuffled to meet the
    bucketed edges in the next round; the edges themselves never move again.
    """
    path = f"{graph.folder}/round={k:04d}"
    ranks.write.parquet(path)
    return ranks.sparkSession.read.parquet(path)


def pagerank(crawled: DataFrame, edges: DataFrame, alpha: float = ALPHA,
             rounds: int = ROUNDS, dangling: str = "all", universe: str = "all",
             partitions: int | None = None) -> DataFrame:
    """``(name, score)`` after a fixed number of damped rounds, every vertex.

    The default spreads the mass of sinks and ghosts, so scores sum to 1.
    ``dangling``/``universe`` reproduce the leaking variants (see ``prepare``).
    """
    graph = prepare(crawled, edges, dangling, universe, partitions)
    return run_rounds(graph, start_ranks(graph),
                      rounds, lambda g, r: damped_round(g, r, alpha)).select("name", "score")


class RoundChange(NamedTuple):
    """How far a round moved the scores, and the score that it spread evenly."""
    change: float
    largest_change: float
    dangling: float


def round_change(ranks: DataFrame) -> RoundChange:
    """The change of a stored round that has its scores from ``before``: one pass, no join."""
    moved = F.abs(F.col("score") - F.col("before"))
    row = ranks.agg(F.sum(moved), F.max(moved), F.sum(F.when(F.col("spread"), F.col("before")))).first()
    return RoundChange(*[float(x or 0.0) for x in row])


def pagerank_with_changes(crawled: DataFrame, edges: DataFrame, rounds: int = ROUNDS, alpha: float = ALPHA,
                          partitions: int | None = None) -> tuple[DataFrame, list[RoundChange]]:
    """Ranks after ``rounds`` damped rounds, and the change of each round."""
    graph = prepare(crawled, edges, "all", "all", partitions)
    ranks, changes = start_ranks(graph), []
    for k in range(1, rounds + 1):
        ranks = store_round(graph, damped_round(graph, ranks, alpha, keep_before=True), k)
        changes.append(round_change(ranks))
    return ranks.select("name", "score"), changes


def pagerank_until_converged(crawled: DataFrame, edges: DataFrame, alpha: float = ALPHA,
                             tolerance: float = 1e-9, max_rounds: int = 200,
                             partitions: int | None = None) -> tuple[DataFrame, int]:
    """Damped rounds until the L1 change of a round is below ``tolerance``.

    Returns the ranks and the number of rounds run (at most ``max_rounds``).
    Each round's rows carry the score from before, so its change is one aggregate.
    Rounds run on ids instead of names, as there can be many.
    """
    names, links = number_vertices(crawled, edges)
    graph = prepare(crawled.join(names, "name").select(F.col("id").alias("name")), links, "all", "all", partitions)
    ranks = start_ranks(graph)
    for k in range(1, max_rounds + 1):
        ranks = store_round(graph, damped_round(graph, ranks, alpha, keep_before=True), k)
        if round_change(ranks).change < tolerance:
            break
    return names.join(ranks.select(F.col("name").alias("id"), "score"), "id").select("name", "score"), k


def undivided_round(graph: RankGraph, ranks: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One round of ``alpha + (1-alpha) * received``; non-receivers drop out."""
    return received(graph, ranks).select(
        "name", (F.lit(alpha) + F.lit(1.0 - alpha) * F.col("score")).alias("score"))


def pagerank_unnormalized(crawled: DataFrame, edges: DataFrame, alpha: float = ALPHA,
                          rounds: int = ROUNDS, partitions: int | None = None) -> DataFrame:
    """Ranks by ``0.15 + 0.85 * sum`` with an undivided teleport term.

    Crawled pages start at 1/N (N = crawled pages); ghosts hold nothing. A
    vertex that receives no share in a round loses its score and stops
    sending, so only the survivors of the last round are returned.
    """
    graph = prepare(crawled, edges, "none", "crawled", partitions)
    start = graph.vertices.where(F.col("start") > 0).select(
        "name", F.col("start").alias("score"))
    return run_rounds(graph, start, rounds, lambda g, r: undivided_round(g, r, alpha))


def dangling_mass(ranks: DataFrame, dangling: DataFrame) -> DataFrame:
    """One row: total score of the dangling vertices (0.0 if none)."""
    return (ranks.join(dangling.select("name"), "name")
            .agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("mass")))


def link_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contribution)`` per edge: score(src) / out_degree(src)."""
    degrees = edges.groupBy("src").agg(F.count("*").alias("_deg"))
    return (edges.join(degrees, "src")
            .join(ranks.select(F.col("name").alias("src"), "score"), "src")
            .select("src", "dst", (F.col("score") / F.col("_deg")).alias("contribution")))


def merge_contributions(adjacency: DataFrame, vertices: DataFrame,
                        contributions: DataFrame) -> DataFrame:
    """``(name, links, incoming)`` for every vertex.

    A full outer merge of the adjacency lists (ghosts get ``[]``) with the
    summed contributions (a vertex nobody links to gets 0.0).
    """
    incoming = contributions.groupBy(F.col("dst").alias("name")).agg(
        F.sum("contribution").alias("incoming"))
    return (vertices.select("name")
            .join(adjacency, "name", "left")
            .join(incoming, "name", "left")
            .select("name", F.coalesce("links", F.array().cast("array<string>")).alias("links"),
                    F.coalesce("incoming", F.lit(0.0)).alias("incoming")))
