"""PageRank jobs: from a page dump to scores and top-k rankings.

The dump is parsed once per job and the graph written to the shared folder;
every round then reads only the prepared, bucketed graph tables. Query functions take ``(spark, folder)`` with
the ``page_dump`` table in ``folder``.

Command line::

    python -m quarry.plans.ranking <method> <dump folder> <output folder> [rounds]

with method ``damped`` (default form), ``unnormalized``, ``matrix-rows``,
``matrix-columns``, or ``report``, which also prints how far each round moved the
scores. A ranking can be split into a job that saves its state as text files and
one that reads only these::

    python -m quarry.plans.ranking save-bundle <dump folder> <bundle folder>
    python -m quarry.plans.ranking rank-bundle <bundle folder> <output folder> [rounds]
    python -m quarry.plans.ranking save-state <dump folder> <state folder> [rounds]
    python -m quarry.plans.ranking rank-state <state folder> <output folder> [more rounds]

A ranking kept over many dumps is brought up to date from what changed since the last
one, and its final scores are saved in the ranking folder::

    python -m quarry.plans.ranking update <dump folder> <ranking folder>
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators import matrix as M
from quarry.operators import pagerank as R
from quarry.operators.hubs import join_with_hubs
from quarry.operators.pages import LinkGraph, adjacency_from_targets
from quarry.operators.rank_updates import update_ranking
from quarry.plans.links import graph_of, graph_of_files
from quarry.session import build_session, fresh_dir, materialize
from quarry.sources import stores
from quarry.sources.reports import write_ranking

TOP_K = 100


def top_k(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest scores, ties by name in binary order (never more than k)."""
    return ranks.orderBy(F.desc("score"), F.asc("name")).limit(k)


# ------------------------------------------------------- graph-level steps

def _uniform(graph: LinkGraph) -> DataFrame:
    verts = G.graph_vertices(graph.crawled, graph.edges)
    return verts.select("name", F.lit(1.0 / max(1, verts.count())).alias("score"))


def uniform_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex at 1/N."""
    return _uniform(graph_of(spark, folder, materialize=True))


def link_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per edge, the source's starting score over its out-degree."""
    g = graph_of(spark, folder, materialize=True)
    return R.link_contributions(g.edges, _uniform(g))


def merge_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its out-links and first-round incoming total."""
    g = graph_of(spark, folder, materialize=True)
    verts = G.graph_vertices(g.crawled, g.edges)
    return R.merge_contributions(adjacency_from_targets(g.targets), verts,
                                 R.link_contributions(g.edges, _uniform(g)))


def _ranked(spark: SparkSession, folder: str, rounds: int = R.ROUNDS, **kwargs) -> DataFrame:
    g = graph_of(spark, folder, materialize=True)
    return R.pagerank(g.crawled, g.edges, rounds=rounds, **kwargs)


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One damped round from the uniform start."""
    return _ranked(spark, folder, rounds=1)


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Ten damped rounds, dangling mass spread evenly."""
    return _ranked(spark, folder)


def pagerank_no_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """N counts crawled pages only; dangling mass is lost."""
    return _ranked(spark, folder, dangling="none", universe="crawled")


def pagerank_ghost_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Ghost mass is spread, sink mass is lost."""
    return _ranked(spark, folder, dangling="ghosts")


def pagerank_unnormalized(spark: SparkSession, folder: str) -> DataFrame:
    """0.15 + 0.85 * received; non-receivers drop out."""
    g = graph_of(spark, folder, materialize=True)
    return R.pagerank_unnormalized(g.crawled, g.edges)


def pagerank_until_converged(spark: SparkSession, folder: str,
                             tolerance: float = 1e-9, max_rounds: int = 200) -> DataFrame:
    """Damped rounds until the total change is below ``tolerance``."""
    g = graph_of(spark, folder, materialize=True)
    ranks, k = R.pagerank_until_converged(g.crawled, g.edges, tolerance=tolerance,
                                          max_rounds=max_rounds)
    return ranks.withColumn("rounds", F.lit(k).cast("int"))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Linked pages that were never crawled, how much they matter, and the page a misspelt link probably meant."""
    g = graph_of(spark, folder, materialize=True)
    return G.missing_pages(g.crawled, g.edges, R.pagerank(g.crawled, g.edges))


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Score held by sinks and ghosts after ten rounds."""
    g = graph_of(spark, folder, materialize=True)
    ranks = R.pagerank(g.crawled, g.edges)
    return R.dangling_mass(ranks, G.dangling_vertices(g.crawled, g.edges))


# ------------------------------------------------------------ saved state

def graph_state(graph: LinkGraph, ranks: DataFrame | None = None) -> DataFrame:
    """``(name, score, links)`` for every vertex; uniform scores by default."""
    verts = G.graph_vertices(graph.crawled, graph.edges)
    adjacency = adjacency_from_targets(graph.targets) if graph.targets is not None \
        else G.adjacency_lists(graph.crawled, graph.edges)
    ranks = ranks if ranks is not None else _uniform(graph)
    return (verts.join(adjacency, "name", "left").join(ranks, "name")
            .select("name", "score",
                    F.coalesce("links", F.array().cast("array<string>")).alias("links")))


def state_graph(state: DataFrame) -> LinkGraph:
    """The link graph held in a saved state: every vertex and its out-links."""
    edges = state.select(F.col("name").alias("src"), F.posexplode("links")) \
        .select("src", F.col("pos").cast("int").alias("pos"), F.col("col").alias("dst"))
    return LinkGraph(state.select("name"), edges)


def graph_state_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the uniform-score graph state and return what reads back."""
    path = fresh_dir(spark, "graph-state")
    stores.write_graph_state(graph_state(graph_of(spark, folder, materialize=True)), path)
    return stores.read_graph_state(spark, path)


def _saved_graph(spark: SparkSession, state_path: str) -> R.RankGraph:
    links = stores.read_version(spark, state_path, "links", 0, "name string, links array<string>")
    return R.prepare(*state_graph(links)[:2])


def resume_pagerank(spark: SparkSession, state_path: str, total_rounds: int = R.ROUNDS,
                    alpha: float = R.ALPHA) -> DataFrame:
    """Continue damped rounds from the last complete state saved.

    Every further round is saved the same way, so a stop at any point loses at most
    the round in progress.
    """
    done = stores.latest_version(spark, state_path)
    if done is None:
        raise ValueError(f"no saved state under {state_path}")
    scores = stores.read_version(spark, state_path, "scores", done, "name string, score double")
    if done >= total_rounds:
        return scores
    graph = _saved_graph(spark, state_path)

    def save(k: int, r: DataFrame) -> None:
        stores.commit_version(spark, state_path, k, {"scores": r.select("name", "score")})

    return R.run_rounds(graph, scores, total_rounds - done, lambda gr, r: R.damped_round(gr, r, alpha),
                        save, first_round=done + 1).select("name", "score")


def resume_from_rounds(spark: SparkSession, state_path: str, stops: Iterable[int], total_rounds: int = R.ROUNDS,
                       alpha: float = R.ALPHA) -> DataFrame:
    """The ranking finished again from the state saved after each round of ``stops``: ``(stop_round, name, score)``.

    What is saved stays as it is. Each run begins with its own saved scores; from then on
    all runs do their rounds together, so that the links are read once a round.
    """
    graph, ranks, runs = _saved_graph(spark, state_path), None, {}
    stops = set(stops)
    for done in range(min(stops), total_rounds):
        if done in stops:
            runs[f"from_{done}"] = done
            saved = stores.read_version(spark, state_path, "scores", done, "name string, score double").withColumnRenamed("score", f"from_{done}")
            ranks = saved if ranks is None else ranks.join(saved, "name")
        ranks = R.store_round(graph, R.damped_round(graph, ranks, alpha, scores=list(runs)), done + 1)
    scores = F.array(*[F.struct(F.lit(done).alias("stop_round"), F.col(x).alias("score")) for x, done in runs.items()])
    return ranks.select("name", F.inline(scores)).select("stop_round", "name", "score")


def start_pagerank(spark: SparkSession, graph: LinkGraph, state_path: str,
                   stop_after: int, alpha: float = R.ALPHA) -> None:
    """Run rounds 1..stop_after from the uniform start, saving the links once and each round's scores."""
    state = graph_state(graph)
    stores.commit_version(spark, state_path, 0, {"links": state.select("name", "links"), "scores": state.select("name", "score")})
    resume_pagerank(spark, state_path, stop_after, alpha)


def pagerank_resume(spark: SparkSession, folder: str, stop_after: int = 4) -> DataFrame:
    """Stop after ``stop_after`` rounds, then finish from the saved state only."""
    path = fresh_dir(spark, "pagerank-state")
    start_pagerank(spark, graph_of(spark, folder, materialize=True), path, stop_after)
    return resume_pagerank(spark, path)


def pagerank_resume_any_round(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking finished from the state saved after each round but the last: ``(stop_round, name, score)``."""
    path = fresh_dir(spark, "pagerank-state")
    start_pagerank(spark, graph_of(spark, folder, materialize=True), path, R.ROUNDS - 1)
    return resume_from_rounds(spark, path, range(1, R.ROUNDS))


def write_text_state(graph: LinkGraph, path: str, rounds: int = R.ROUNDS) -> None:
    """Rank the graph and save every vertex with its score and links as a line of text."""
    ranks = R.pagerank(graph.crawled, graph.edges, rounds=rounds)
    stores.write_graph_state(graph_state(graph, ranks), path, "text")


def rank_text_state(spark: SparkSession, path: str, rounds: int = R.ROUNDS, alpha: float = R.ALPHA) -> DataFrame:
    """``rounds`` more damped rounds from the lines of ``write_text_state``; nothing else is read."""
    state = materialize(stores.read_graph_state(spark, path, "text"), "graph-state")
    saved = state_graph(state)
    graph = R.prepare(saved.crawled, saved.edges)
    return R.run_rounds(graph, state.select("name", "score"), rounds,
                        lambda g, r: R.damped_round(g, r, alpha)).select("name", "score")


def rank_from_text_state(spark: SparkSession, folder: str) -> DataFrame:
    """Save a ranking of ten rounds as text, then take it up for ten more."""
    path = fresh_dir(spark, "text-state")
    write_text_state(graph_of(spark, folder, materialize=True), path)
    return rank_text_state(spark, path)


# ------------------------------------------------------------ matrix form

def _dictionary_and_matrix(graph: LinkGraph):
    dictionary = materialize(G.vertex_dictionary(graph.crawled, graph.edges))
    matrix = materialize(G.transition_matrix(graph.edges, dictionary))
    return dictionary, matrix


def _uniform_vector(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("id", F.lit(1.0 / max(1, dictionary.count())).alias("score"))


def matvec_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """Row-grouped transition matrix times the uniform vector."""
    dictionary, matrix = _dictionary_and_matrix(graph_of(spark, folder, materialize=True))
    return M.matvec(M.rows_to_flat(M.group_rows(matrix)), _uniform_vector(dictionary))


def matvec_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Column-grouped transition matrix times the one-round PageRank vector."""
    g = graph_of(spark, folder, materialize=True)
    dictionary, matrix = _dictionary_and_matrix(g)
    step = R.pagerank(g.crawled, g.edges, rounds=1)
    vector = step.join(dictionary, "name").select("id", "score")
    return M.matvec_by_columns(M.group_columns(matrix, dictionary), vector)


def write_bundle(graph: LinkGraph, path: str, layout: str = "rows") -> None:
    """Dictionary, grouped matrix and 1/N start vector as one bundle."""
    dictionary, matrix = _dictionary_and_matrix(graph)
    grouped = M.group_rows(matrix) if layout == "rows" else M.group_columns(matrix, dictionary)
    stores.write_matrix_bundle(dictionary, grouped, _uniform_vector(dictionary), path, layout)


def write_text_bundle(graph: LinkGraph, path: str) -> None:
    """Dictionary, matrix rows and 1/N start scores as three folders of text lines."""
    dictionary, matrix = _dictionary_and_matrix(graph)
    stores.matrix_bundle_text(dictionary, M.group_rows(matrix), _uniform_vector(dictionary), path)


def rank_text_bundle(spark: SparkSession, path: str, alpha: float = R.ALPHA, rounds: int = R.ROUNDS) -> DataFrame:
    """``(id, name, score)`` after damped rounds from the text files of ``write_text_bundle``; nothing else is read."""
    dictionary, rows, vector = stores.read_matrix_bundle_text(spark, path)
    dictionary = materialize(dictionary, "dictionary")
    ranks = _rank_ids(dictionary, M.rows_to_flat(rows), vector, alpha, rounds)
    return dictionary.join(ranks, "id").select("id", "name", "score")


def rank_from_text_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Save the link matrix as text files in one job, rank all vertices from them in another."""
    path = fresh_dir(spark, "text-bundle")
    write_text_bundle(graph_of(spark, folder, materialize=True), path)
    return rank_text_bundle(spark, path)


def matrix_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bundle, read it back and show the matrix on names."""
    path = fresh_dir(spark, "matrix-bundle")
    write_bundle(graph_of(spark, folder, materialize=True), path, "rows")
    dictionary, rows, vector = stores.read_matrix_bundle(spark, path, "rows")
    flat = M.rows_to_flat(rows)
    dst = dictionary.select(F.col("id").alias("i"), F.col("name").alias("dst"))
    src = dictionary.select(F.col("id").alias("j"), F.col("name").alias("src"))
    start = vector.select(F.col("id").alias("j"), F.col("score").alias("start"))
    return join_with_hubs(flat, dst, "i").join(src, "j").join(start, "j").select("dst", "src", "w", "start")


def _rank_ids(dictionary: DataFrame, matrix: DataFrame, vector: DataFrame, alpha: float, rounds: int) -> DataFrame:
    """``(id, score)`` after damped rounds over the flat ``matrix``, beginning with ``vector``."""
    graph = M.matrix_rank_graph(matrix, dictionary)
    start = vector.select(F.col("id").alias("name"), "score")
    ranks = R.run_rounds(graph, start, rounds, lambda g, r: R.damped_round(g, r, alpha))
    return ranks.select(F.col("name").alias("id"), "score")


def rank_bundle_ids(spark: SparkSession, path: str, layout: str = "rows",
                    alpha: float = R.ALPHA, rounds: int = R.ROUNDS):
    """Damped rounds on integer ids only, from a stored bundle.

    Returns ``(id, score)`` and the bundle's dictionary.
    """
    dictionary, grouped, vector = stores.read_matrix_bundle(spark, path, layout)
    flat = M.rows_to_flat(grouped) if layout == "rows" else M.columns_to_flat(grouped)
    return _rank_ids(dictionary, flat, vector, alpha, rounds), dictionary


def rank_bundle(spark: SparkSession, path: str, layout: str = "rows",
                alpha: float = R.ALPHA, rounds: int = R.ROUNDS) -> DataFrame:
    """Damped rounds on integer ids from a stored bundle; ``(name, score)``."""
    ranks, dictionary = rank_bundle_ids(spark, path, layout, alpha, rounds)
    return M.decode_ids(ranks, dictionary)


# ------------------------------------------------------------ whole jobs

def rank_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 pages by damped PageRank with dangling mass spread."""
    return top_k(pagerank(spark, folder))


def rank_pages_unnormalized(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 by the undivided-teleport rank."""
    return top_k(pagerank_unnormalized(spark, folder))


def _rank_pages_matrix(spark: SparkSession, graph: LinkGraph, layout: str,
                       bundle: str) -> DataFrame:
    write_bundle(graph, bundle, layout)
    ranks, dictionary = rank_bundle_ids(spark, bundle, layout)
    return M.top_k_named(ranks, dictionary, TOP_K)


def rank_pages_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """rank_pages through a stored dictionary, row-grouped matrix and vector."""
    return _rank_pages_matrix(spark, graph_of(spark, folder, materialize=True), "rows",
                              fresh_dir(spark, "bundle-rows"))


def rank_pages_matrix_columns(spark: SparkSession, folder: str) -> DataFrame:
    """rank_pages through a column-grouped matrix."""
    return _rank_pages_matrix(spark, graph_of(spark, folder, materialize=True), "columns",
                              fresh_dir(spark, "bundle-columns"))


def rank_with_report(graph: LinkGraph, output_path: str, rounds: int = R.ROUNDS, k: int = TOP_K) -> DataFrame:
    """Write the top ``k`` pages after ``rounds`` rounds to ``<output>/ranking``; return how far each round moved the scores.

    One row per round: ``round``, ``change`` (the sum over all vertices), ``largest_change``
    (of a single one) and ``dangling``, the score of sinks and ghosts that it spread.
    """
    ranks, changes = R.pagerank_with_changes(graph.crawled, graph.edges, rounds)
    write_ranking(top_k(ranks, k), f"{output_path}/ranking", "tab")
    return ranks.sparkSession.createDataFrame([(i, *x) for i, x in enumerate(changes, 1)],
                                              "round int, change double, largest_change double, dangling double")


def rank_rounds_report(spark: SparkSession, folder: str, rounds: int = 20) -> DataFrame:
    """How much the scores still move in each of ``rounds`` rounds."""
    return rank_with_report(graph_of(spark, folder, materialize=True), fresh_dir(spark, "rank-report"), rounds)


def run_rank_pages(spark: SparkSession, dump_path: str, output_path: str,
                   method: str = "damped", k: int = TOP_K, rounds: int = R.ROUNDS) -> DataFrame:
    """Dump files in, top-k ranking file after ``rounds`` rounds out (``<output>/ranking``)."""
    graph = graph_of_files(spark, dump_path)
    if method == "damped":
        ranks, layout = R.pagerank(graph.crawled, graph.edges, rounds=rounds), "tab"
    elif method == "unnormalized":
        ranks, layout = R.pagerank_unnormalized(graph.crawled, graph.edges, rounds=rounds), "tuple"
    elif method in ("matrix-rows", "matrix-columns"):
        kind = method.split("-")[1]
        write_bundle(graph, f"{output_path}/bundle", kind)
        ranks, dictionary = rank_bundle_ids(spark, f"{output_path}/bundle", kind, rounds=rounds)
        top = M.top_k_named(ranks, dictionary, k)
        write_ranking(top, f"{output_path}/ranking", "tab")
        return top
    else:
        raise ValueError(f"unknown method {method!r}")
    top = top_k(ranks, k)
    write_ranking(top, f"{output_path}/ranking", layout)
    return top


def main(argv: list[str]) -> int:
    if len(argv) not in (3, 4):
        print(__doc__)
        return 2
    spark = build_session("rank-pages")
    rounds = int(argv[3]) if len(argv) == 4 else R.ROUNDS
    method, source, target = argv[:3]
    if method == "save-bundle":
        write_text_bundle(graph_of_files(spark, source), target)
    elif method == "save-state":
        write_text_state(graph_of_files(spark, source), target, rounds)
    elif method in ("rank-bundle", "rank-state"):
        rank = rank_text_bundle if method == "rank-bundle" else rank_text_state
        write_ranking(top_k(rank(spark, source, rounds=rounds).select("name", "score")), f"{target}/ranking", "tab")
    elif method == "update":
        for row in top_k(update_ranking(graph_of_files(spark, source), target)).collect():
            print(f"{row['name']}\t{row['score']}")
    elif method == "report":
        rank_with_report(graph_of_files(spark, source), target, rounds).orderBy("round").show(rounds, truncate=False)
    else:
        for row in run_rank_pages(spark, source, target, method, rounds=rounds).collect():
            print(f"{row['name']}\t{row['score']}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
