"""Link-graph jobs over a crawled page dump.

Each ``name(spark, folder)`` function reads the ``page_dump`` table (one raw
``name:xhtml`` line per row) from ``folder`` and returns one table of the
link graph. ``run_*`` jobs read dump files (plain or bz2) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph as G
from quarry.operators import pages as P
from quarry.operators import distances, groups, next_pages, related
from quarry.operators.dump_tables import dump_table, load_dump
from quarry.session import fresh_dir
from quarry.sources.readers import read_page_dump as read_dump_files
from quarry.sources.readers import read_table, split_dump_lines

TABLE = "page_dump"

# DuckDB statement over ``page_dump`` stating what read_page_dump returns.
READ_PAGE_DUMP_SQL = """
SELECT substr(line, 1, strpos(line, ':') - 1) AS name, substr(line, strpos(line, ':') + 1) AS html
FROM page_dump WHERE strpos(line, ':') > 0
"""


def dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, html)`` per dump line with a colon."""
    return split_dump_lines(read_table(spark, folder, TABLE), "line")


def graph_of(spark: SparkSession, folder: str, materialize: bool = False) -> P.LinkGraph:
    """Crawled pages and edges of the dump table in ``folder``."""
    return P.link_graph(dump_records(spark, folder), materialize)


def graph_of_files(spark: SparkSession, path: str, materialize: bool = True) -> P.LinkGraph:
    """Crawled pages and edges of dump files (plain or bz2)."""
    return P.link_graph(read_dump_files(spark, path), materialize)


def read_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines split at the first colon into ``(name, html)``."""
    return dump_records(spark, folder)


def crawled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Names with at least one valid record."""
    return P.crawled_pages(P.valid_records(dump_records(spark, folder)))


def raw_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every href inside the body container of every valid record."""
    return P.raw_page_links(P.valid_records(dump_records(spark, folder)))


def link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded targets per crawled page, self links included."""
    return P.link_targets_table(P.chosen_targets(P.valid_records(dump_records(spark, folder))))


def page_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The link graph's edges ``(src, pos, dst)``."""
    return graph_of(spark, folder).edges


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawled page with its out-links in document order."""
    return P.adjacency_from_targets(graph_of(spark, folder).targets)


def inlink_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every linked vertex with the sorted list of pages linking to it."""
    return G.inlink_lists(graph_of(spark, folder).edges)


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edges per page that has any, repeats counted."""
    return G.out_degrees(graph_of(spark, folder).edges)


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: crawled pages, sinks and all vertices."""
    g = graph_of(spark, folder, materialize=True)
    return G.graph_counts(g.crawled, g.edges)


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Sinks and ghosts, labelled."""
    g = graph_of(spark, folder, materialize=True)
    return G.dangling_vertices(g.crawled, g.edges)


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled pages and every link target."""
    g = graph_of(spark, folder, materialize=True)
    return G.graph_vertices(g.crawled, g.edges)


def vertex_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 0..V-1 in first-seen order."""
    g = graph_of(spark, folder, materialize=True)
    return G.vertex_dictionary(g.crawled, g.edges)


def encoded_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with both endpoints as dictionary ids."""
    g = graph_of(spark, folder, materialize=True)
    return G.encode_edges(g.edges, G.vertex_dictionary(g.crawled, g.edges))


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse column-stochastic matrix ``(i, j, w)`` on ids."""
    g = graph_of(spark, folder, materialize=True)
    return G.transition_matrix(g.edges, G.vertex_dictionary(g.crawled, g.edges))


def click_distances(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest clicks from the most linked page to every other."""
    g = graph_of(spark, folder, materialize=True)
    return distances.click_distances(g.crawled, g.edges)


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages most often linked together with each page."""
    return related.related_pages(graph_of(spark, folder, materialize=True).edges)


def likely_next_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages where a reader who starts at each page most likely ends up."""
    g = graph_of(spark, folder, materialize=True)
    return next_pages.likely_next_pages(g.crawled, g.edges)


def load_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The dump loaded into tables of pages, links and lines left out; the number of lines and names by outcome."""
    store = fresh_dir(spark, "page-dump")
    load_dump(spark, read_table(spark, folder, TABLE), store)
    return dump_table(spark, store, "outcomes")


def link_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that can all reach each other, and whether they trap ranking score."""
    g = graph_of(spark, folder, materialize=True)
    return groups.link_groups(g.crawled, g.edges)
