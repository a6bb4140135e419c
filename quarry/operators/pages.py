"""From raw page-dump records to the link graph.

A dump record is ``(name, html)``. It is valid when the name is non-empty,
has no ``~`` and the page is well-formed XML. The page is parsed exactly once
(``mapInArrow`` over the stdlib expat parser, the only per-row Python in the
workload); decoding and filtering of links then happen in JVM expressions.
HTML never crosses a shuffle: only names and link lists do.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import xhtml
from quarry.functions.columns import link_targets
from quarry.session import materialize_in_small_batches

PARSED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
])

# Executors run the parser without needing this package installed.
cloudpickle.register_pickle_by_value(xhtml)


class LinkGraph(NamedTuple):
    """Crawled pages ``(name)`` and kept links ``(src, pos, dst)``.

    ``targets`` is the ``(name, targets)`` table both come from, when known.
    """
    crawled: DataFrame
    edges: DataFrame
    targets: DataFrame | None = None


def valid_name(name: F.Column) -> F.Column:
    return (name != F.lit("")) & ~name.contains("~")


def parse_records(dump: DataFrame) -> DataFrame:
    """``(name, ok, hrefs)`` per record whose name is acceptable.

    Names are checked before parsing, so rejected pages cost nothing; ``ok``
    is false for a page that is not well-formed XML.
    """
    candidates = dump.where(valid_name(F.col("name"))).select("name", "html")
    return candidates.mapInArrow(xhtml.extract_links_batches, PARSED_SCHEMA)


def valid_records(dump: DataFrame) -> DataFrame:
    """``(name, hrefs)`` of every valid record, repeats kept."""
    return parse_records(dump).where("ok").select("name", "hrefs")


def crawled_pages(records: DataFrame) -> DataFrame:
    """Distinct names with at least one valid record."""
    return records.select("name").distinct()


def raw_page_links(records: DataFrame) -> DataFrame:
    """``(src, pos, href)`` for every href in the container, per record."""
    return (records.select(F.col("name").alias("src"), F.posexplode("hrefs"))
            .select("src", F.col("pos").cast("int").alias("pos"), F.col("col").alias("href")))


def chosen_targets(records: DataFrame) -> DataFrame:
    """``(name, targets)``: one target list per crawled name.

    A name with several valid records keeps the record whose decoded target
    list sorts first (element-wise, a prefix first), so repeated and
    conflicting records resolve the same way on every run.
    """
    return (records.select("name", link_targets(F.col("hrefs")).alias("targets"))
            .groupBy("name").agg(F.min("targets").alias("targets")))


def link_targets_table(chosen: DataFrame) -> DataFrame:
    """``(src, pos, dst)`` for every target, links to the page itself included."""
    return (chosen.select(F.col("name").alias("src"), F.posexplode("targets"))
            .select("src", F.col("pos").cast("int").alias("pos"), F.col("col").alias("dst")))


def drop_self_links(links: DataFrame) -> DataFrame:
    """Remove links from a page to itself; other repeats stay."""
    return links.where(F.col("src") != F.col("dst"))


def link_graph(dump: DataFrame, materialize: bool = False) -> LinkGraph:
    """Crawled pages and edges of a dump, from one parse of each page.

    With ``materialize=True`` the chosen target lists are checkpointed, so
    jobs that read the graph many times (PageRank) never parse again.
    """
    chosen = chosen_targets(valid_records(dump))
    if materialize:
        chosen = materialize_in_small_batches(chosen)
    return LinkGraph(chosen.select("name"), drop_self_links(link_targets_table(chosen)), chosen)


def adjacency_from_targets(chosen: DataFrame) -> DataFrame:
    """``(name, links)``: each crawled page's targets without links to itself.

    One row per page straight from its target list: no explode, shuffle or
    join, and a sink keeps its empty list.
    """
    return chosen.select("name", F.filter("targets", lambda t: t != F.col("name")).alias("links"))
