"""An index from words to the pages that have them, best-ranked pages first.

The index is split into shelves by a hash of the word. A shelf is a folder, and its
files are sorted by word and rank, so looking up a word opens one shelf and reads
the parts of its files that can hold the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import xhtml
from quarry.functions.columns import link_targets
from quarry.operators.pages import valid_name
from quarry.session import materialize

PARSED = "name string, hrefs array<string>, digest string, words array<struct<word:string,n:bigint>>"
INDEX = "word string, name string, n long, score double, shelf int"
SHELVES = 64


def parse_pages(dump: DataFrame) -> DataFrame:
    """``(name, hrefs, digest, words)`` of every valid record: links, the text's SHA-256, and its words with their counts."""
    return dump.where(valid_name(F.col("name"))).select("name", "html").mapInArrow(xhtml.extract_words_batches, PARSED)


def chosen_records(records: DataFrame, dump: DataFrame) -> DataFrame:
    """``(name, digest)``: the record that stands for each page.

    That is the one whose target list sorts first, as for the link graph; if several
    have it, the one whose text does. Only the texts of such pages are compared.
    """
    lists = records.groupBy("name", link_targets(F.col("hrefs")).alias("targets")).agg(F.collect_set("digest").alias("digests"))
    best = materialize(lists.groupBy("name").agg(F.min_by("digests", "targets").alias("digests")), "page-records")
    several = best.where(F.size("digests") > 1)
    texts = (dump.join(several, "name").withColumn("digest", F.sha2("html", 256)).where(F.array_contains("digests", F.col("digest")))
             .groupBy("name").agg(F.min_by("digest", "html").alias("digest")))
    return best.where(F.size("digests") == 1).select("name", F.get("digests", 0).alias("digest")).unionByName(texts)


def index_rows(records: DataFrame, chosen: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(word, name, n, score)`` for each different word of each page."""
    pages = records.groupBy("name", "digest").agg(F.first("words").alias("words"))
    return pages.join(chosen, ["name", "digest"]).join(ranks, "name").select(F.inline("words"), "name", "score").select(
        "word", "name", "n", "score")


def shelf(word: Column, shelves: int = SHELVES) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shelves)).cast("int")


def write_index(rows: DataFrame, path: str, shelves: int = SHELVES) -> None:
    """Write ``rows`` (word, name, n, score) as an index at ``path``, which must not exist yet.

    A word on most pages is spread over several files of its shelf.
    """
    order = ["shelf", "word", F.desc("score"), "name"]
    (rows.withColumn("shelf", shelf(F.col("word"), shelves)).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("shelf").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def find_pages(index: DataFrame, words: list[str], k: int = 10, shelves: int = SHELVES) -> DataFrame:
    """The ``k`` best-ranked pages that have all ``words``: ``name``, ``score`` and ``n``, how often they occur in total.

    ``index`` comes from ``read_index``, ``shelves`` from when it was written.
    """
    words = sorted(set(words))
    spark = index.sparkSession
    places = [r[0] for r in spark.createDataFrame([(x,) for x in words], "word string").select(shelf(F.col("word"), shelves)).collect()]
    return (index.where(F.col("shelf").isin(places) & F.col("word").isin(words)).groupBy("name", "score")
            .agg(F.count("*").alias("found"), F.sum("n").alias("n")).where(F.col("found") == len(words))
            .orderBy(F.desc("score"), "name").limit(k).select("name", "score", "n"))
