"""The operators over the tables of a folder: documents, pages, embeddings, labels, benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import near_duplicates as near
from quarry.llm import (archives, binary_search, contamination, importance, mixing, packing, pseudonyms, quality, repeated_lines, templates,
                        token_files, whitening)
from quarry.session import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    return packing.pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "cost")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it is in."""
    return near.near_duplicates(table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum."""
    return token_files.read_token_files(token_files.write_token_files(table(spark, folder, "documents")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the multi-line passages that an earlier document has."""
    return repeated_lines.remove_repeated_passages(table(spark, folder, "documents"), "removed_lines").select(
        "doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and the number of edits."""
    return contamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: payload length, digest and record type."""
    return archives.archive_index(archives.write_archives(table(spark, folder, "pages")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, site templates removed."""
    return templates.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a model of the rated ones grades as good, with their grade and its certainty."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.select_good(docs, quality.document_grades(table(spark, folder, "labels"))).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings' sign codes for every fiftieth embedding."""
    codes = binary_search.sign_codes(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return binary_search.nearest_codes(codes.filter("id % 50 = 0"), codes)


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "example key") -> DataFrame:
    """All documents with their personal data replaced by pseudonyms under ``key``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key, "replaced")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents drawn so that their words resemble those of the benchmark; all documents have a row."""
    return importance.importance(table(spark, folder, "documents"), table(spark, folder, "benchmark"), longest=1)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("length").alias("taken")).drop("row")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every sound embedding on the components of the largest variance, one row for each.

    Entries are made whole numbers first, so that a vector's squared distance from the
    mean (``deviation``, times the squared number of vectors) is exact.
    """
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = materialize(whitening.sound_vectors(table(spark, folder, "embeddings"), "embedding")
                          .select("vec_id", whole.alias("vector")), "vectors")
    model = whitening.fit_whitening(vectors, components=components)
    n, sums = F.lit(model.n).cast("long"), F.array(*[F.lit(int(x)).cast("long") for x in model.sums]).cast("array<long>")
    squares = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    explained = F.array(*[F.lit(float(x)) for x in model.deviations ** 2 / (model.variance or 1)]).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))
