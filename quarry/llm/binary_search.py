"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is split into segments of 16 bits, each with an index of its own. Codes
within distance r of a query agree with it in some segment up to r / segments
bits, so the search looks up all segment values at a small distance, verifies the
codes found, and widens segment by segment. It ends once the k-th distance found
is within what has been covered: no code left out can be nearer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

VALUES = np.arange(65536, dtype="uint16")
#: Segment values by their number of set bits: what to flip to get to that distance.
FLIPS = [VALUES[np.bitwise_count(VALUES) == bits] for bits in range(17)]


class MultiIndex:
    """Codes (rows of 16-bit segments) with an index of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(x, kind="stable") for x in codes.T]
        self.starts = [np.searchsorted(x[o], np.arange(65537)) for x, o in zip(codes.T, self.order)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the ``k`` nearest codes, and of all as near as the last."""
        segments = self.codes.shape[1]
        seen, distances = np.zeros(len(self.codes), bool), np.zeros(len(self.codes), "int32")
        counts = np.zeros(16 * segments + 1, "int64")
        for radius in range(16 * segments + 1):
            flips, segment = divmod(radius, segments)
            values = query[segment] ^ FLIPS[flips]
            first, last = self.starts[segment][values], self.starts[segment][values.astype("int64") + 1]
            some = last > first
            first, sizes = first[some], (last - first)[some]
            if len(sizes):
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found = self.order[segment][at]
                found = found[~seen[found]]
                seen[found] = True
                distances[found] = np.bitwise_count(self.codes[found] ^ query).sum(axis=1)
                counts += np.bincount(distances[found], minlength=len(counts))
            if counts[:radius + 1].sum() >= min(k, len(self.codes)):
                break
        near = np.flatnonzero(seen & (distances <= radius))
        return near, distances[near]


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``code`` of vectors: a bit for each component, set where it is positive.

    Codes are binary, padded with unset bits to whole 16-bit segments. Missing and
    empty vectors have no code and are left out; missing components count as 0.
    """
    bits = F.transform(vector_column, lambda x: F.when(x > 0, "1").otherwise("0"))
    text = F.array_join(bits, "")
    width = F.ceil(F.size(vector_column) / 16).cast("int") * 16
    nibbles = F.regexp_extract_all(F.rpad(text, width, "0"), F.lit("(.{16})"), F.lit(1))
    code = F.array_join(F.transform(nibbles, lambda x: F.lpad(F.conv(x, 2, 16), 4, "0")), "")
    return (vectors.filter(F.size(vector_column) > 0)
            .select(F.col(id_column).cast("long").alias("id"), F.unhex(code).alias("code")))


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10, least_shards: int = 16,
                  shard_codes: int = 2_000_000, block_queries: int = 100_000) -> DataFrame:
    """The ``k`` nearest of ``codes`` (id, code) for each of ``queries`` (id, code), by Hamming distance.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``distance``; ties go to the smaller
    id. A query that is itself among the codes finds itself. Fewer than ``k`` codes
    of the query's length are all returned.

    Equal codes are indexed once, with their ``k`` smallest ids: no others can be
    among the nearest. Codes are spread over indexes of about ``shard_codes``, but
    ``least_shards`` at least; each is searched for all queries in blocks of about
    ``block_queries``, and their answers are merged.

    Rows without id or code don't count; repeated rows count once.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    known = materialize(codes.dropna().distinct().withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k)
                        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    shards = max(least_shards, -(-known.count() // shard_codes))
    asked = materialize(queries.dropna().select("code").distinct(), "query-codes")
    blocks = max(1, -(-asked.count() // block_queries))
    block = F.pmod(F.xxhash64("code", F.lit(1)), F.lit(blocks))
    width = F.length("code").alias("width")

    def each(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    index = known.select(F.pmod(F.xxhash64("code"), F.lit(shards)).alias("shard"), each(blocks).alias("block"), width, "code", "ids")
    sent = asked.select(each(shards).alias("shard"), block.alias("block"), width, "code")

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        def segments(table):
            width = table.column("width")[0].as_py() if len(table) else 2
            return np.frombuffer(b"".join(table.column("code").to_pylist()), "uint16").reshape(-1, width // 2)

        rows = []
        if len(asked) and len(known):
            index, ids = MultiIndex(segments(known)), known.column("ids").to_pylist()
            for code, query in zip(asked.column("code").to_pylist(), segments(asked)):
                found, distances = index.nearest(query, k)
                rows += [(code, d, i) for d, i in sorted((int(d), i) for n, d in zip(found, distances) for i in ids[n])[:k]]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.binary(), pa.int32(), pa.int64()))], ["code", "distance", "id"])

    keys = ("shard", "block", "width")
    # a stated number of partitions, because a search takes long however few bytes it reads
    sent, index = (x.repartition(shards * blocks, *keys) for x in (sent, index))
    found = sent.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, "code binary, distance int, id long")
    nearest = Window.partitionBy("code").orderBy("distance", "id")
    merged = found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return (queries.dropna().distinct().select(F.col("id").alias("query_id"), "code").join(merged, "code")
            .select("query_id", "rank", "id", "distance"))
