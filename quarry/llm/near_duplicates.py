"""Near copies of documents by SimHash fingerprints.

Documents with the same fingerprint are one case from the start. Distinct
fingerprints are laid out in tiles: the numbers of set bits in their four
16-bit quarters name the tile. One differing bit changes one of these numbers by
one, so fingerprints within ``radius`` bits lie in tiles whose numbers differ by
``radius`` in total at most; all other pairs of tiles are skipped. What remains is
compared exactly, by exclusive-or and bit counts.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quarry.llm.files import slices
from quarry.llm.rows import with_row_key
from quarry.session import materialize

#: Rows compared with one another at once, and the pairs looked at in one step.
BLOCK_ROWS, STEP_PAIRS = 50_000, 4_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: bit i is set if it is set in over half the shingles' hashes.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digests = np.frombuffer(b"".join([xxh64_digest(x, 42) for x in shingles]), "u1").reshape(-1, 8)
    counts = sum(np.unpackbits(digests[k:k + 65536], axis=1).sum(axis=0, dtype="int64")
                 for k in range(0, len(digests), 65536))
    return int.from_bytes(np.packbits(2 * counts > len(digests)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    def compute(batches):
        for batch in slices(batches):
            found = np.array([fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()], "uint64")
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": found.view("int64")})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the links (a, b) connect it with."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _links(home: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius``: among ``home``, and between it and ``guests``.

    At most one link for each fingerprint comes out, however many pairs are near.
    """
    both = np.concatenate([home, guests])
    label = np.arange(len(both))
    step = max(1, STEP_PAIRS // max(1, len(both)))
    for start in range(0, len(home), step):
        near = np.bitwise_count(home[start:start + step, None] ^ both[None, start:]) <= radius
        a, b = np.nonzero(near)
        if len(a) > len(near):
            label = _spanning(np.concatenate([a + start, np.arange(len(both))]),
                              np.concatenate([b + start, label]), len(both))
    moved = np.flatnonzero(label != np.arange(len(both)))
    return both[moved], both[label[moved]]


def _tile_links(radius: int):
    """Links within each (tile, block) of sorted record batches."""
    def find(home, guests):
        a, b = _links(np.concatenate(home), np.concatenate(guests), radius)
        return pa.record_batch({"a": a.view("int64"), "b": b.view("int64")})

    def run(batches):
        key, home, guests = None, [], []
        for batch in batches:
            tile, block, guest, value = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(block) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(tile)]):
                if start == stop:
                    continue
                if key != (tile[start], block[start]):
                    if home:
                        yield find(home, guests)
                    key, home, guests = (tile[start], block[start]), [], []
                part, other = value[start:stop].view("uint64"), guest[start:stop].astype(bool)
                home.append(part[~other])
                guests.append(part[other])
        if home:
            yield find(home, guests)

    return run


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Not every near pair gets a row: a set of near fingerprints gets just the links
    that hold it together. Tiles with many fingerprints are split into blocks, each
    compared with itself, with later blocks and with guests from neighbouring tiles.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    tile = sum((q.cast("int") * 64 ** k for k, q in enumerate(quarters)), F.lit(0))
    values = materialize(prints.select("fingerprint").distinct().withColumn("tile", tile), "fingerprints")
    #: 17 ** 4 tiles at most.
    blocks = values.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    near = [sum(d * 64 ** k for k, d in enumerate(x)) for x in product(range(-radius, radius + 1), repeat=4)
            if 0 < sum(map(abs, x)) <= radius]
    homes = values.join(F.broadcast(blocks), "tile").withColumn("own", block)
    own = homes.select("tile", F.explode(F.sequence(F.lit(0), "own")).alias("block"), "own", "fingerprint")
    guests = (values.select(F.explode(F.array(*[F.col("tile") + F.lit(x) for x in near if x < 0])).alias("tile"), "fingerprint")
              .join(F.broadcast(blocks), "tile")
              .select("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("guest"), "fingerprint"))
    return (own.select("tile", "block", (F.col("own") != F.col("block")).alias("guest"), "fingerprint").union(guests)
            .repartition("tile", "block").sortWithinPartitions("tile", "block")
            .mapInArrow(_tile_links(radius), "a long, b long"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest value (``root``) that each linked ``value`` is connected with.

    Each round hangs the larger neighbours of every value on its smallest
    neighbour, then does the same for the smaller ones, until nothing moves. Links
    are written to the shared folder after each round, so the plan stays short and
    lost executors cost little.
    """
    def checksum(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := checksum(edges)) != before:
        before = now
        ways = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = ways.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = materialize(ways.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = materialize(small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("value"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Groups of near copies among ``docs`` (doc_id, text): ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked when their fingerprints (hexadecimal in the result) differ
    in ``radius`` bits or fewer; ``component_id`` is the smallest doc_id that links
    lead to, the document itself included. Every row of the input gives one row.

    Null and empty texts have fingerprint 0 and are linked like any other. A null
    doc_id is kept but never names a group that has another. An empty table gives
    no rows. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "doc-fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(near_links(groups, radius)).withColumnRenamed("value", "fingerprint")
    rooted = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group of near copies; all columns stay.

    One row of each group stays, also where rows have the same doc_id or none. A null
    doc_id comes after all others.
    """
    keyed, key = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words, radius)
    members = materialize(groups.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    # stored first, so that the join below is planned by the true size and texts stay where they are
    dropped = materialize(members.select(key).join(kept, key, "left_anti"), "dropped-copies")
    return keyed.join(dropped, key, "left_anti").drop(key)
