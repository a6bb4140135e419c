"""Documents drawn so that their words are distributed as in a target collection.

Runs of consecutive words are features, hashed into buckets. A feature's gain is
the logarithm of how much likelier its bucket is in the target than in the
collection; a document's weight is the mean gain of its features. Adding Gumbel noise
to the weights and taking the highest sums draws without replacement, with odds
that grow with the weight.

A bucket is the CRC-32 of the feature's bytes. Every text is scanned once, and the
running CRC is kept at each end of a word. The CRC of any run of words follows from
the two at its ends: what stands before the run is shifted by the run's length, as
a product over GF(2), and cancelled by exclusive-or.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.files import slices
from quarry.llm.rows import totals_before
from quarry.session import materialize

ONES = np.uint32(0xFFFFFFFF)
#: Bytes of words as they are, A-Z in lower case; all others become a space.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@cache
def _zeros(power: int) -> np.ndarray:
    """For each byte of a CRC register, what its values turn into after 2 ** ``power`` zero bytes."""
    def spread(bits: list[int]) -> np.ndarray:
        table = np.zeros((4, 256), "uint32")
        for i, x in enumerate(bits):
            table[i // 8, (np.arange(256) >> i % 8 & 1).astype(bool)] ^= np.uint32(x)
        return table

    if power == 0:
        return spread([crc32(b"\0", 1 << i ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(32)])
    half = _zeros(power - 1)
    return spread(_turn(half, _turn(half, np.uint32(1) << np.arange(32, dtype="uint32"))).tolist())


def _turn(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``crcs`` as they count in the CRC of texts that go on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        on = (lengths >> power & 1).astype(bool)
        crcs[on] = _turn(_zeros(power), crcs[on])
    return crcs


def feature_crcs(texts: list[str | None], shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of each run of ``shortest`` to ``longest`` words, its text's number, and all texts' numbers of words.

    Words are joined by one space. Runs come in the order of their texts.
    """
    words = [(x or "").encode("utf-8", "surrogatepass").translate(LETTERS).split() for x in texts]
    counts = np.array([len(x) for x in words], "int64")
    text = np.repeat(np.arange(len(texts)), counts)
    # all texts are one stream, each word with a space before it
    pieces = (b" " + b" ".join([w for own in words for w in own])).replace(b" ", b"\0 ").split(b"\0")[1:] if counts.any() else []
    ends = np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0), "uint32")
    starts = _turn(_zeros(0), ends[:-1] ^ ONES ^ np.uint32(32)) ^ ONES
    stops = np.cumsum([0, *map(len, pieces)])
    found = []
    for size in range(shortest, longest + 1):
        first = np.flatnonzero(text[:max(0, len(text) - size + 1)] == text[size - 1:])
        lengths = stops[first + size] - stops[first] - 1
        found.append((ends[first + size] ^ shifted(starts[first], lengths), text[first]))
    crcs, text = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return crcs[order], text[order], counts


def _features(docs: DataFrame, shortest: int, longest: int, buckets: int) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_words`` and the buckets of all features instead of the text."""
    kind = "<u2" if buckets <= 65536 else "<u4"

    def scan(batches):
        for batch in slices(batches, 64):
            crcs, text, words = feature_crcs(batch.column(1).to_pylist(), shortest, longest)
            ends = np.searchsorted(text, np.arange(len(words) + 1))
            own = (crcs % np.uint32(buckets)).astype(kind)
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": words,
                                   "features": pa.array([own[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    return materialize(docs.mapInArrow(scan, "doc_id long, n_words long, features binary"), "features")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs: at most ``buckets`` rows reach the driver."""
    kind = "<u2" if buckets <= 65536 else "<u4"

    def count(batches):
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for own in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(own, kind), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "n": total[some]})

    rows = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, "int64")
    for bucket, n in rows.collect():
        found[bucket] = n
    return found


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, one added to all counts."""
    size = len(own)
    return np.floor(1000 * np.log((target + 1.0) * (own.sum() + size) / ((own + 1.0) * (target.sum() + size)))).astype("int64")


def importance(docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20, shortest: int = 1, longest: int = 2,
               buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) so that they resemble the texts of ``target`` (text).

    Returns a row for each document: ``doc_id``, ``n_features``, ``weight``, ``score``
    (the weight with noise, which depends on ``seed`` and doc_id alone) and ``rank``, from
    1 in order of falling scores, then rising doc_ids; null where a document isn't
    drawn. Those with under ``fewest_words`` words are never drawn, and the
    percentage is one of the others. Features are runs of ``shortest`` to ``longest`` words.

    A null or empty text has no features and weight 0. A null doc_id is drawn like
    any other, after equal scores that have one. Rows with equal doc_ids each count.
    An empty target makes rare features the likelier ones; an empty table gives no
    rows. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string"))
    features = _features(docs, shortest, longest, buckets)
    gain = gains(_bucket_counts(features, buckets), _bucket_counts(_features(wanted, shortest, longest, buckets), buckets))
    kind = "<u2" if buckets <= 65536 else "<u4"

    def weigh(batches):
        for batch in batches:
            own = [np.frombuffer(x, kind) for x in batch.column(2).to_pylist()]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_words": batch.column(1), "n_features": np.array([len(x) for x in own], "int64"),
                "weight": np.array([int(gain[x].sum()) // len(x) if len(x) else 0 for x in own], "int64")})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = materialize(features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))), "scores")
    some = scored.filter(F.col("n_words") >= fewest_words)
    most = percent * some.count() // 100
    ranked = totals_before(some, [F.desc("score"), F.asc_nulls_last("doc_id")], rank=F.lit(1)).withColumn(
        "rank", F.when(F.col("rank") < most, F.col("rank") + 1))
    others = scored.filter(F.col("n_words") < fewest_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resembling(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``importance`` draws; all columns stay, rows without doc_id go."""
    drawn = importance(docs, target, **options).filter("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
