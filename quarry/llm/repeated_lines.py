"""Removal of multi-line passages that repeat across a collection.

Texts are cut into chunks of lines. A rolling hash over the hashes of three lines
chooses where a chunk ends, so copies of a passage are cut alike whatever stands
before them, and a chunk that an earlier place has, byte by byte, goes whole.

The ends of a passage, and passages shorter than a chunk, share a chunk with other
lines. They are found by every two neighbouring lines, blank lines not counted: a
passage repeats where each two neighbouring lines of it do. Only lines outside the
chunks that go are looked up like this, so long copies cost one row per chunk.

Hashes and places find the repeats. The texts themselves are shuffled once, to
meet the list of repeated parts in them; for the comparison, each task sends
one copy of each repeated part that it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from quarry.llm.files import slices
from quarry.session import materialize

#: A chunk ends where this many leading bits of the rolling hash are 0: after one line in eight.
CHUNK_BITS = 3
CHUNK = "doc_id long, text_hash long, start long, stop long, hash long, pairs array<struct<start: long, stop: long, hash: long>>"
PASSAGE = "doc_id long, text_hash long, start long, hash long, is_first boolean, lines string"


def _chunks(text: str) -> Iterator[tuple[int, int, int, list[tuple[int, int, int]]]]:
    """First line, end and hash of each chunk, and the same for the pairs of neighbouring lines that start in it.

    A chunk has two or more lines that aren't blank. Its last pair reaches into the next chunk.
    """
    lines = text.split("\n")
    filled = [i for i, x in enumerate(lines) if x.strip()]
    lines = [x.encode("utf-8", "surrogatepass") for x in lines]
    first, pairs, rolled = None, [], 0
    for line, following in zip(filled, [*filled[1:], None]):
        first = line if first is None else first
        rolled = ((rolled << 22) + xxh3_64_intdigest(lines[line])) % 2**64
        if following is not None:
            pairs.append((line, following + 1, xxh3_64_intdigest(b"\n".join(lines[line:following + 1]))))
        if line > first and (following is None or rolled >> 64 - CHUNK_BITS == 0):
            yield first, line + 1, xxh3_64_intdigest(b"\n".join(lines[first:line + 1]), seed=1), pairs
            first, pairs = None, []


def _signed(hashes) -> np.ndarray:
    return np.array(hashes, "uint64").view("int64")


def _chunk_places(docs: DataFrame) -> DataFrame:
    """Place and hash of each chunk of ``docs`` (doc_id, text_hash, text), with its pairs."""
    def cut(batches):
        for batch in slices(batches):
            rows = [(i, *x) for i, text in enumerate(batch.column(2).to_pylist()) for x in _chunks(text or "")]
            at, start, stop, hashes, pairs = zip(*rows) if rows else ((),) * 5
            at = pa.array(at, pa.int64())
            firsts, ends, pair_hashes = zip(*chain.from_iterable(pairs)) if rows else ((),) * 3
            pair = pa.StructArray.from_arrays([pa.array(firsts, pa.int64()), pa.array(ends, pa.int64()), pa.array(_signed(pair_hashes))],
                                              ["start", "stop", "hash"])
            yield pa.record_batch({
                "doc_id": batch.column(0).take(at), "text_hash": batch.column(1).take(at),
                "start": pa.array(start, pa.int64()), "stop": pa.array(stop, pa.int64()), "hash": _signed(hashes),
                "pairs": pa.ListArray.from_arrays(np.cumsum([0, *map(len, pairs)], dtype="int32"), pair)})

    return docs.mapInArrow(cut, CHUNK)


def _passages(marked: DataFrame) -> DataFrame:
    """The lines of the marked parts of ``marked`` (doc_id, text_hash, text, marks)."""
    def read(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text_hash, text, marks in zip(*[x.to_pylist() for x in batch.columns]):
                lines = text.split("\n")
                rows += [(doc_id, text_hash, x["start"], x["hash"], x["is_first"], "\n".join(lines[x["start"]:x["stop"]]))
                         for x in marks]
            types = [pa.int64()] * 4 + [pa.bool_(), pa.string()]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)],
                                  ["doc_id", "text_hash", "start", "hash", "is_first", "lines"])

    return marked.mapInArrow(read, PASSAGE)


def cut(text: str, marks: Iterable[dict], spared: Iterable[int] = ()) -> tuple[str, int]:
    """``text`` without the lines of its marked parts that an earlier place has, and the number of lines taken out.

    Parts that are first, or start at a line in ``spared``, stay. Where the same line
    stands three times or more in a row, a pair may overlap the first one like it and
    then loses only what lies behind that. Blank lines go with the line before them.
    """
    lines, spared = text.split("\n"), set(spared)
    stays = {x["hash"]: x["stop"] for x in marks if x["is_first"] or x["start"] in spared}
    gone = [False] * len(lines)
    for x in marks:
        if not x["is_first"] and x["start"] not in spared:
            for i in range(max(x["start"], min(stays.get(x["hash"], 0), x["stop"])), x["stop"]):
                gone[i] = True
    for i in range(1, len(lines)):
        gone[i] = gone[i] or gone[i - 1] and not lines[i].strip()
    kept = [x for x, out in zip(lines, gone) if not out]
    if any(gone) and not any(x.strip() for x in kept):
        kept = []
    return "\n".join(kept), len(lines) - len(kept)


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("removed", LongType())]))
def _without(text: pd.Series, marks: pd.Series, spared: pd.Series) -> pd.DataFrame:
    """Texts after ``cut``, and how many lines it took out."""
    rows = [(x, 0) if x is None or own is None else cut(x, own, () if stay is None else stay)
            for x, own, stay in zip(text, marks, spared)]
    return pd.DataFrame({"text": pd.Series([x for x, _ in rows], dtype=object), "removed": pd.Series([n for _, n in rows], dtype="int64")})


def _place() -> Column:
    return F.struct("doc_id", "text_hash", "start")


def _repeated(parts: DataFrame) -> DataFrame:
    """Hashes that ``parts`` (doc_id, text_hash, start, hash) has more than once, with the first place of each."""
    return parts.groupBy("hash").agg(F.count("*").alias("places"), F.min(_place()).alias("first")).filter("places > 1").drop("places")


def _marked(rows: DataFrame) -> DataFrame:
    """``rows`` (row, own_id, own_hash) with ``marks``, the chunks and pairs whose hash occurs more than once.

    A mark has the part's ``start``, ``stop`` and ``hash``, and ``is_first`` where no
    earlier part has that hash. Pairs within a chunk that isn't first have no marks.
    """
    chunks = materialize(_chunk_places(rows.select("own_id", "own_hash", "row.text")), "chunk-places")
    chunks = chunks.join(_repeated(chunks), "hash", "left").withColumn(
        "is_first", F.when(F.col("first").isNotNull(), _place().eqNullSafe(F.col("first"))))
    left = F.when(F.col("is_first") | F.col("first").isNull(), F.col("pairs")).otherwise(
        F.filter("pairs", lambda x: x["stop"] > F.col("stop")))
    chunks = materialize(chunks.withColumn("pairs", left).drop("first"), "marked-chunks")
    pairs = chunks.select("doc_id", "text_hash", F.inline("pairs"))
    pairs = pairs.join(_repeated(pairs), "hash").withColumn("is_first", _place().eqNullSafe(F.col("first"))).drop("first")
    marks = (chunks.filter("is_first IS NOT NULL").drop("pairs").unionByName(pairs).groupBy("doc_id", "text_hash")
             .agg(F.collect_set(F.struct("start", "stop", "hash", "is_first")).alias("marks")))
    return rows.join(marks, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")),
                     "left").select("row", "own_id", "own_hash", "marks")


def _unlike_first(marked: DataFrame) -> DataFrame:
    """Documents with ``spared``, the starts of marked parts that no earlier part equals byte by byte.

    First parts of a hash aren't among them, so there are rows only where different
    lines have the same hash.
    """
    passages = _passages(marked.filter("marks IS NOT NULL").select("own_id", "own_hash", "row.text", "marks"))
    spared = (passages.groupBy("hash", "lines")
              .agg(F.min(_place()).alias("place"), F.max("is_first").alias("has_first"))
              .filter("NOT has_first").select("place.*"))
    return materialize(spared.groupBy("doc_id", "text_hash").agg(F.collect_set("start").alias("spared")), "unlike-parts")


def remove_repeated_passages(docs: DataFrame, removed_lines: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without passages that an earlier place already has.

    Earlier means a smaller doc_id, then a smaller hash of the text, then a smaller
    line number. A passage has two or more lines that aren't blank; single lines
    stay, however common. Blank lines within a passage must be alike too.
    ``removed_lines`` names a column to add with the number of lines taken out. A
    document may lose all its lines; its text is then empty.

    Null, empty and one-line texts stay as they are. Rows with the same doc_id and
    text are treated as one document and stay alike. A null doc_id is the smallest.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").cast("long").alias("own_id"), F.xxhash64(text).alias("own_hash"))
    marked = materialize(_marked(rows), "marked-documents")
    joined = marked.join(_unlike_first(marked), F.col("own_id").eqNullSafe(F.col("doc_id"))
                         & (F.col("own_hash") == F.col("text_hash")), "left")
    joined = joined.select("row", _without("row.text", "marks", "spared").alias("left"))
    columns = [F.col("left.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    if removed_lines:
        columns.append(F.col("left.removed").alias(removed_lines))
    return joined.select(*columns)
