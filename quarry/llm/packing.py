"""Cost-balanced packing of documents into token sequences of one length.

Attention makes a long document dearer than the same number of tokens in short
ones. Packing only by length gives sequences that are equally full but take
unequal time, and the slowest one holds up its training step. Here a piece of
n tokens costs ``n + quadratic * n**2``; pieces go in descending length to the
cheapest sequence with room for them, so sequences end up both full and alike.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.files import slices
from quarry.llm.tokens import encoder, tokenizer_text

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "cost double, token_ids binary")


def place(lengths: list[int], capacity: int, quadratic: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places of documents in as few sequences as their tokens fill.

    Returns ``(document, start, length, sequence, offset)`` tuples and the number
    of sequences. A document is cut where it is longer than a sequence, or where
    no sequence has room for all of it; only one sequence's worth of room stays
    empty in total.
    """
    placed, waiting, used = [], [], 0
    for i, length in enumerate(lengths):
        for start in range(0, length - length % capacity, capacity):
            placed.append((i, start, capacity, used, 0))
            used += 1
        if length % capacity:
            waiting.append((-(length % capacity), i, length - length % capacity))
    rest = -(sum(x[0] for x in waiting) // capacity)
    room, cost = np.full(rest, capacity), np.zeros(rest)
    heapq.heapify(waiting)
    while waiting:
        size, i, start = heapq.heappop(waiting)
        length = -size
        at = int(np.where(room >= length, cost, np.inf).argmin())
        if room[at] < length:
            at = int(room.argmax())
            heapq.heappush(waiting, (int(room[at]) - length, i, start + int(room[at])))
            length = int(room[at])
        placed.append((i, start, length, used + at, capacity - int(room[at])))
        room[at] -= length
        cost[at] += length + quadratic * length * length
    return placed, used + rest


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, quadratic: float = 1 / 4096,
                   block_tokens: int = 2_000_000, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Every document's ids end with ``end_id``. Returns one row per piece: the
    document, the piece's first token in it and its length, the document's number
    of tokens, the sequence and the place there, the piece's cost, and its ids as
    little-endian unsigned 32-bit integers.

    Documents are packed where they are read, in blocks of about ``block_tokens``,
    so no text is shuffled, a task holds one block at a time, and a lost task only
    repeats its own sequences. Each block leaves less than one sequence of padding.

    A null or empty text is a document of ``end_id`` alone. Null and repeated
    doc_ids are packed like any other row. An empty table gives no rows. Other
    columns are ignored.
    """
    content = tokenizer_text(tokenizer)
    end = end_id.to_bytes(4, "little")

    def block(ids: list, texts: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        places, used = place([len(x) // 4 for x in texts], capacity, quadratic)
        doc, start, length, sequence, offset = (np.array(x, "int64") for x in zip(*places))
        return pa.record_batch({
            "doc_id": pa.array([ids[i] for i in doc], pa.int64()), "start": start, "length": length,
            "doc_tokens": np.array([len(x) // 4 for x in texts], "int64")[doc], "sequence_id": first + sequence,
            "offset": offset, "cost": length + quadratic * length * length,
            "token_ids": pa.array([texts[i][4 * a:4 * (a + n)] for i, a, n in zip(doc, start, length)], pa.binary())}), used

    def pack(batches):
        encode = encoder(content).encode
        sequence = TaskContext.get().partitionId() << 38
        ids, texts, held = [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(encode(text) + end)
                held += len(texts[-1]) // 4
                if held >= block_tokens:
                    out, used = block(ids, texts, sequence)
                    yield out
                    sequence += used
                    ids, texts, held = [], [], 0
        if ids:
            yield block(ids, texts, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
