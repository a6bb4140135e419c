"""Token ids in directly addressable files.

An id is split into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id; a bitmap beside it marks the ids that go on, and level 1
holds only their next chunk, and so on. A directory with the number of marks
before every 512 ids finds an id's place on the next level, so any token is read
without decoding those before it. Small ids take one byte, others two or more.

A file holds, in this order: a header, the documents (id and first token), and
for each level its chunks, bitmap and directory. All integers are little-endian.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.files import locate, new_file, slices
from quarry.llm.tokens import encoder, tokenizer_text
from quarry.session import fresh_dir, materialize

MAGIC = b"TOKENDAC"
HEADER = struct.Struct("<8sIIQQ")
STRIDE = 512


class DirectCodes:
    """A sequence of unsigned integers with access to any part of it."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(values, "<u4")
        while not levels or len(rest):
            more = rest > 255
            marks = np.packbits(more, bitorder="little")
            blocks = np.add.reduceat(np.bitwise_count(marks), np.arange(0, len(marks), STRIDE // 8), dtype="<u8") \
                if len(marks) else np.zeros(0, "<u8")
            levels.append((rest.astype("u1"), marks, np.concatenate([[0], np.cumsum(blocks)]).astype("<u8")))
            rest = rest[more] >> 8
        return cls(levels)

    def _rank(self, level: int, at: int) -> int:
        """Marks before position ``at``."""
        _, marks, directory = self.levels[level]
        block = at // STRIDE
        inside = np.unpackbits(marks[block * STRIDE // 8:(at + 7) // 8], bitorder="little")[:at - block * STRIDE]
        return int(directory[block]) + int(inside.sum())

    def part(self, start: int, stop: int) -> np.ndarray:
        """The values from ``start`` up to ``stop``."""
        values, where = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (chunks, marks, _) in enumerate(self.levels):
            if start >= stop:
                break
            values[where] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            on = np.unpackbits(marks[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:][:stop - start]
            where = where[on.astype(bool)]
            start = self._rank(level, start)
            stop = start + len(where)
        return values

    def __getitem__(self, at: int) -> int:
        return int(self.part(at, at + 1)[0])


def write_codes(file, doc_ids: list[int | None], starts: list[int], codes: DirectCodes) -> None:
    """Write documents and their tokens; ``starts`` ends with the number of tokens."""
    file.write(HEADER.pack(MAGIC, 1, len(codes.levels), len(doc_ids), starts[-1]))
    file.write(np.array([x is not None for x in doc_ids], "u1").tobytes())
    file.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
    file.write(np.array(starts, "<u8").tobytes())
    for chunks, marks, directory in codes.levels:
        file.write(struct.pack("<Q", len(chunks)))
        for part in (chunks, marks, directory):
            file.write(part.tobytes())


def read_codes(data: bytes) -> tuple[list[int | None], np.ndarray, DirectCodes]:
    """The documents, first tokens and tokens of a file; refuses a damaged one."""
    magic, version, depth, docs, tokens = HEADER.unpack_from(data)
    if magic != MAGIC or version != 1:
        raise ValueError("not a token file of version 1")
    at = HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    known, ids, starts = take("u1", docs), take("<i8", docs), take("<u8", docs + 1)
    levels = []
    for _ in range(depth):
        count = int(take("<u8", 1)[0])
        levels.append((take("u1", count), take("u1", -(-count // 8)), take("<u8", -(-count // STRIDE) + 1)))
    if at != len(data) or int(starts[-1]) != tokens or len(levels[0][0]) != tokens:
        raise ValueError("a token file is cut short or damaged")
    return [int(x) if k else None for x, k in zip(ids, known)], starts, DirectCodes(levels)


def write_token_files(docs: DataFrame, folder: str | None = None, end_id: int = 0, file_tokens: int = 8_000_000,
                      tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to token files in ascending doc_id order.

    Each document's ids end with ``end_id``. Returns the list of files: ``path``,
    ``part`` and ``file`` (their order), ``docs``, ``tokens``, and ``start``, the number
    of tokens in all files before it. Only listed files count; a task that was
    repeated may have left others. ``folder`` defaults to a new one in the shared folder.

    A null or empty text is a document of ``end_id`` alone; rows without doc_id come
    first; rows with equal doc_ids are all written. An empty table gives no files.
    """
    content, end = tokenizer_text(tokenizer), end_id.to_bytes(4, "little")
    folder = folder or fresh_dir(docs.sparkSession, "token-files")

    def write(batches):
        encode, part, number = encoder(content).encode, TaskContext.get().partitionId(), 0

        def save(ids, texts):
            starts = [0, *np.cumsum([len(x) // 4 for x in texts]).tolist()]
            path = new_file(folder, ".tokens")
            system, name = locate(path)
            with system.open_output_stream(name) as file:
                write_codes(file, ids, starts, DirectCodes.of(np.frombuffer(b"".join(texts), "<u4")))
            return pa.record_batch({"path": [path], "part": [part], "file": [number], "docs": [len(ids)], "tokens": [starts[-1]]})

        ids, texts, held = [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(encode(text) + end)
                held += len(texts[-1]) // 4
                if held >= file_tokens:
                    yield save(ids, texts)
                    ids, texts, held, number = [], [], 0, number + 1
        if ids:
            yield save(ids, texts)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = materialize(ordered.mapInArrow(write, "path string, part long, file long, docs long, tokens long"), "token-list")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` among all tokens, ``n_tokens``, and ``ids_crc32``.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = locate(path)
                with system.open_input_stream(name) as file:
                    ids, starts, codes = read_codes(file.read())
                ends = starts.tolist()
                yield pa.record_batch({
                    "doc_id": pa.array(ids, pa.int64()), "start": first + starts[:-1].astype("int64"),
                    "n_tokens": np.diff(starts.astype("int64")),
                    "ids_crc32": np.array([zlib.crc32(codes.part(a, b).tobytes()) for a, b in zip(ends, ends[1:])], "int64")})

    tasks = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return (files.select("path", "start").repartition(4 * tasks, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
