"""Web archives (WARC) in Zstandard frames with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; every record
after it is one frame, so records can be read alone. Pages are short and alike,
and the dictionary keeps what they share from being stored each time.
"""

from __future__ import annotations

import contextlib
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.files import locate, new_file, slices
from quarry.session import fresh_dir, materialize

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit that names the record that has it."""
    headers = {"WARC-Type": "revisit" if refers_to is not None else "response", "WARC-Record-ID": record_id(page_id),
               "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
               "X-Page-ID": "" if page_id is None else str(page_id)}
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page-ID": str(refers_to)}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = head + b"\r\n" if refers_to is not None else head + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; refuses one that is damaged, cut short or too long."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("a record doesn't begin with WARC headers")
    headers = dict((name, value.strip()) for name, _, value in (x.partition(":") for x in lines))
    if missing := [x for x in REQUIRED if not headers.get(x)]:
        raise ValueError(f"a record lacks {', '.join(missing)}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: {len(rest) - 4} bytes instead of {length}")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    stated = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if not found or stated and stated != [len(payload)]:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload's length is not the stated one")
    if headers["WARC-Type"] == "response" and headers.get("WARC-Payload-Digest") != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't have the stated digest")
    return headers, payload


def dictionary_frame(samples: list[bytes], size: int = 65536) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """The leading frame of an archive, with a dictionary trained on ``samples`` where they suffice for one."""
    trained = b""
    if len(samples) >= 16 and sum(map(len, samples)) > 8 * size:
        with contextlib.suppress(zstandard.ZstdError):  # samples that share too little, or are all the same
            trained = zstandard.train_dictionary(size, samples).as_bytes()
    stored = zstandard.ZstdCompressor(level=9).compress(trained) if trained else b""
    return struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored, zstandard.ZstdCompressionDict(trained) if trained else None


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of an open archive, one frame at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("an archive doesn't begin with a dictionary frame")
    stored = file.read(size)
    if len(stored) != size:
        raise ValueError("an archive ends within its dictionary")
    known = {"dict_data": zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(stored))} if stored else {}
    reader, data = zstandard.ZstdDecompressor(**known), b""
    while data := data or file.read(1 << 20):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("an archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(1 << 20)
        yield parse_record(b"".join(parts))


def write_archives(pages: DataFrame, folder: str | None = None, shortest_shared: int = 100, archive_bytes: int = 256_000_000,
                   sample_bytes: int = 8_000_000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) and return the archives' paths (``path``).

    The payload is the html in UTF-8; a null one is empty. Of pages with equal
    payloads of at least ``shortest_shared`` bytes, the one with the smallest page_id
    is stored and the others revisit it. ``date`` is the capture date to record.

    Each task writes archives of about ``archive_bytes`` before compression, with a
    dictionary trained on its first ``sample_bytes``. Only listed archives count; a
    repeated task may have left others. ``folder`` defaults to a new one in the shared
    folder. A page without page_id is stored in full. An empty table gives no archives.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes"))
    stored = (digests.filter(F.col("bytes") >= shortest_shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
              .filter("pages > 1"))
    revisits = materialize(digests.filter(F.col("bytes") >= shortest_shared).join(stored, "digest").filter("page_id != first")
                           .select("page_id", "first").distinct(), "revisits")

    def write(batches):
        waiting, size, file, compress, written = [], 0, None, None, 0

        def start():
            path = new_file(folder, ".warc.zst")
            system, name = locate(path)
            frame, dictionary = dictionary_frame(waiting)
            out = system.open_output_stream(name)
            out.write(frame)
            return path, out, zstandard.ZstdCompressor(level=3, **({"dict_data": dictionary} if dictionary else {})).compress

        for batch in slices(batches):
            for page_id, url, payload, first in zip(*(x.to_pylist() for x in batch.columns)):
                data = record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), first, date)
                size += len(data)
                if file is None:
                    waiting.append(data)
                    if size >= sample_bytes:
                        path, file, compress = start()
                        file.write(b"".join(map(compress, waiting)))
                        waiting = []
                else:
                    file.write(compress(data))
                if size >= archive_bytes and file:
                    file.close()
                    yield pa.record_batch({"path": [path]})
                    file, size = None, 0
        if waiting:
            path, file, compress = start()
            file.write(b"".join(map(compress, waiting)))
        if file:
            file.close()
            yield pa.record_batch({"path": [path]})

    return materialize(rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "first")
                       .mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives at ``path``: page_id, url, record_type, refers_to, payload_digest, payload.

    Headers, lengths and digests are checked; a damaged archive stops the job. A
    revisit has no payload of its own (null).
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = locate(path)
                rows, held = [], 0
                with system.open_input_stream(name) as file:
                    for headers, payload in read_archive(file):
                        own = headers["WARC-Type"] == "response"
                        first = headers.get("X-Refers-To-Page-ID")
                        rows.append((int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None, headers.get("WARC-Target-URI"),
                                     headers["WARC-Type"], int(first) if first else None,
                                     headers["WARC-Payload-Digest"].removeprefix("sha256:"), payload if own else None))
                        held += len(payload)
                        if held > 8_000_000:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    def pack(rows):
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"]
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path").repartition(4 * tasks).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary")


def archive_index(archives: DataFrame) -> DataFrame:
    """Every record with the length of its full payload, which a revisit takes from the record it names.

    A revisit whose record is missing or has another digest gets a null length.
    """
    records = materialize(read_archives(archives).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload"), "records")
    named = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("named_bytes"))
    return (records.join(named.dropDuplicates(["refers_to", "payload_digest"]), ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "named_bytes").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to", "url"))
