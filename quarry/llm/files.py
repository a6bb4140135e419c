"""Binary files in the shared folder, opened from inside Spark tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path there."""
    path = re.sub(r"^s3[an]:", "s3:", path)
    path = re.sub(r"^file:/+", "file:///", path)
    if path.startswith("/"):
        path = "file://" + path
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """An unused file path below ``folder``, which is created when missing.

    Every attempt of a task writes under names of its own, and readers learn the
    names from rows that Spark commits. What a lost or repeated attempt has left
    is therefore never read.
    """
    system, base = locate(folder)
    system.create_dir(base, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def slices(batches, rows: int = 256):
    """Record batches cut to at most ``rows`` rows, to bound what a task holds at once.

    Memory of batches that are done goes back to the system: workers live on between
    tasks, and what each keeps for later adds up in an executor.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()
