"""Index arithmetic for flat 3-D patches.

A patch of dims ``(n, n, d)`` is stored flat with index ``i = n*d*x + d*y + z``.
A symmetry is described by where each output cell reads from: a function from
output coordinates to source coordinates. Composing these functions gives every
mirror/rotation image as a list of source indexes, worked out once for all rows;
a ``transform`` over that list picks the values in the JVM, with no per-row Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIMS = (21, 21, 7)

Coords = tuple[int, int, int] | tuple[Column, Column, Column]
SourceMap = Callable[[Coords, int], Coords]


def coords(i: Column, dims: tuple[int, int, int]) -> Coords:
    """(x, y, z) of flat index ``i``."""
    n, m, d = dims
    plane = m * d
    return (F.floor(i / plane).cast("int"), F.floor((i % plane) / d).cast("int"),
            (i % d).cast("int"))


def flat(c: Coords, dims: tuple[int, int, int]) -> int | Column:
    n, m, d = dims
    x, y, z = c
    return x * (m * d) + y * d + z


def mirror_source(c: Coords, n: int) -> Coords:
    """M: out[x, y, z] = in[n-1-x, y, z]."""
    x, y, z = c
    return (n - 1 - x, y, z)


def rotate_source(c: Coords, n: int) -> Coords:
    """R, a quarter turn about z: out[x, y, z] = in[y, n-1-x, z]."""
    x, y, z = c
    return (y, n - 1 - x, z)


def compose(*steps: SourceMap) -> SourceMap:
    """Source map of applying ``steps`` in order (first step applied first)."""
    def source(c: Coords, n: int) -> Coords:
        # out = S_k(...S_1(v)): the outermost step is read first.
        for step in reversed(steps):
            c = step(c, n)
        return c
    return source


def image(features: Column, dims: tuple[int, int, int], source: SourceMap,
          zero_plane: int | None = None) -> Column:
    """The array obtained by reading ``features`` through ``source``.

    ``zero_plane`` sets every cell of that x plane to 0.0 in the output.
    """
    n, m, d = dims
    if n != m:
        raise ValueError("mirrors and rotations need a square x-y plane")
    cells = [(x, y, z) for x in range(n) for y in range(m) for z in range(d)]
    # a constant; -1 stands for a cell that is set to 0.0
    sources = ",".join("-1" if c[0] == zero_plane else str(flat(source(c, n), dims)) for c in cells)
    indexes = F.split(F.lit(sources), ",").cast("array<int>")
    if zero_plane is None:
        return F.transform(indexes, lambda i: F.get(features, i))
    return F.transform(indexes, lambda i: F.when(i < 0, F.lit(0.0)).otherwise(F.get(features, i)))


def identity_source(c: Coords, n: int) -> Coords:
    return c


def turns_source(turns: int) -> SourceMap:
    """R applied ``turns`` times (taken modulo 4)."""
    return compose(*([rotate_source] * (turns % 4))) if turns % 4 else identity_source
