"""Benchmark passages in documents, found with edits included.

Windows of as many words as a benchmark item are compared with it by their edit
distance. A random walk first turns both into longer strings: at each step it
writes the current word and moves on or stays, as a hash of step and word says.
After an edit, two walks soon meet again, so few edited words leave few differing
places (the CGK embedding). A few places sampled from these strings then name a
bucket; independent walks and samples are repeated until windows within the edit
limit share a bucket with the item at the wanted recall. Where they do, the text
around the window is searched for the passage nearest to the item, which may be
longer or shorter than it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.files import slices
from quarry.llm.rows import with_row_key
from quarry.session import materialize

MATCH = "doc_id long, item_id long, word long, words long, edits long"
#: Places sampled for a bucket, and how many of all places agree at the edit limit, at least.
SAMPLED, AGREEMENT = 3, 0.4
#: A window's or text's words after its last one.
END = -1


def words_of(text: str | None) -> list[str]:
    return [w for w in (x.strip(".,;:!?\"'()[]").lower() for x in (text or "").split()) if w]


def _edits_by_end(item: list[int], text: list[int], anchored: bool) -> list[int]:
    """For each word of ``text``, the fewest edits of single words between ``item`` and a passage that ends there.

    Passages begin anywhere, or with the text if ``anchored``. A column of the table of
    edit distances is held as bits: where it rises and where it falls (Myers' algorithm).
    """
    places: dict[int, int] = {}
    for i, x in enumerate(item):
        places[x] = places.get(x, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, edits, found = every, 0, len(item), []
    for x in text:
        same = places.get(x, 0)
        across = (((same & rises) + rises) ^ rises) | same
        up, down = falls | every & ~(across | rises), rises & across
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 | anchored, down << 1
        rises, falls = every & (down | ~(same | falls | up)), every & up & (same | falls)
        found.append(edits)
    return found


def nearest_passage(item: list[int], text: list[int], most: int) -> tuple[int, int, int] | None:
    """Edits, first word and number of words of the passage of ``text`` nearest to ``item``; None beyond ``most`` edits.

    Of equally near ones, the one whose length is closest to the item's, then the first.
    """
    ends = _edits_by_end(item, text, False)
    edits = min(ends, default=most + 1)
    if edits > most:
        return None
    found = []
    for end in (i + 1 for i, x in enumerate(ends) if x == edits):
        back = _edits_by_end(item[::-1], text[max(0, end - len(item) - edits):end][::-1], True)
        found += [(abs(n - len(item)), end - n, n) for n, x in enumerate(back, 1) if x == edits]
    _, first, words = min(found)
    return edits, first, words


class Embedding:
    """Bucket keys of word sequences of one length."""

    def __init__(self, length: int, recall: float):
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT ** SAMPLED))
        self.length, random = length, np.random.default_rng(length)
        self.seeds = random.integers(1, 2 ** 62, self.repeats, dtype="int64").astype("uint64")[:, None]
        self.samples = np.sort([random.choice(2 * length, SAMPLED, replace=False) for _ in range(self.repeats)])

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """For each repeat, the bucket of each of ``windows`` (one row each)."""
        padded = np.concatenate([windows, np.full((len(windows), 1), END)], axis=1).astype("int64")
        at = np.zeros((self.repeats, len(windows)), "int64")
        keys, rows = np.zeros(at.shape, "uint64"), np.arange(len(windows))
        for step in range(int(self.samples.max()) + 1):
            word = padded[rows, at].astype("uint64")
            here = (self.samples == step).any(axis=1)
            keys[here] = (keys[here] + word[here] + np.uint64(2)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (word * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(step * 0x2545F491)) ^ self.seeds
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            at = np.minimum(at + (mixed >> np.uint64(63)).astype("int64"), self.length)
        return keys


class _Symbols(dict):
    """Numbers of the items' words by their written form; 0 for all other words."""

    def __init__(self, known: dict[str, int], limit: int = 300_000):
        super().__init__()
        self.known, self.limit = known, limit

    def __missing__(self, written: str) -> int:
        if len(self) > self.limit:
            self.clear()
        word = written.strip(".,;:!?\"'()[]").lower()
        self[written] = found = self.known.get(word, 0) if word else -1
        return found


class Finder:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, recall: float, fewest_words: int):
        known: dict[str, int] = {}
        self.edit_share, self.by_length = edit_share, defaultdict(list)
        for item, text in items:
            words = [known.setdefault(w, len(known) + 1) for w in words_of(text)]
            if len(words) >= fewest_words:
                self.by_length[len(words)].append((item, words))
        self.symbols = _Symbols(known)
        self.plans = {}
        self.base = len(known) + 1
        pairs = {length: np.array([p for _, words in own for p in self._pairs(np.array(words))])
                 for length, own in self.by_length.items()}
        self.pairs = np.unique(np.concatenate([*pairs.values(), [0]]))
        for length, own in self.by_length.items():
            of_items = np.isin(self.pairs, pairs[length])
            embedding = Embedding(length, recall)
            buckets = defaultdict(list)
            for i, row in enumerate(embedding.keys(np.array([words for _, words in own])).T):
                for repeat, key in enumerate(row.tolist()):
                    buckets[repeat, key].append(i)
            owners = np.unique([(p, i) for i, (_, words) in enumerate(own) for p in self._pairs(np.array(words))], axis=0)
            self.plans[length] = of_items, embedding, buckets, owners
        self.reach = max(self.plans, default=0)

        def foreign(part: int) -> int:
            return max(2 * self.most_edits(n) // ((n - 1) // part) for n in self.plans)

        parts = range(2, min(self.plans, default=0)) or [1]
        self.part = min(parts, key=lambda x: foreign(x) / x if self.plans else 0)
        self.foreign = foreign(self.part) if self.plans else 0

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        """A number for each two neighbouring words; 0 if no item has one of them."""
        return np.where((words[:-1] > 0) & (words[1:] > 0), words[:-1] * self.base + words[1:], 0)

    def numbers(self, text: str | None) -> np.ndarray:
        found = np.fromiter(map(self.symbols.__getitem__, (text or "").split()), "int64")
        return found[found >= 0]

    def most_edits(self, length: int) -> int:
        return int(self.edit_share * length)

    def _near_items(self, known: np.ndarray) -> np.ndarray:
        """The places around which an item of any length could stand; ``known`` marks pairs of words that items have.

        The pairs of an item's place split into parts of equal length, and one part has no
        more than its share of the foreign pairs. One pass for all lengths looks for
        such parts; places are kept as far from them as the longest item reaches.
        """
        count = np.concatenate([[0], np.cumsum(known, dtype="int32")])
        some = np.flatnonzero(count[self.part:] - count[:-self.part] >= self.part - self.foreign)
        edges = np.zeros(len(known) + 2, "int32")
        np.add.at(edges, np.maximum(some - self.reach, 0), 1)
        np.add.at(edges, np.minimum(some + self.part + self.reach, len(known) + 1), -1)
        return np.flatnonzero(np.cumsum(edges[:-1]) > 0)

    def windows(self, texts: list[np.ndarray]):
        """Windows that could hold an item: (length, text number, first word, words).

        The words are those of the window and, on both sides, twice as many more as
        edits are allowed; outside a text they are ``END``. Windows may reach beyond both
        ends of a text by the number of edits, so one that lacks some of an item's
        words has windows too.

        An edit changes two pairs of neighbouring words at most. Windows with fewer
        pairs from items of their length than that leaves can't pass and are skipped.
        """
        gap = np.full(3 * max(map(self.most_edits, self.plans), default=0), END)
        every = np.concatenate([gap, *(part for x in texts for part in (x, gap))]).astype("int64")
        starts = len(gap) + np.cumsum([0, *(len(x) + len(gap) for x in texts)])
        pairs = self._pairs(every)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        at[self.pairs[at] != pairs] = 0
        near = self._near_items(at > 0)
        at = at[near[:-1]]
        for length, (of_items, *_) in self.plans.items():
            if len(near) < length:
                continue
            most = self.most_edits(length)
            count = np.concatenate([[0], np.cumsum(of_items[at], dtype="int32")])
            enough = count[length - 1:] - count[:len(count) - length + 1] >= length - 1 - 2 * most
            first = near[np.flatnonzero(enough & (near[length - 1:] - near[:len(near) - length + 1] == length - 1))]
            text = np.searchsorted(starts - most, first, "right") - 1
            inside = (text >= 0) & (first + length <= starts[np.minimum(text + 1, len(texts))] - len(gap) + most)
            first, text = first[inside], text[inside]
            if len(first):
                yield length, text, first - starts[text], every[first[:, None] + np.arange(-2 * most, length + 2 * most)]

    def _likely(self, length: int, windows: np.ndarray) -> np.ndarray:
        """The ``windows`` that lack few enough of the different pairs of words that some item has."""
        owners = self.plans[length][-1]
        pairs = np.sort(self._pairs(windows.T).T, axis=1)
        pairs[:, 1:][pairs[:, 1:] == pairs[:, :-1]] = 0
        first, stop = (np.searchsorted(owners[:, 0], pairs, side) for side in ("left", "right"))
        sizes = np.where(pairs > 0, stop - first, 0).ravel()
        at = np.repeat(first.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        window = np.repeat(np.repeat(np.arange(len(pairs)), length - 1), sizes)
        found, count = np.unique(window * len(self.by_length[length]) + owners[at, 1], return_counts=True)
        fewest = np.bincount(owners[:, 1], minlength=len(self.by_length[length])) - 2 * self.most_edits(length)
        window, item = np.divmod(found, len(fewest))
        return np.unique(window[count >= fewest[item]])

    def verify(self, length: int, rows: np.ndarray):
        """(window number, item, edits, first word, words) of passages within the edit limit around windows in an item's bucket.

        ``rows`` are words as from ``windows``; first words are counted from the window's.
        """
        _, embedding, buckets, _ = self.plans[length]
        most = self.most_edits(length)
        # texts that repeat themselves or one another have many windows alike
        rows, same = np.unique(rows, axis=0, return_inverse=True)
        cores = rows[:, 2 * most:2 * most + length]
        likely = np.concatenate([self._likely(length, cores[i:i + 1000]) + i for i in range(0, len(cores), 1000)] or [np.zeros(0, "int64")])
        order = np.argsort(same, kind="stable")
        alike = np.split(order, np.cumsum(np.bincount(same))[:-1]) if len(order) else []
        known, pairs = np.unique(np.array([key for _, key in buckets], "uint64")), set()
        for part in np.split(likely, range(2000, len(likely), 2000)):  # each window has many keys
            keys = embedding.keys(cores[part])
            some = np.isin(keys, known)
            pairs |= {(int(part[w]), i) for repeat, w in np.argwhere(some).tolist() for i in buckets.get((repeat, int(keys[repeat, w])), ())}
        for w, i in sorted(pairs):
            item, words = self.by_length[length][i]
            inside = np.flatnonzero(rows[w] != END)
            if found := nearest_passage(words, rows[w, inside].tolist(), most):
                edits, first, n = found
                for window in alike[w].tolist():
                    yield window, item, edits, first + int(inside[0]) - 2 * most, n


def _matches(docs: DataFrame, finder_of, held_windows: int = 20_000) -> DataFrame:
    def find(batches):
        finder = finder_of()
        waiting, held = defaultdict(list), 0

        def flush():
            best = {}
            for length, parts in waiting.items():
                ids = [x for part in parts for x in part[0]]
                first, rows = np.concatenate([x[1] for x in parts]), np.concatenate([x[2] for x in parts])
                for w, item, edits, start, words in finder.verify(length, rows):
                    key, found = (ids[w], item), (edits, abs(words - length), int(first[w]) + start, words)
                    best[key] = min(best.get(key, found), found)
            waiting.clear()
            columns = zip(*((*k, f, n, e) for k, (e, _, f, n) in best.items())) if best else [()] * 5
            return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "word", "words", "edits"])

        for batch in slices(batches):
            ids = batch.column(0).to_pylist()
            for length, text, first, rows in finder.windows([finder.numbers(x) for x in batch.column(1).to_pylist()]):
                waiting[length].append(([ids[i] for i in text], first, rows))
                held += len(rows)
            if held > held_windows:
                yield flush()
                held = 0
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, MATCH)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, recall: float = 0.99,
                      fewest_words: int = 5, block_items: int = 20_000) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match an item of ``benchmark`` (item_id, text).

    A passage matches if changing, adding or leaving out at most ``edit_share`` of the
    item's number of words turns it into the item; case and punctuation around words don't count. Returns the best
    passage for each document and item: its first word, number of words and edits.

    Items go to the tasks in blocks of ``block_items``, each with its own pass over
    the documents, so tasks hold no more than a block, however large the benchmark.

    Null and empty texts match nothing; items with fewer than ``fewest_words`` words
    are too common to tell and are left out. Rows with equal doc_ids are one
    document. Empty tables give no rows. Other columns are ignored.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                        .filter("text IS NOT NULL").distinct(), "benchmark")
    blocks = max(1, -(-items.count() // block_items))
    found = None
    for block in range(blocks):
        own = [tuple(x) for x in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(sorted(own, key=lambda x: (x[0] is None, x[0] or 0, x[1])))
        part = _matches(docs, lambda sent=sent: Finder(sent.value, edit_share, recall, fewest_words))
        found = part if found is None else found.union(part)
    best = F.min(F.struct("edits", "word", "words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.word", "best.words", "best.edits")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, whatever their doc_id; all columns stay."""
    keyed, key = with_row_key(docs)
    matches = benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark, **options)
    found = materialize(matches.select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return keyed.join(found, key, "left_anti").drop(key)
