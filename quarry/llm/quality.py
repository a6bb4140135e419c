"""Graded quality of documents, learnt from ratings, and selection by it.

Ratings are ordered grades 0, 1, ... A cumulative-link model gives each document one
score from the words and shapes in its text, and ordered thresholds turn it into
the probability of every grade: P(grade > k) = 1 / (1 + exp(threshold[k] - score)).
All grades share the text weights, so rare grades learn from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh32_intdigest

from quarry.llm.files import slices
from quarry.session import materialize

EDGES = ".,;:!?\"'()[]*$%&#|"


class _Buckets(dict):
    """Hash buckets of words by their written form."""

    def __init__(self, buckets: int, limit: int = 300_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, written: str) -> int:
        if len(self) > self.limit:
            self.clear()
        self[written] = found = xxh32_intdigest(written.strip(EDGES).lower().encode("utf-8", "surrogatepass")) % self.buckets
        return found


def shapes(text: str, words: list[str], distinct: int) -> list[str]:
    """Coarse facts on a text as words of their own: shares of capitals, signs and repeated words, and its length."""
    head = len(text) or 1
    capitals, letters = sum(map(str.isupper, words)), sum(map(str.isalpha, words))
    share = {"capitals": capitals / (len(words) or 1), "bare": letters / (len(words) or 1), "distinct": distinct / (len(words) or 1),
             "lines": min(1.0, 20 * text.count("\n") / head), "bars": min(1.0, 20 * text.count("|") / head)}
    return [f"\0{name} {round(10 * x)}" for name, x in share.items()] + [f"\0length {len(words).bit_length()}"]


def features(text: str | None, buckets: _Buckets) -> np.ndarray:
    """The buckets of a text's distinct words, their beginnings, and shapes.

    Beginnings of four letters stand for words that are rated alike in all their endings.
    """
    words = (text or "").split()
    distinct = set(words)
    found = set(map(buckets.__getitem__, distinct))
    found.update(map(buckets.__getitem__, {f"\1{x[:4]}" for x in distinct}))
    found.update(map(buckets.__getitem__, shapes(text or "", words, len(distinct))))
    return np.fromiter(found, "int32", len(found))


@dataclass(frozen=True)
class GradeModel:
    """Text weights and thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    #: Number of ratings it has learned from.
    ratings: int = 0

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, buckets: int, epochs: int = 12, rate: float = 0.3,
        shrink: float = 1e-4, fade: float = 1e-3, fewest_documents: int = 10, seed: int = 0) -> GradeModel:
    """Fit weights and thresholds by maximum likelihood, in batches with a rate for each weight.

    Weights only lower a score, so a long text can't outweigh what speaks against it.
    ``fade`` takes weights to 0 that have little to say; buckets with fewer than
    ``fewest_documents`` documents get none.
    """
    top = int(grades.max(initial=1))
    flat = np.concatenate([*rows, np.zeros(0, "int32")])
    known = np.flatnonzero(np.bincount(flat, minlength=buckets) >= fewest_documents)
    place = np.full(buckets, -1)
    place[known] = np.arange(len(known))
    rows = [x[x >= 0] for x in (place[row] for row in rows)]
    sizes = np.fromiter(map(len, rows), "int64", len(rows))
    above = np.array([np.clip((grades > k).mean() if len(grades) else 0.5, 0.01, 0.99) for k in range(top)])
    thresholds = np.maximum.accumulate(np.log(1 / above - 1)) + 1e-3 * np.arange(top)
    weights, seen, moved = np.zeros(len(known)), np.full(len(known), 1e-2), np.full(top, 1e-2)
    random = np.random.default_rng(seed)
    for _ in range(epochs if len(rows) else 0):
        for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // 64)):
            flat, row = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes[batch])
            score, grade = np.bincount(row, weights[flat], len(batch)), grades[batch]
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grade + k], -30, 30))) for k in (1, 0))
            likely = np.maximum(upper - lower, 1e-9)
            slope = np.bincount(flat, (1 - upper - lower)[row], len(known)) / len(batch) + shrink * weights
            seen += slope ** 2
            weights = np.minimum(weights - rate * (slope - fade) / np.sqrt(seen), 0)
            shift = np.zeros(top + 2)
            np.add.at(shift, grade + 1, -upper * (1 - upper) / likely)
            np.add.at(shift, grade, lower * (1 - lower) / likely)
            shift = shift[1:-1] / len(batch)
            moved += shift ** 2
            thresholds = np.maximum.accumulate(thresholds - rate * shift / np.sqrt(moved))
    every = np.zeros(buckets, "float32")
    every[known] = weights
    return GradeModel(every, thresholds, len(grades))


def train(docs: DataFrame, ratings: DataFrame, most_rated: int = 12_000, buckets: int = 2 ** 18) -> GradeModel:
    """Learn from ``ratings`` (doc_id, grade) of documents in ``docs`` (doc_id, text).

    At most ``most_rated`` ratings are used, chosen by a hash of the doc_id; their
    documents' features are gathered on the driver, a few kilobytes each at most
    for usual texts. Rows without a grade and ratings of unknown documents don't
    count. Without any rating every document gets the same score.
    """
    def extract(batches):
        known = _Buckets(buckets)
        for batch in slices(batches):
            found = [features(x, known) for x in batch.column(1).to_pylist()]
            yield pa.record_batch({"grade": batch.column(0), "features": pa.array(found, pa.list_(pa.int32()))})

    chosen = materialize(ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).dropna()
                         .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most_rated), "ratings")
    sample = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
              .select("grade", "text").mapInArrow(extract, "grade int, features array<int>").toArrow())
    rows = sample.column("features").combine_chunks()
    rows = np.split(rows.flatten().to_numpy(), rows.value_lengths().to_numpy().cumsum()[:-1]) if len(rows) else []
    order = sorted(range(len(rows)), key=lambda i: rows[i].tobytes())
    return fit([np.sort(rows[i]) for i in order], sample.column("grade").to_numpy()[order], buckets)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability``, the probability of the highest grade.

    All rows and columns stay; columns of these names are replaced. A null text is
    graded like an empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(StructType([StructField("expected_grade", DoubleType()), StructField("top_probability", DoubleType())]))
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = sent.value, _Buckets(len(sent.value.weights))
        for text in texts:
            tails = model.tails(np.array([model.weights[features(x, known)].sum(dtype="float64") for x in text]))
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]})

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("expected_grade", "top_probability")]
    return (docs.select(*others, predict(F.col("text").cast("string")).alias("graded__"))
            .select(*others, "graded__.expected_grade", "graded__.top_probability"))


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from ``labels`` (doc_id, quality, toxic): 0 for toxic, 1 for poor, 2 for good documents."""
    return labels.select("doc_id", F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, 2).when(F.col("quality") == 0, 1).alias("grade"))


def select_good(docs: DataFrame, ratings: DataFrame, least_probability: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose probability of the highest grade is ``least_probability`` or more, with both figures.

    Raises a ValueError if there are documents but no rating of any of them, as there
    is nothing to learn from then.
    """
    model = train(docs, ratings)
    if not model.ratings and not docs.isEmpty():
        raise ValueError("no document has a rating, so good ones can't be told")
    return grade(docs, model).filter(F.col("top_probability") >= least_probability)
