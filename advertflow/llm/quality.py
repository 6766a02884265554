"""Text quality scores from an additive model of lookup tables.

The model is a generalised additive model with pairwise interactions: every
text feature, and a few pairs of features, has a table of values by bin.  The tables are
learned by cyclic boosting: round after round, each table in turn gets a small
step of a shallow tree fitted to what the model still gets wrong.  A score is the sum of one
entry per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.llm import words
from advertflow.llm.store import stored

SAMPLE = 20_000
BINS = 32
PAIRS = 6
ROUNDS = 150
RATE = 0.1

_CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "stop": ".,;:?'\"()-",
    "shout": "!",
    "bar": "|",
    "mark": "#$%&*+/<=>@[\\]^_`{}~",
    "line": "\n",
}
FEATURES = ["words", "word_length", *_CLASSES, "high", "distinct_words", "distinct_runs", "distinct_lines"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, measured on the whole text; an empty or null text has zeros."""
    data, bounds = words.text_bytes(texts)
    hashes, cuts = words.hash_words(texts)
    runs = words.hash_runs(hashes, 3)
    member = np.zeros((256, len(_CLASSES) + 1))
    for k, letters in enumerate(_CLASSES.values()):
        member[[ord(c) for c in letters], k] = 1
    member[128:, -1] = 1
    found = np.zeros((len(texts), len(FEATURES)))
    for i in range(len(texts)):
        part, n = data[bounds[i] : bounds[i + 1]], int(cuts[i + 1] - cuts[i])
        if n:
            lines = part.tobytes().split(b"\n")
            of_runs = runs[cuts[i] : cuts[i + 1] - 2]
            distinct = [len(np.unique(hashes[cuts[i] : cuts[i + 1]])) / n, len(np.unique(of_runs)) / len(of_runs) if n > 2 else 1.0, len(set(lines)) / len(lines)]
            found[i] = [np.log(n), len(part) / n, *(np.bincount(part, minlength=256) @ member / len(part)), *distinct]
    return found


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step values by bin of a tree of ``depth`` cuts a branch, for gradient and curvature sums by bin."""
    value = np.full(len(g), g.sum() / (h.sum() + 1))
    if depth and len(g) > 1:
        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            value = np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return value


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Step values of the best tree that cuts both features once, and its gain."""
    gc, hc = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (g, h))
    parts = lambda c: (c, c[:, -1:] - c, c[-1:] - c, c[-1, -1] - c[:, -1:] - c[-1:] + c)
    steps = [a / (b + 1) for a, b in zip(parts(gc), parts(hc))]
    gain = sum(a * s for a, s in zip(parts(gc), steps))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    value = np.empty_like(g)
    value[:i, :j], value[:i, j:], value[i:, :j], value[i:, j:] = (s[i, j] for s in steps)
    return value, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges by feature, a lookup table by feature and by chosen pair of features, and a constant."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    constant: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)], 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.constant + sum(t[b[:, i]] for i, t in enumerate(self.tables))
        total = total + sum(t[b[:, i], b[:, j]] for (i, j), t in zip(self.pairs, self.pair_tables))
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS, rate: float = RATE) -> AdditiveModel:
    """The model for features ``x`` and labels ``y`` (0 or 1); without labels every score is 0.5."""
    n = x.shape[1]
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], [], [], float(np.log(share / (1 - share))))
    if not len(y):
        return model
    b, total = model.bins(x), np.full(len(y), model.constant)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*sums(b[:, i], len(table)))
            table += step
            total += step[b[:, i]]
    shape = lambda i, j: (len(model.tables[i]), len(model.tables[j]))
    flat = {(i, j): b[:, i] * shape(i, j)[1] + b[:, j] for i, j in combinations(range(n), 2)}
    grid = lambda p: _quadrants(*(s.reshape(shape(*p)) for s in sums(flat[p], int(np.prod(shape(*p))))))
    model.pairs = sorted(flat, key=lambda p: -grid(p)[1])[:pairs]
    model.pair_tables = [np.zeros(shape(*p)) for p in model.pairs]
    for _ in range(rounds // 3):
        for p, table in zip(model.pairs, model.pair_tables):
            step = rate * grid(p)[0]
            table += step
            total += step.ravel()[flat[p]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fits the model to at most ``sample`` labelled documents, those with the lowest hashes of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality``; null labels are left out and
    contradicting ones count by their majority.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.round(F.avg("quality")).cast("double").alias("quality"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "quality-labels")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part["quality"], pa.array(list(text_features(part["text"])), pa.list_(pa.float64()))], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text").mapInArrow(read, "quality double, x array<double>").toPandas()
    return fit(np.array(rows["x"].tolist()).reshape(-1, len(FEATURES)), rows["quality"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The score of ``text``, from 0 to 1: how likely it is of good quality.  Null is scored as an empty text."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [model.scores(text_features(pa.array(texts[at : at + 500], pa.large_string()))) for at in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return F.pandas_udf(score, "double")(text)
