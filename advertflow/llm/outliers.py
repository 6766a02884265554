"""Quality rules learned from the corpus: documents unlike the others of their language and source.

Every document has four statistics (word length, symbols, repeated lines and
repeated passages).  Robust estimates of their centre and covariance are made
for each language and source, and documents at too large a Mahalanobis distance
are rejected.  The estimates are those of the minimum covariance determinant:
they come from the three quarters of the documents that lie closest together,
so that bad documents cannot pull them over.

All documents count.  They are first summed up in the cells of a fixed grid over the four
statistics, each with its exact count, sums and products.  The number of
cells does not grow with the corpus, so one task can search the cells of even
the largest source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.llm import words
from advertflow.llm.store import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5
#: Share of the documents that the estimates come from.
CORE = 0.75
#: A share of about 1 in 100,000 normally distributed vectors lies beyond this squared distance.
CUTOFF = 28.5
#: Every estimate counts the one of the wider group (the language, or all documents) as so many documents.
LEAN = 30
#: Statistics are told apart in steps of this size, up to ``LEVELS`` of them; smaller spreads count as this one.
STEP = np.array([0.04, 0.08, 0.05, 0.05])
LEVELS = 24
ORIGIN = np.array([1.1, 0.0, 0.0, 0.0])
_MARKS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _repeated(runs: np.ndarray) -> int:
    """Words that lie in a window found twice or more, for the hashes of a text's windows in order."""
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(runs) + WINDOW, np.int64)
    found = order[np.append(same, False) | np.insert(same, 0, False)]
    np.add.at(twice, found, 1)
    np.add.at(twice, found + WINDOW, -1)
    return int((np.cumsum(twice) > 0).sum())


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text, counted over the whole text; an empty or null text has zeros."""
    data, bounds = words.text_bytes(texts)
    hashes, cuts = words.hash_words(texts, codes=words.CASED)
    runs = words.hash_runs(hashes, WINDOW)
    found = np.zeros((len(texts), len(COUNTS)), np.int64)
    for i in range(len(texts)):
        part, n = data[bounds[i] : bounds[i + 1]], int(cuts[i + 1] - cuts[i])
        if not len(part):
            continue
        letters = (part & 0xC0 != 0x80) & (part != 0x20) & ((part < 0x09) | (part > 0x0D))
        lines = [line for line in part.tobytes().split(b"\n") if line.strip()]
        repeated = _repeated(runs[cuts[i] : cuts[i + 1] - WINDOW + 1]) if n > WINDOW else 0
        found[i] = n, letters.sum(), _MARKS[part].sum(), len(lines) - len(set(lines)), repeated
    return found


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of every document, with its ``COUNTS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                counts = [pa.array(c) for c in text_counts(part["text"]).T]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], part["source"], *counts], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _statistics() -> list:
    """The four statistics from the counts; short texts are drawn towards a usual one, as a few words say little."""
    size = F.col("n_words") + 50
    return [
        F.log((F.col("word_chars") + 250) / size),
        F.log1p(5 * F.col("n_symbols") / size),
        10 * F.col("n_dup_lines") / size,
        F.col("n_repeat_words") / size,
    ]


def core_estimate(n: np.ndarray, total: np.ndarray, products: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the closest ``CORE`` of the documents in the given cells.

    A cell has ``n`` documents, their ``total`` and summed ``products``.
    ``centre`` and ``spread`` are those of the wider group.  From several
    starts, the nearest cells are taken and estimated anew until the
    determinant stops falling; the smallest one wins.
    """
    at, width = total / n[:, None], len(centre)
    floor = np.diag(STEP**2)

    def estimate(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        m = n[chosen].sum() + LEAN
        mean = (total[chosen].sum(0) + LEAN * centre) / m
        outer = products[chosen].sum(0) + LEAN * (spread + np.outer(centre, centre))
        return mean, outer / m - np.outer(mean, mean)

    def nearest(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
        gap = at - mean
        order = np.argsort(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov + floor), gap), kind="stable")
        return order[: np.searchsorted(np.cumsum(n[order]), CORE * n.sum()) + 1]

    order = np.argsort(at, axis=0, kind="stable")
    median = np.array([at[o[np.searchsorted(np.cumsum(n[o]), n.sum() / 2)], k] for k, o in enumerate(order.T)])
    starts = [centre, median, at[np.argmax(n)]]
    best, least = None, np.inf
    for start in starts:
        mean, cov, last = start, spread, np.inf
        while True:
            mean, cov = estimate(nearest(mean, cov))
            det = np.linalg.slogdet(cov + floor)[1]
            if det >= last - 1e-9:
                break
            last = det
        if last < least:
            best, least = (mean, cov), last
    # The closest part of a normal distribution spreads less than the whole by this factor in four dimensions.
    return best[0], best[1] / 0.6728


def _estimates(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``centre`` and ``spread`` of every group of ``keys``.

    ``cells`` come with the ``centre`` and ``spread`` of the wider group that they lie in.
    """
    d = len(STEP)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sums, first = np.stack(group["sums"]), group.iloc[0]
        spread = np.array(first["spread"]).reshape(d, d)
        mean, cov = core_estimate(group["n"].to_numpy(float), sums[:, :d], sums[:, d:].reshape(-1, d, d), np.array(first["centre"]), spread)
        return pd.DataFrame({**{k: [first[k]] for k in keys}, "centre": [mean.tolist()], "spread": [cov.ravel().tolist()]})

    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(d + d * d)])
    groups = cells.groupBy(*keys, "cell", "centre", "spread").agg(F.sum("n").alias("n"), sums.alias("sums"))
    schema = ", ".join([*(f"{k} string" for k in keys), "centre array<double>", "spread array<double>"])
    return stored(groups.groupBy(*keys).applyInPandas(search, schema), "outlier-estimates")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's ``COUNTS``, ``base_failed``, its squared ``distance`` from its group's centre, and ``kept``.

    Documents of under ten words, or with more than a fifth of their words in
    repeated passages, fail the base rules and do not shape the estimates.
    Others are kept up to a squared distance of ``CUTOFF``.  Null languages and
    sources are groups like any other, and a group of a few documents is judged much
    like its whole language.  Other columns of ``docs`` are left out; an
    empty table gives an empty result.
    """
    d = len(STEP)
    x = F.array(*_statistics())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(with_counts(docs).withColumn("base_failed", failed), "document-counts").withColumn("x", x)
    place = F.array(*[F.least(F.greatest(F.floor((F.col("x")[i] - o) / s), F.lit(0)), F.lit(LEVELS)) for i, (o, s) in enumerate(zip(ORIGIN.tolist(), STEP.tolist()))])
    moments = [F.sum(F.col("x")[i]) for i in range(d)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(d)]
    cells = stored(counted.where(~F.col("base_failed")).groupBy("lang", "source", place.alias("cell")).agg(F.count("*").alias("n"), F.array(*moments).alias("sums")), "outlier-cells")

    wide = np.array([np.log(5.0), 0, 0, 0]), np.diag(STEP**2)
    known = lambda centre, spread: cells.withColumns({"centre": F.array(*map(F.lit, centre)), "spread": F.array(*map(F.lit, spread))})
    overall = _estimates(known(wide[0].tolist(), wide[1].ravel().tolist()), []).first()
    if overall is None:
        overall = {"centre": wide[0].tolist(), "spread": wide[1].ravel().tolist()}
    languages = _estimates(known(overall["centre"], overall["spread"]), ["lang"]).withColumnRenamed("lang", "group_lang")
    estimates = _estimates(cells.join(languages, F.col("lang").eqNullSafe(F.col("group_lang"))), ["lang", "source"])

    def invert(spreads: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in spreads:
            yield part.map(lambda s: np.linalg.inv(np.reshape(s, (d, d)) + np.diag(STEP**2)).ravel().tolist())

    group = estimates.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), "centre", F.pandas_udf(invert, "array<double>")("spread").alias("weights"))
    judged = counted.join(group, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left")
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    distance = sum(gap[i] * gap[j] * F.col("weights")[i * d + j] for i in range(d) for j in range(d))
    judged = judged.withColumn("distance", distance)
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return judged.select("doc_id", "lang", "source", *COUNTS, "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"))
