"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over
hashed letter trigrams tells the languages with a 1 from those with a 0.  A
text gets the language whose codeword costs least against the classifiers'
answers, each weighted by how well its two sides can be told apart, so a few wrong
bits are corrected by the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.llm import words
from advertflow.llm.store import stored

BUCKETS = 1 << 13
MOST_BITS = 63
UNKNOWN = "und"
_LETTERS = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams over the whole of each text; all but letters counts as a blank."""
    data, bounds = words.text_bytes(texts)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        for at in range(a, b, words.SLICE):
            x = _LETTERS[data[at : min(b, at + words.SLICE + 2)]]
            grams = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761) >> np.uint32(19)
            counts[i] += np.bincount(grams, minlength=BUCKETS)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: all ways to split few languages in two, else random splits."""
    if languages <= 6:
        columns = [[1 if c >> i & 1 else -1 for i in range(languages)] for c in range(1, 2 ** (languages - 1))]
        return np.array(columns or [[1] * languages]).T
    return np.where(np.random.default_rng(11).random((languages, MOST_BITS)) < 0.5, -1, 1)


class LanguageModel:
    """Classifier weights by bit and bucket, bit weights and codewords, from trigram counts by language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        if not languages:
            return
        self.codes = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        sides = [np.stack([share[c == s].mean(0) if (c == s).any() else share.mean(0) for s in (1, -1)]) for c in self.codes.T]
        self.weights = np.stack([np.log(a / b) for a, b in sides], 1).astype(np.float32)
        apart = np.array([((a - b) * np.log(a / b)).sum() for a, b in sides])
        self.bit_weights = apart / max(apart.sum(), 1e-9)

    def decode(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index and its share of the likelihood over all codewords."""
        answers = np.clip(counts @ self.weights, -30, 30)
        losses = np.stack([np.log1p(np.exp(-answers * code)) @ self.bit_weights for code in self.codes], 1)
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), 1 / odds.sum(1)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learns from every row of ``docs`` (``text``, ``lang``) that has both; only sums by language reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                counts, langs = trigram_counts(part["text"]), np.array(part["lang"].to_pylist(), object)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(0, dtype=np.float64)
        rows = [(lang, b, float(n)) for lang, s in sums.items() for b, n in enumerate(s) if n]
        for at in range(0, len(rows), 50_000):
            columns = list(zip(*rows[at : at + 50_000]))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1], pa.int32()), pa.array(columns[2])], ["lang", "bucket", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sums = known.mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = stored(sums, "trigrams").toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object)) if len(rows) else [], rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, sure: float = 0.7) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` (in place of any it has by these names), judged by ``text`` alone.

    ``score`` is the chosen language's share among all codewords, from 0 to 1;
    below ``sure`` the text is ``ambiguous``.  A text that is null or has no letter is
    ``und`` with score 0, as is every text when no language was learned.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [np.zeros(0, object)], [np.zeros(0)]
            for at in range(0, len(texts) if model.languages else 0, 500):
                best, score = model.decode(trigram_counts(pa.array(texts[at : at + 500], pa.large_string())))
                langs.append(np.array(model.languages, object)[best])
                scores.append(score)
            if not model.languages:
                langs, scores = [np.full(len(texts), UNKNOWN, object)], [np.zeros(len(texts))]
            yield pd.DataFrame({"lang": np.concatenate(langs), "score": np.concatenate(scores)})

    kept = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")])
    found = kept.select(F.struct("*").alias("doc"), F.pandas_udf(predict, "lang string, score double")("text").alias("found"))
    lettered = F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
    lang, score = F.when(lettered, F.col("found.lang")).otherwise(UNKNOWN), F.when(lettered, F.col("found.score")).otherwise(0.0)
    return found.select("doc.*", lang.alias("lang_pred"), score.alias("score")).withColumn("ambiguous", F.col("score") < sure)
