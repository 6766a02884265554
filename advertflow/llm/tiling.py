"""Finding benchmark passages in documents by greedy string tiling.

A benchmark item counts as leaked into a document when enough of its words are
covered by passages that both share, in whatever order the document has them.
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

LEAST_MATCH = 5
COVERED = 0.5
#: The filter that spares the join seeds of no item has this many bits, however large the benchmark is.
FILTER_BITS = 1 << 26


def tile(item_at: np.ndarray, doc_at: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiles ``(place in item, place in document, words)``, longest first.

    The arguments pair the places where runs of ``least`` words have equal
    hashes.  Runs that follow one another on both sides join to longer
    matches; the longest one (the first in the item, then in the document) is
    marked, and matches are sought again among the words not yet marked.
    """
    found = []
    order = np.lexsort((item_at, doc_at - item_at))
    i, d = item_at[order], doc_at[order]
    while len(i):
        starts = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(d) != 1)])
        lengths = np.diff(starts, append=len(i)) + least - 1
        best = min(np.flatnonzero(lengths == lengths.max()), key=lambda r: (i[starts[r]], d[starts[r]]))
        a, b, n = int(i[starts[best]]), int(d[starts[best]]), int(lengths[best])
        found.append((a, b, n))
        free = ((i + least <= a) | (i >= a + n)) & ((d + least <= b) | (d >= b + n))
        i, d = i[free], d[free]
    return found


def _seeds(key: str, least: int, bits: np.ndarray | None = None):
    """Maps texts to their runs of ``least`` words that pass the filter ``bits``: key, text name, place, seed."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                hashes, bounds = words.hash_words(part["text"], words.PUNCTUATED)
                runs = words.hash_runs(hashes, least)
                own = np.repeat(np.arange(len(part)), np.diff(bounds))[: len(runs)]
                good = np.arange(len(runs)) + least <= bounds[own + 1]
                if bits is not None:
                    good &= (bits[(runs >> np.uint64(6)) % np.uint64(len(bits))] >> (runs & np.uint64(63))) & np.uint64(1) == 1
                chosen = np.flatnonzero(good)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
                names = words.mix(sums[bounds[1:]] - sums[bounds[:-1]])
                columns = [part[key].take(pa.array(own[chosen])), names[own[chosen]].view(np.int64), chosen - bounds[own[chosen]], runs[chosen].view(np.int64), np.diff(bounds)[own[chosen]]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [key, "name", "place", "seed", "length"])

    return read


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH, covered: float = COVERED) -> DataFrame:
    """Pairs of documents and benchmark items they hold: ``doc_id``, ``item_id``, ``item_words``, ``matched_words``, ``coverage``.

    Tiles of at least ``least`` words must cover the share ``covered`` of the
    item's words.  Words are runs of letters and digits, A-Z lower-cased.  Null and empty texts
    and items of fewer than ``least`` words match nothing; repeated rows are
    reported once; further columns are ignored.
    """
    schema = lambda key: f"{key} bigint, name bigint, place bigint, seed bigint, length bigint"
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    items = stored(items.mapInArrow(_seeds("item_id", least), schema("item_id")), "benchmark-seeds").distinct()
    size = FILTER_BITS // 64
    word = F.pmod(F.shiftrightunsigned("seed", 6), F.lit(size)).alias("word")
    marks = items.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(size, np.uint64)
    bits[marks["word"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _seeds("doc_id", least, shared.value)(batches)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = stored(texts.mapInArrow(read, schema("doc_id")), "document-seeds").distinct()
    items = items.select("item_id", F.col("name").alias("item"), F.col("place").alias("item_at"), F.col("length").alias("item_words"), "seed")
    pairs = found.select("doc_id", "name", F.col("place").alias("doc_at"), "seed").join(items, "seed")

    def cover(pair: pd.DataFrame) -> pd.DataFrame:
        first = pair.iloc[:1]
        matched = sum(n for _, _, n in tile(pair["item_at"].to_numpy(), pair["doc_at"].to_numpy(), least))
        return first[["doc_id", "item_id", "item_words"]].assign(matched_words=matched)

    tiled = pairs.groupBy("doc_id", "name", "item_id", "item").applyInPandas(cover, "doc_id bigint, item_id bigint, item_words bigint, matched_words bigint")
    return tiled.withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= covered).distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH, covered: float = COVERED) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null ``doc_id`` stay."""
    leaked = stored(leaked_items(docs, benchmark, least, covered).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
