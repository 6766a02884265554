"""Linking rows: similar word sets, and groups of everything that is linked by any chain."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.sources.intermediate import stored

#: Blocks of more sets are compared part by part, so that no task holds more than two parts.
PART = 4000
#: Columns that the words of two parts are counted in, and how many sets are compared with all others at once.
COLUMNS = 512
STRIP = 256


def similar_sets(sets: DataFrame, spanning: bool = False) -> DataFrame:
    """Pairs ``a < b`` of ``sets`` in the same ``block`` whose words overlap by 0.8 of their union or more.

    ``sets`` has a unique ``set_id``, a ``block`` and the distinct ``words``; sets without words are in no pair.
    Words are told apart by 64-bit hashes.  All sets of a block are compared where they lie
    together, so only they and the pairs found are shuffled, never pairs that might be alike.

    With ``spanning``, the sets that any chain of such pairs connects within a comparison are returned as pairs of
    one of them with every other: the groups are the same, with fewer pairs than sets, however many sets are alike.
    """
    hashed = sets.where(F.size("words") > 0).select("set_id", "block", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    # At most one row for every PART sets.
    large = sets.groupBy("block").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    dealt = hashed.join(F.broadcast(large), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    met = met.select("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "set_id", "words")
    return met.groupBy("block", "i", "j").applyInArrow(lambda cell: _alike(cell, spanning), "a string, b string")


def _alike(cell: pa.Table, spanning: bool) -> pa.Table:
    """The similar pairs within one part of a block, or between two."""
    cell = cell.sort_by([("part", "ascending"), ("set_id", "ascending")])
    lists, part = cell["words"].combine_chunks(), cell["part"].to_numpy()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    n, ends = len(sizes), np.cumsum(sizes)
    within = part[0] == part[-1]
    if n < 2 or (within and cell["i"][0] != cell["j"][0]):
        return pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string())})
    _, words, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Frequent words have a column each and the others share the rest, so a product of two rows is never below the number of common words.
    rank = np.empty(len(uses), np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    column = np.where(rank < COLUMNS // 2, rank, COLUMNS // 2 + rank % (COLUMNS // 2))[words]
    counts = np.bincount(np.repeat(np.arange(n), sizes) * COLUMNS + column, minlength=n * COLUMNS).reshape(n, COLUMNS).astype(np.float32)

    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which of the pairs of rows ``x`` and ``y`` really are."""
        found = [np.zeros(0, bool)]
        for at in range(0, len(x), 10_000):
            sides = []
            for rows in (x[at : at + 10_000], y[at : at + 10_000]):
                long = sizes[rows]
                place = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
                sides.append(np.repeat(np.arange(len(rows)), long) * len(uses) + words[np.repeat(ends[rows] - long, long) + place])
            common = np.bincount(np.intersect1d(*sides, assume_unique=True) // len(uses), minlength=len(rows))
            found.append(9 * common >= 4 * (sizes[x[at : at + 10_000]] + sizes[rows]))
        return np.concatenate(found)

    group, pairs = np.arange(n), []
    last = n if within else int(np.searchsorted(part, part[-1]))
    for at in range(0, last, STRIP):
        left = np.arange(at, min(at + STRIP, last))
        right = np.arange(at if within else last, n)
        possible = 9 * (counts[left] @ counts[right].T) >= 4 * (sizes[left][:, None] + sizes[right])
        if within:
            possible &= left[:, None] < right
        if not spanning:
            x, y = np.nonzero(possible)
            real = alike(left[x], right[y])
            pairs += zip(left[x[real]].tolist(), right[y[real]].tolist())
            continue
        # One pair for every set at a time: most others are connected by then.
        while True:
            possible &= group[left][:, None] != group[right]
            y = np.flatnonzero(possible.any(0))
            if not len(y):
                break
            x = possible[:, y].argmax(0)
            possible[x, y] = False
            real = alike(left[x], right[y])
            for a, b in zip(left[x[real]].tolist(), right[y[real]].tolist()):
                if group[a] != group[b]:
                    group[group == group[b]] = group[a]
    if spanning:
        _, first, of = np.unique(group, return_index=True, return_inverse=True)
        pairs = [(a, b) for b, a in enumerate(first[of].tolist()) if a != b]
    ids = cell["set_id"].to_pylist()
    ordered = [sorted((ids[a], ids[b])) for a, b in pairs]
    return pa.table({"a": pa.array([a for a, _ in ordered], pa.string()), "b": pa.array([b for _, b in ordered], pa.string())})


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, leader)`` for every node of ``links`` (``a``, ``b``): the smallest node that a chain of links leads to.

    Each pass hangs the neighbours of every node on the smallest of them,
    first the larger neighbours, then the smaller, until the links stay
    as they are.  Paths shorten to a fraction with every pass.
    """

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        if larger:
            hung = both.where("b > a").join(smallest, "a").select(F.col("low").alias("a"), "b")
        else:
            smaller = both.where("b < a").join(smallest, "a").select(F.col("low").alias("a"), "b")
            hung = smaller.unionByName(smallest.select(F.col("low").alias("a"), F.col("a").alias("b")))
        return hung.where("a < b").distinct()

    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = stored(links.where("a is not null and b is not null"), "links")
    alone = links.where("a = b").select("a")
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    own, before = alone, None
    while before != (now := state(links)):
        before = now
        links = stored(hang(hang(links, larger=True), larger=False), "links")
    own = own.unionByName(links.select("a")).distinct().join(links.select(F.col("b").alias("a")), "a", "left_anti")
    return links.select(F.col("b").alias("node"), F.col("a").alias("leader")).unionByName(own.select(F.col("a").alias("node"), F.col("a").alias("leader")))
