"""Tree of the beginnings that conversations share, to store and train on them once.

Every distinct sequence of first turns is a node.  The tree is built as a burst
trie.  Conversations wait as suffixes in containers, one for each head and next turn, where a
head is a node known to have much below it.  A container with too many turns
bursts: the turns that all its suffixes share become a new head, and the rest goes to
containers by the next turn.  The remaining containers are sorted and swept once, which gives
their nodes; the heads' figures are then summed up from the bottom.

Turns are known by digests of 16 bytes, so no text is moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.llm import streams
from advertflow.llm.store import stored

#: A container with more turns than this bursts.
LIMIT = 4096
#: Bytes of a turn's digest.
SIZE = 16
#: Ids are joined to texts in ranges of this many, so that no long list of them is ever in one row.
IDS = 4096
NONE = hashlib.sha256().hexdigest()

_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, head string"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's turns as one ``path`` of digests and their ``words``; equal paths are joined, a range of ids at a time."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").cast("long"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join("turns.digest", ""))
    ids = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")))
    return whole.groupBy(path.alias("path"), F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"), ids.alias("ids"), F.first("turns.words").alias("words")
    )


def _start(path: Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * SIZE).cast("int"))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // SIZE
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[: mid * SIZE] == b[: mid * SIZE] else (low, mid - 1)
    return low


def _swept(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of sorted containers, every one after its parent's smallest id is known.

    A container's first node names the head it hangs on.  Conversations that end at a head give a row without ``n_children``.
    """
    nodes: list[dict] = []
    last, depth = b"", 0

    def close(keep: int) -> Iterator[tuple]:
        while len(nodes) > keep:
            node = nodes.pop()
            leaves, saved = node["leaves"] or 1, node["saved"] + (node["n"] - 1) * node["words"]
            for below in node["below"]:
                yield (*below[:2], node["low"], *below[2:], None)
            found = node["low"], depth + len(nodes) + 1, node["n"], node["children"], leaves, saved, node["ends"]
            if nodes:
                parent = nodes[-1]
                parent["below"].append(found)
                parent["low"] = node["low"] if parent["low"] is None else min(parent["low"], node["low"])
                parent["n"], parent["children"] = parent["n"] + node["n"], parent["children"] + 1
                parent["leaves"], parent["saved"] = parent["leaves"] + leaves, parent["saved"] + saved
            else:
                yield (*found[:2], None, *found[2:], hashlib.md5(last[: depth * SIZE]).hexdigest())

    for path, same in groupby(rows, key=lambda r: r[0]):
        n, low, digest, mark = 0, None, hashlib.sha256(), ""
        for _, _, head, count, smallest, ids, words in same:
            digest.update((mark + ids).encode())
            n, low, mark = n + count, smallest if low is None else min(low, smallest), ","
        yield from close(max(0, _shared(last, path) - depth))
        last, depth = path, head
        if len(path) == head * SIZE:
            yield low, head, None, n, None, 0, 0, digest.hexdigest(), hashlib.md5(path).hexdigest()
            continue
        for count in words[head + len(nodes) :]:
            nodes.append({"low": None, "n": 0, "children": 0, "leaves": 0, "saved": 0, "words": count, "ends": NONE, "below": []})
        nodes[-1].update(low=low, n=n, ends=digest.hexdigest())
    yield from close(0)


def _head_nodes(heads: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes from each of ``heads`` up to the head before it, summed up from the ``nodes`` that hang on it."""
    sums = nodes.where("head is not null").groupBy(F.col("head").alias("own")).agg(
        F.min("conv_id").alias("low"),
        F.sum("n_convs").alias("n_convs"),
        F.count("n_children").alias("children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.sum("saved_tokens").alias("below"),
        F.max(F.when(F.col("n_children").isNull(), F.col("ends_sha256"))).alias("ends"),
    )

    def add_up(words: pd.Series, n: pd.Series, below: pd.Series) -> pd.Series:
        return pd.Series([(b + np.cumsum(np.asarray(w, np.int64)[::-1] * (k - 1))[::-1]).tolist() for w, k, b in zip(words, n, below)])

    saved = F.pandas_udf(add_up, "array<long>")("words", "n_convs", "below")
    chain = heads.join(sums, "own").withColumn("saved", saved).select("*", F.posexplode("saved").alias("place", "saved_tokens"))
    top, end = F.col("place") == 0, F.col("place") == F.size("saved") - 1
    return chain.select(
        F.col("low").alias("conv_id"),
        (F.col("depth") - F.size("saved") + 1 + F.col("place")).cast("long").alias("depth"),
        F.when(~top, F.col("low")).alias("parent_conv_id"),
        "n_convs",
        F.when(end, F.col("children")).otherwise(1).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.when(end, F.coalesce("ends", F.lit(NONE))).otherwise(NONE).alias("ends_sha256"),
        F.when(top, F.col("head")).alias("head"),
        F.when(end, F.col("own")).alias("own"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = LIMIT) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may list ids that have no turns.  A node is the first
    ``depth`` turns of ``conv_id``, the smallest of its ``n_convs`` conversations; its parent
    is one turn less of ``parent_conv_id`` (null for the root, which has no turns).  ``n_children`` and
    ``n_leaves`` count the nodes next to it and the childless ones at or below it.
    ``saved_tokens`` are the words at or below it that need not be stored again.  ``ends_sha256`` is the checksum of
    the ids, in order and joined by commas, of the conversations that end here.

    Turns are ordered by ``turn``, null first, then by role and content; null roles and texts
    count as empty.  Rows without ``conv_id`` and other columns are left out.  Without
    conversations there are no nodes.  The digests of one conversation's turns must fit in a task.
    """
    spark = turns.sparkSession
    waiting = stored(_paths(turns, conversations), "conversation-paths").withColumn("head", F.lit(0))
    root = (hashlib.md5().hexdigest(), None, 0, [0])
    levels = [spark.createDataFrame([root], "own string, head string, depth int, words array<int>")]
    settled = []
    while True:
        waiting = waiting.withColumn("key", F.md5(_start(F.col("path"), F.col("head") + 1)))
        longer = F.length("path") / SIZE - F.col("head")
        large = stored(waiting.where(longer > 0).groupBy("key").agg(F.sum(longer).alias("turns")).where(F.col("turns") > limit).select("key"), "large-containers")
        settled.append(waiting.join(large, "key", "left_anti").drop("key"))
        if large.isEmpty():
            break
        bursting = waiting.join(large, "key")
        common = F.pandas_udf(lambda a, b: pd.Series([_shared(x, y) for x, y in zip(a, b)], dtype="int32"), "int")
        ends = bursting.groupBy("key", F.col("head").alias("above")).agg(F.min(F.struct("path", "words")).alias("a"), F.max("path").alias("z"))
        heads = stored(ends.select("key", "above", "a.path", "a.words", common("a.path", "z").alias("depth")), "heads")
        levels.append(
            heads.select(
                F.md5(_start(F.col("path"), F.col("depth"))).alias("own"),
                F.md5(_start(F.col("path"), F.col("above"))).alias("head"),
                "depth",
                F.slice("words", F.col("above") + 1, F.col("depth") - F.col("above")).alias("words"),
            )
        )
        waiting = stored(bursting.drop("head").join(heads.select("key", F.col("depth").alias("head")), "key").drop("key"), "conversation-paths")
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("path", "range", "head", "n", "low", "ids", "words")
    ordered = rows.repartition(F.md5(_start(F.col("path"), F.col("head") + 1))).sortWithinPartitions("path", "range")
    nodes = stored(ordered.mapInArrow(lambda batches: streams.batches(_swept(streams.rows(batches)), _NODES), _NODES), "nodes").withColumn("own", F.lit(None).cast("string"))
    for heads in reversed(levels):
        nodes = nodes.unionByName(stored(_head_nodes(heads, nodes), "head-nodes"))
    parents = nodes.where("own is not null").select(F.col("own").alias("head"), F.col("conv_id").alias("head_conv_id"))
    found = nodes.where("n_children is not null").join(parents, "head", "left")
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "head_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
