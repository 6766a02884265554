"""Near-duplicate documents: an exact self-join of shingle sets in Jaccard space.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 0.8.  The join works on distinct sets, so
copies cost nothing beyond their own row:

1. *Regions.*  Almost all pairs of texts lie at the largest distance there is,
   1, where pivots cannot tell them apart.  So a set is first cut into parts
   by hashes of its shingles, more parts than a linked set may have
   differences (``(|x| + |y|) / 9``): linked sets agree on at least one whole
   part.  Sets that agree on a part form a region; a set near the bound of two size
   classes is posted in both.
2. *Pivots.*  Every region's smallest set is its pivot; all members are
   compared with it, and those within reach form its cell, already connected.
3. *Boundary sets.*  In regions that still hold several components, members are
   compared in blocks of bounded size wherever the triangle inequality over part
   digests leaves a link between components possible.  Sets that such possible links
   connect form one group, whatever the number of regions they share.
4. Pairs with a pivot are verified on the full sets.  So are those of a group, which
   meet in one place; only links that join two components leave it, so a group
   yields fewer rows than it has sets, not one for every pair.

For sets of under 128 shingles the parts are single shingles, the rarest fifth,
of which linked sets share at least one; so a passage that many documents quote
makes no region of them all.  Larger sets miss a link
only if every one of their parts that isn't empty differs, with a chance
below that of a 64-bit hash collision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertflow.llm import words
from advertflow.llm.components import connected_components
from advertflow.llm.store import settled, stored

SHINGLE = 5
SMALL = 128
GROWTH = 1.6
BLOCK = 1000
FINE = 4
#: A block of a group's full sets holds about this many shingles at most.
BLOCK_SHINGLES = 1_000_000
#: Shingles are counted by this many hash slots, however many there are.
SLOTS = 1 << 18
#: The lowest bits of a signature name its size class.
CLASS_BITS = 6


def _classes(n: int) -> list[tuple[int, int]]:
    """The size classes ``(class, parts)`` in which a set of ``n`` shingles is posted.

    A pair belongs to the class of its smaller set; the larger one has up to
    5/4 of its shingles.
    """
    found, low, high, k = [], 0, SMALL, 0
    while low <= n:
        if n < high * 1.25:
            found.append((k, int(high * 2.25 / 9) + 1))
        low, high, k = high, int(high * GROWTH), k + 1
    return found


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the shingles of each slot occur in a task's texts."""
    times = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 2000):
            hashes, bounds = words.hash_words(batch["text"].slice(at, 2000))
            runs = words.hash_runs(hashes, SHINGLE)
            ends = np.repeat(bounds[1:], np.diff(bounds))[: len(runs)]
            times += np.bincount(_slot(runs[np.arange(SHINGLE, len(runs) + SHINGLE) <= ends]), minlength=SLOTS)
    slots = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times[slots])], ["slot", "times"])


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Occurrences by slot over all texts: a table of fixed size that puts shingles in the same order everywhere."""
    counted = docs.select("text").mapInArrow(_count, "slot bigint, times bigint").groupBy("slot").agg(F.sum("times").alias("times")).toPandas()
    times = np.zeros(SLOTS, np.int64)
    times[counted["slot"].to_numpy(np.int64)] = counted["times"].to_numpy(np.int64)
    return times


def _parts(shingles: np.ndarray, k: int, parts: int) -> np.ndarray:
    return (words.mix(shingles + np.uint64(k)) % np.uint64(parts)).astype(np.int64)


def _posts(shingles: np.ndarray, k: int, parts: int, times: np.ndarray) -> np.ndarray:
    """The signatures of a set in class ``k``."""
    if k == 0:
        rarest = np.lexsort((shingles, times[_slot(shingles)]))
        content = shingles[rarest[: len(shingles) - (4 * len(shingles) + 4) // 5 + 1]]
    else:
        part = _parts(shingles, k, parts)
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        content = words.mix(np.add.reduceat(words.mix(shingles[order]), starts) + part[starts].astype(np.uint64))
    return words.mix(content) >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS) | np.uint64(k)


def _digest(shingles: np.ndarray, k: int, parts: int) -> bytes:
    """Two bits for each of ``FINE`` times as many parts, ``FINE`` of them in a byte."""
    sums = np.zeros(parts * FINE, np.uint64)
    np.add.at(sums, _parts(shingles, k, parts * FINE), words.mix(shingles))
    fields = (sums >> np.uint64(62)).astype(np.uint8).reshape(parts, FINE)
    return (fields << np.arange(0, 2 * FINE, 2, dtype=np.uint8)).sum(1, dtype=np.uint8).tobytes()


def _differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many parts digests differ; their sets differ in at least as many shingles."""
    bits = x ^ y
    return np.bitwise_count((bits | bits >> 1) & 0x55).sum(-1, dtype=np.int64)


def _fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit name of a set that isn't empty."""
    size = words.mix(np.array([len(shingles)], np.uint64))
    return int(words.mix(np.add.reduce(words.mix(shingles ^ size), keepdims=True)).view(np.int64)[0])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size and fingerprint of its set."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = words.shingle_sets(part["text"], SHINGLE)
            columns = [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "node"])


def _posted(batches: Iterator[pa.RecordBatch], times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The posts of every set in all its classes; a set is posted once a task."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for s in words.shingle_sets(batch["text"].slice(at, 500), SHINGLE):
                if not len(s) or (node := _fingerprint(s)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                rows += [(node, _posts(s, k, parts, times).view(np.int64)) for k, parts in _classes(len(s))]
            if rows:
                kinds = [pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["node", "posts"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests of every set by class."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            sets = [s for s in words.shingle_sets(batch["text"].slice(at, 500), SHINGLE) if len(s)]
            rows = [(k, _fingerprint(s), len(s), _digest(s, k, parts)) for s in sets for k, parts in _classes(len(s))]
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["class", "node", "n", "digest"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            sets = [s for s in words.shingle_sets(batch["text"].slice(at, 500), SHINGLE) if len(s)]
            columns = [pa.array([_fingerprint(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])


def _differ(pairs: DataFrame, digests: DataFrame) -> DataFrame:
    """Pairs ``(class, a, b)`` whose part digests leave a similarity of 0.8 possible."""

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            near = [
                _differing(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)) * 9 <= n
                for x, y, n in zip(f["digest_a"], f["digest_b"], f["n_a"] + f["n_b"])
            ]
            yield f.loc[near, ["a", "b"]]

    side = lambda s: digests.select("class", F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("digest").alias(f"digest_{s}"))
    return pairs.join(side("a"), ["class", "a"]).join(side("b"), ["class", "b"]).mapInPandas(keep, "a bigint, b bigint").distinct()


def _boundary(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs that connect all sets of a cell with possible links between components; rows come sorted by cell."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        cell = frame["cell"].to_numpy()
        cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        rest = frame.iloc[cuts[-1] if len(cuts) else 0 :]
        yield _cells(frame, [0, *cuts.tolist()])
    if rest is not None:
        yield _cells(rest.reset_index(drop=True), [0, len(rest)])


def _cells(frame: pd.DataFrame, cuts: list[int]) -> pd.DataFrame:
    nodes, sizes, components, sides = (frame[c].to_numpy() for c in ("node", "n", "component", "side"))
    digests, found = frame["digest"].tolist(), [np.zeros((0, 2), np.int64)]
    for a, b in zip(cuts, cuts[1:]):
        parts = np.frombuffer(b"".join(digests[a:b]), np.uint8).reshape(b - a, -1)
        right = np.flatnonzero(sides[a:b] == 1)
        # a block that meets itself has every set on both sides
        group = np.unique(nodes[a:b], return_inverse=True)[1]
        for i in np.flatnonzero(sides[a:b] == 0):
            others = right[components[a:b][right] != components[a + i]]
            others = others[group[others] != group[i]]
            near = others[_differing(parts[others], parts[i]) * 9 <= sizes[a:b][others] + sizes[a + i]]
            if len(near):
                joined, first = np.unique(group[near], return_index=True)
                found.append(np.stack([np.full(len(first), nodes[a + i]), nodes[a:b][near[first]]], 1))
                group[np.isin(group, joined)] = group[i]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _blocks(regions: DataFrame, digests: DataFrame, cells: DataFrame) -> DataFrame:
    """Possible links ``(a, b)`` between components ``cells`` inside the regions that hold several, as many as connect their sets.

    A region's members are dealt to blocks, components of over ``BLOCK``
    members to blocks of their own; two blocks meet unless both lie within the
    same component.
    """
    members = regions.select("class", "post", "node").join(cells, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # a region of two was settled by its pivot; regions with the same members need one look
    alike = [F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who")]
    open_regions = members.groupBy("class", "post").agg(F.min("component").alias("low"), F.max("component").alias("high"), *alike)
    open_regions = open_regions.where("low != high and members > 2").groupBy("class", "members", "who").agg(F.min("post").alias("post"))
    members = members.join(open_regions.select("class", "post", "members"), ["class", "post"])
    large = members.groupBy("class", "post", "component").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    members = members.join(large, ["class", "post", "component"], "left")
    deal = lambda what, count: F.pmod(F.xxhash64(what), F.ceil(F.col(count) / BLOCK))
    own = F.xxhash64("component", deal("node", "size"))
    members = members.withColumn("block", F.when(F.col("size").isNull(), deal("component", "members")).otherwise(own)).drop("size", "members")
    blocks = members.groupBy("class", "post", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    other = blocks.select("class", "post", *[F.col(c).alias(f"{c}_2") for c in ("block", "low", "high")])
    cells = blocks.join(other, ["class", "post"]).where("block <= block_2 and not (low = high and low_2 = high_2 and low = low_2)")
    cells = cells.select("class", "post", "block", "block_2", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("block").alias("of")), F.struct(F.lit(1).alias("side"), F.col("block_2").alias("of")))).alias("s"))
    cells = cells.select("class", "post", F.col("block").alias("i"), F.col("block_2").alias("j"), "s.side", F.col("s.of").alias("block"))
    rows = members.join(cells, ["class", "post", "block"]).join(digests, ["class", "node"])
    rows = rows.select(F.struct("class", "post", "i", "j").alias("key"), "side", "node", "n", "component", "digest")
    rows = rows.repartition("key").sortWithinPartitions("key", "node").select(F.xxhash64("key").alias("cell"), "side", "node", "n", "component", "digest")
    return rows.mapInPandas(_boundary, "a bigint, b bigint").distinct()


def _joining(sets: pd.DataFrame) -> pd.DataFrame:
    """Links ``(a, b)`` that join the components of a group's sets as far as any link does; two blocks are only compared with each other."""
    nodes, blocks, components = sets["node"].to_numpy(), sets["block"].to_numpy(), sets["component"].to_numpy().copy()
    shingles = [s.view(np.uint64) for s in sets["shingles"]]
    sizes = np.array([len(s) for s in shingles])
    # a byte for each field of hashed shingles: sets differ in at least as many shingles as fields
    fields = np.zeros((len(sets), int(sizes.mean()) + 1), np.uint8)
    for row, s in zip(fields, shingles):
        np.add.at(row, (words.mix(s) % np.uint64(len(row))).astype(np.int64), (s >> np.uint64(56)).astype(np.uint8))
    two, found = blocks.min() != blocks.max(), [np.zeros((0, 2), np.int64)]
    for i, own in enumerate(shingles):
        others = i + 1 + np.flatnonzero((components[i + 1 :] != components[i]) & ((blocks[i + 1 :] != blocks[i]) | (not two)))
        both = sizes[others] + sizes[i]
        possible = np.count_nonzero(fields[others] != fields[i], axis=1) * 9 <= both
        others, both = others[possible], both[possible]
        if not len(others):
            continue
        theirs = np.concatenate([shingles[o] for o in others])
        shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        linked = others[common * 9 >= both * 4]
        joined, first = np.unique(components[linked], return_index=True)
        found.append(np.stack([np.full(len(first), nodes[i]), nodes[linked[first]]], 1))
        components[np.isin(components, joined)] = components[i]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _between(possible: DataFrame, cells: DataFrame, docs: DataFrame, documents: DataFrame) -> DataFrame:
    """The links ``(a, b)`` that join components ``cells``, found on the full sets of each group that ``possible`` connects."""
    groups = connected_components(possible).withColumnRenamed("component", "group")
    texts = _texts(groups.select("node"), docs, documents)
    sets = stored(texts.mapInArrow(_sets, "node bigint, shingles array<bigint>").dropDuplicates(["node"]).join(groups, "node"), "sets")
    blocks = F.greatest(F.sum(F.size("shingles")) / BLOCK_SHINGLES, F.count("*") / (4 * BLOCK))
    blocks = sets.groupBy("group").agg(F.ceil(blocks).alias("blocks"))
    members = sets.join(blocks, "group").join(cells, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    members = members.select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "component", "shingles")
    return members.groupBy("group", "i", "j").applyInPandas(_joining, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  A text that is null or has no words has no shingles and is linked
    with nothing; rows with a null ``doc_id`` keep a null ``component_id``
    unless linked to others.  Repeated rows are returned as often as given;
    other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"), "text")
    times = docs.sparkSession.sparkContext.broadcast(_frequencies(docs))
    documents = stored(docs.mapInArrow(_sizes, "doc_id bigint, n bigint, node bigint"), "shingle-sets")

    # The posts are by far the most data.  They are never stored, only shuffled once, and most occur in one set alone.
    posted = docs.select("text").mapInArrow(lambda batches: _posted(batches, times.value), "node bigint, posts array<bigint>")
    posts = posted.select("node", F.explode("posts").alias("post"))
    region = Window.partitionBy("post").orderBy("node")
    posts = posts.withColumn("pivot", F.first("node").over(region)).withColumn("next", F.lead("node").over(region))
    size_class = F.col("post").bitwiseAND(F.lit((1 << CLASS_BITS) - 1)).cast("int").alias("class")
    regions = stored(posts.where("pivot != node or next != node").select(size_class, "post", "node", "pivot").distinct(), "regions")
    members = regions.select("class", "node").distinct()
    # digests of all sets take far less room in a shuffle than the texts of those that are in regions
    digests = docs.select("text").mapInArrow(_digested, "class int, node bigint, n bigint, digest binary")
    digests = stored(digests.join(members, ["class", "node"], "left_semi").dropDuplicates(["class", "node"]), "digests")
    near = stored(_differ(regions.where("pivot != node").select("class", F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(), digests), "pivot-pairs")
    links = settled(lambda: _verified(near, docs, documents), "links")
    cells = connected_components(links)

    possible = stored(_blocks(regions, digests, cells), "boundary-pairs")
    cells = connected_components(links.unionByName(settled(lambda: _between(possible, cells, docs, documents), "links")))

    labelled = documents.join(cells, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest ``doc_id``.

    Repeated rows are kept once; documents without words and rows with a null ``doc_id`` stay.
    """
    ids = settled(lambda: near_duplicates(docs), "components")
    others = stored(ids.where("doc_id != component_id").select("doc_id").distinct(), "duplicates")
    repeated = stored(ids.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(others, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def _texts(nodes: DataFrame, docs: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``text`` of one document for each of the sets ``nodes``."""
    chosen = documents.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    return docs.join(stored(chosen.select("doc_id").distinct(), "chosen"), "doc_id").select("text")


def _verified(pairs: DataFrame, docs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of sets that have a similarity of 0.8 or more, their shingles taken from the texts again."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, documents)
    sets = stored(texts.mapInArrow(_sets, "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 9 >= (F.size("x") + F.size("y")) * 4).select("a", "b")
