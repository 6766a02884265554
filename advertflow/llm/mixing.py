"""Mixing document sources to target weights, to the exact word.

Every source gets a budget of words; its documents are put in a random but
repeatable order and taken from the front until the budget is used up, going
round again (another epoch) where the budget exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertflow.llm.store import stored

RANGES = 4096
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words of ``text``: runs of anything but ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """Adds ``target`` to ``sizes`` (one row per ``source`` with its ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words.  No target exceeds ``most`` times its
    source; what that leaves over goes to the other sources by weight.  The
    sources at their limit are those with the least limit per weight, so running
    sums in that order give the final division at once.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * float(share)
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = limited.withColumn("level", left / weights_left)
    free = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return level.select("source", "source_size", F.least("limit", F.coalesce(free["level"] * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target`` and ``taken``, in place of any it has by these names.

    ``taken`` is how many of the document's words the mix takes, repeats
    counted: whole epochs, then one more pass for the documents in front of
    the source's cut; the document at the cut gives its first words only, so
    the taken words of a source add up to its target, rounded down.

    The order within a source is that of a hash of ``doc_id`` and text.  The
    hash range is cut into equal ranges whose sizes are summed first; running
    sums over them find the one range per source that holds the cut, and
    only its documents are sorted.  ``docs`` needs ``doc_id``, ``source`` and ``text``;
    a null or empty text has size 0 and is taken 0 times, a null source is a
    source of its own, repeated rows count as often as they occur.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    narrow = stored(docs.select("source", key.alias("key"), word_count(F.col("text")).alias("size")), "mix-sizes")
    narrow = narrow.withColumn("range", F.shiftrightunsigned("key", 52).cast("int"))
    ranges = stored(narrow.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    rest = F.floor("target") - F.col("epochs") * F.col("source_size")
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)).withColumn("rest", rest)
    targets = stored(targets, "mix-targets")

    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    summed = ranges.withColumn("end", so_far)
    cut = summed.join(targets.select("source", "rest"), same(summed, targets)).select(summed["source"], "range", (F.col("end") - F.col("words")).alias("start"), "end", "rest")
    cut = stored(cut.where("start <= rest and rest < end").select("source", F.col("range").alias("cut_range"), (F.col("rest") - F.col("start")).alias("room")), "mix-cuts")

    near = narrow.join(cut, same(narrow, cut) & (narrow["range"] == cut["cut_range"])).groupBy(cut["source"], "key", "room").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    position = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("start", F.coalesce(F.sum("size").over(position), F.lit(0)))
    last = near.where("start <= room and room < start + size").select("source", F.col("key").alias("cut_key"), F.floor((F.col("room") - F.col("start")) / F.col("copies")).alias("part"))
    plan = stored(targets.join(last, same(targets, last), "left").select(targets["source"].alias("mix_source"), "source_size", "target", "epochs", "cut_key", "part"), "mix-plan")

    sized = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("mix_size"), key.alias("mix_key"))
    joined = sized.join(plan, F.col("doc.source").eqNullSafe(F.col("mix_source")), "left")
    order, edge = (F.struct(F.shiftrightunsigned(c, 52), F.col(c)) for c in ("mix_key", "cut_key"))
    again = F.when(F.col("cut_key").isNull(), 0).when(order < edge, F.col("mix_size")).when(order == edge, F.col("part")).otherwise(0)
    return joined.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "source_size", "target", "taken")], F.col("mix_size").alias("size"), "source_size", "target", (F.col("epochs") * F.col("mix_size") + again).cast("bigint").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time a document of ``mix_sources`` is read.

    ``epoch`` counts a document's readings from 1 and ``words`` the words read;
    where the mix takes only part of a document, ``text`` ends behind those words.
    Documents that the mix does not take are left out.
    """
    epoch = F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("taken") / F.col("size"))))
    read = mixed.where("taken > 0").withColumn("epoch", epoch)
    read = read.withColumn("words", F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")))
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    beginning = F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(beginning)
    return read.withColumn("text", text).drop("size", "source_size", "target", "taken")
