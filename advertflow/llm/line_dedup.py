"""Removing lines that repeat across documents, also with one word changed.

Lines are compared by their words.  Two lines are copies when at most one word
was replaced, added or left out (an edit distance of one word); the earliest, by ``doc_id``
and place, stays and the others are cut from their documents.  The join is by
deletion neighbourhoods: lines that differ by one word become equal when that word is
deleted, so hashes of all such variants are joined for equality.

To spare the many unique lines this work, only lines that share their first
or last half with another line emit variants: one changed word leaves one of the halves intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.llm.store import settled, stored

LEAST_WORDS = 5
FILTER_WORDS = 1 << 16


def _plain(line: Column) -> Column:
    """``line`` in lower case with single spaces between its words; regular expressions run only on lines with odd blanks."""
    odd = [F.contains(line, F.lit(c)) for c in "\t\v\f\r"]
    line = F.trim(F.when(odd[0] | odd[1] | odd[2] | odd[3], F.translate(line, "\t\v\f\r", "    ")).otherwise(line))
    return F.lower(F.when(F.contains(line, F.lit("  ")), F.regexp_replace(line, " +", " ")).otherwise(line))


def _halves(plain: Column, n: Column) -> Column:
    """Hashes of the first and the last half of a line's ``n`` words, with the longer line of a pair having as many words or one more."""

    def both(half: Column) -> list[Column]:
        cut = lambda count: F.call_function("substring_index", plain, F.lit(" "), count)
        return [F.xxhash64(half, F.lit(0), cut(half)), F.xxhash64(half, F.lit(1), cut(-half))]

    same, longer = (F.floor(x / 2).cast("int") for x in (n - 1, n))
    return F.when(n < 3, F.array().cast("array<bigint>")).when(n % 2 == 1, F.array(*both(same))).otherwise(F.array(*both(same), *both(longer)))


def _without_lines(text: Column, cuts: Column) -> Column:
    """``text`` without the lines numbered in ``cuts``, copied in runs between them."""

    lines = F.split(text, "\n")
    ends = F.concat(F.array(F.lit(-1)), F.array_sort(cuts), F.array(F.size(lines)))
    run = lambda d, k: F.slice(d["lines"], F.get(d["ends"], k) + 2, F.get(d["ends"], k + 1) - F.get(d["ends"], k) - 1)
    runs = lambda d: F.flatten(F.transform(F.sequence(F.lit(0), F.size(d["ends"]) - 2), lambda k: run(d, k)))
    # in an array of one, so that the text is split once and not once a run
    return F.array_join(F.get(F.transform(F.array(F.struct(lines.alias("lines"), ends.alias("ends"))), runs), F.lit(0)), "\n")


def _without(words: Column, place: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), place), F.slice(words, place + 2, F.size(words)))


def _may_hold(wanted: DataFrame, raw: Column) -> Column:
    """False only where ``raw`` is not in the ``raw`` column of ``wanted``.

    A bit map of fixed size, whatever the number of rows, that spares a join most of the lines it would drop.
    """
    slot = lambda c: F.shiftrightunsigned(c, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("bigint"), c.bitwiseAND(F.lit(63)).cast("int"))
    marked = wanted.groupBy(slot(F.col("raw")).alias("slot")).agg(F.bit_or(bit(F.col("raw"))).alias("bits"))
    slots = wanted.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("slot")).join(marked, "slot", "left")
    entries = F.array_sort(F.collect_list(F.struct("slot", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    bits = stored(slots.agg(entries["bits"].alias("bits")), "line-filter").scalar()
    return F.get(bits, slot(raw)).bitwiseAND(bit(raw)) != 0


def near_copies(lines: DataFrame) -> DataFrame:
    """The ``line`` of every row of ``lines`` that has an earlier line at most one word away.

    ``lines`` has one row per distinct line: its hash ``line``, its ``words``
    and ``first``, an orderable place of its first occurrence.
    """
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, i))
    plain = F.transform("words", lambda w: F.xxhash64(w))
    every = lambda c: F.aggregate(c, F.lit(0).cast("bigint"), lambda a, x: a.bitwiseXOR(x))
    hashed = lines.select("line", "first", F.size("words").alias("n"), hashes.alias("placed"), plain.alias("plain"))
    hashed = hashed.withColumns({"all_placed": every(F.col("placed")), "all_plain": every(F.col("plain"))})
    pairs = F.explode(F.arrays_zip("placed", "plain", F.sequence(F.lit(0), F.col("n") - 1).alias("place")))
    variants = hashed.select("line", "first", "n", "all_placed", "all_plain", pairs.alias("v"))
    place = F.col("v")["place"]
    variants = variants.select("line", "first", "n", place.alias("place"), F.col("all_placed").bitwiseXOR(F.col("v.placed")).alias("rest"), F.col("all_plain").bitwiseXOR(F.col("v.plain")).alias("shorter"))

    # one word replaced: equal variants at the same place; each group's earliest line stays
    group = ["n", "place", "rest"]
    earliest = variants.groupBy(*group).agg(F.min(F.struct("first", "line")).alias("kept"), F.max("line").alias("high"), F.min("line").alias("low")).where("low != high")
    replaced = variants.join(earliest.select(*group, F.col("kept.line").alias("other")), group).where("line != other").select("line", "other", F.lit(None).cast("int").alias("place"))

    # one word left out: the longer line's variant is the whole shorter line
    whole = hashed.select(F.col("line").alias("other"), (F.col("n") + 1).alias("n"), F.col("all_plain").alias("shorter"))
    left_out = variants.select("line", "n", "place", "shorter").join(whole, ["n", "shorter"]).select("line", "other", "place")

    matched = replaced.unionByName(left_out).distinct()
    side = lambda name: lines.select(F.col("line").alias(name), F.col("first").alias(f"{name}_first"), F.col("words").alias(f"{name}_words"))
    matched = matched.join(side("line"), "line").join(side("other"), "other")
    differing = F.size(F.filter(F.zip_with("line_words", "other_words", lambda a, b: a != b), lambda x: x))
    one_edit = F.when(F.col("place").isNull(), differing <= 1).otherwise(_without(F.col("line_words"), F.col("place")) == F.col("other_words"))
    later = F.when(F.col("line_first") > F.col("other_first"), F.col("line")).otherwise(F.col("other"))
    return matched.where(one_edit).select(later.alias("line")).distinct()


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _repeats(docs: DataFrame, least_words: int) -> DataFrame:
    """The numbers ``cut_lines`` of the lines to cut, for every ``row`` that has any."""
    rows = docs.select("doc_id", _row().alias("row"), "text")
    lines = rows.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    plain = lines.withColumn("plain", _plain(F.col("text")))
    plain = plain.withColumn("n", F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit(""))) + 1)
    described = plain.select("doc_id", "row", "at", F.xxhash64("text").alias("raw"), F.xxhash64("plain").alias("line"), "n", _halves(F.col("plain"), F.col("n")).alias("halves"))
    narrow = stored(described, "lines").where(F.col("n") >= least_words)

    place = F.struct("doc_id", "row", "at")
    distinct = stored(narrow.groupBy("line").agg(F.min(F.struct(place.alias("first"), "raw", "halves")).alias("f"), F.count("*").alias("times")).select("line", "f.first", "f.raw", "f.halves", "times"), "distinct-lines")
    halves = distinct.select("line", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high").select("half")
    alike = stored(halves.join(common, "half", "left_semi").select("line").distinct().join(distinct.select("line", "first", "raw"), "line"), "alike-lines")
    texts = lines.select("text", F.xxhash64("text").alias("raw")).where(_may_hold(alike, F.col("raw")))
    words = texts.join(alike, "raw").select("line", "first", F.split(_plain(F.col("text")), " ").alias("words"))
    words = stored(words.dropDuplicates(["line"]), "alike-words")
    gone = near_copies(words).withColumn("gone", F.lit(True))

    decided = distinct.join(gone, "line", "left").where("gone or times > 1").select("line", "first", F.coalesce("gone", F.lit(False)).alias("gone"))
    repeats = narrow.select("doc_id", "row", "at", "line").join(stored(decided, "repeated-lines"), "line").where(F.col("gone") | (place != F.col("first")))
    return repeats.groupBy("row").agg(F.collect_set("at").alias("cut_lines"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every line cut from ``text`` that repeats an earlier line but for one word at most.

    Lines of fewer than ``least_words`` words are left alone (with a bound under 3, lines of
    one or two words are only compared for equality), as are null and
    empty texts.  All rows and columns stay; a document whose lines all repeat
    earlier ones is left with an empty text, and ``n_chars``, where there is such a column, follows
    the text.  A null ``doc_id`` comes first; rows that agree in ``doc_id`` and text are treated alike.
    """
    cuts = settled(lambda: _repeats(docs, least_words), "line-cuts")
    whole = F.col("cut_lines").isNull()
    text = F.when(whole, F.col("doc.text")).otherwise(_without_lines(F.col("doc.text"), F.col("cut_lines")))
    joined = docs.select(F.struct("*").alias("doc"), _row().alias("row")).join(cuts, "row", "left").select("doc", "cut_lines", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(whole, F.col("doc.n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
