"""Judging captured pages by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertflow.llm.store import stored


def host(url: Column) -> Column:
    """The lower-case host of ``url``; null where there is none."""
    return F.nullif(F.lower(F.try_parse_url(F.trim(url), F.lit("HOST"))), F.lit(""))


def address(url: Column) -> Column:
    """``url`` as lists name single pages: host, path and query, without scheme and fragment."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), "#.*$", "")
    return F.concat(host(url), F.when(rest == "", "/").otherwise(rest))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``list``, ``pattern``, ``since``, ``until`` (exclusive, null: still valid) in which an entry is on its list.

    ``entries`` has a row per change: ``list``, ``pattern`` (a domain or an
    ``address``), ``action`` (``add`` or ``remove``) and the ``day`` it takes effect.  Of several
    changes on one day a removal wins; repeated additions change nothing.
    Rows with a null field are ignored.
    """
    changes = entries.where("list is not null and pattern is not null and day is not null and action in ('add', 'remove')")
    daily = changes.groupBy("list", F.lower("pattern").alias("pattern"), "day").agg(F.max("action").alias("action"))
    following = F.lead("day").over(Window.partitionBy("list", "pattern").orderBy("day"))
    return daily.withColumn("until", following).where("action = 'add'").select("list", "pattern", F.col("day").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and the date ``fetched``) plus ``blocked_by`` and ``blocked``.

    ``blocked_by`` holds, sorted, the lists that named the page on the day it was
    fetched: by its address, its host or a domain above the host.  Rows
    without a readable URL or a date are on no list.  All rows and other columns are kept;
    columns that already have one of the two names are replaced.

    Only the distinct hosts and addresses of each day meet the lists, so a site that
    holds a third of all captures is looked up once a day.
    """
    intervals = stored(validity(entries), "list-intervals")
    kept = captures.select(*[c for c in captures.columns if c not in ("blocked_by", "blocked")])
    keyed = kept.select(F.struct("*").alias("capture"), "fetched", host(F.col("url")).alias("url_host"), F.lower(address(F.col("url"))).alias("url_address"))

    def on_lists(key: str, patterns: Column) -> DataFrame:
        """Lists by ``key`` and day, for the keys that are on any."""
        asked = keyed.where(F.col(key).isNotNull() & F.col("fetched").isNotNull()).select(key, "fetched").distinct()
        asked = asked.withColumn("pattern", F.explode(patterns))
        active = asked.join(intervals, "pattern").where("since <= fetched and (until is null or fetched < until)")
        return active.groupBy(key, "fetched").agg(F.collect_set("list").alias(f"{key}_lists"))

    labels = F.split("url_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host, by_address = on_lists("url_host", above), on_lists("url_address", F.array("url_address"))
    joined = keyed.join(by_host, ["url_host", "fetched"], "left").join(by_address, ["url_address", "fetched"], "left")
    none = F.array().cast("array<string>")
    lists = F.array_sort(F.array_union(F.coalesce("url_host_lists", none), F.coalesce("url_address_lists", none)))
    return joined.select("capture.*", lists.alias("blocked_by")).withColumn("blocked", F.size("blocked_by") > 0)
