"""Exact lower medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_medians(df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None) -> DataFrame:
    """Per group of ``keys``: its number of rows ``n``, and the ``median``, the ceil(n/2)-th smallest ``value``.

    ``weight`` says how many rows one row stands for.  Equal values are counted before they
    are shuffled, so a group costs as many rows as it has distinct values.  NULL keys
    form groups of their own; rows without a value count in ``n`` and come first.
    """
    counts = df.groupBy(*keys, F.col(value).alias("median")).agg(F.sum(weight if weight is not None else F.lit(1)).alias("__count"))
    group = Window.partitionBy(*keys)
    up_to, n = F.sum("__count").over(group.orderBy("median")), F.sum("__count").over(group)
    middle = F.floor((F.col("n") + 1) / 2)
    ranked = counts.withColumns({"__up_to": up_to, "n": n})
    return ranked.where((F.col("__up_to") >= middle) & (F.col("__up_to") - F.col("__count") < middle)).select(*keys, "n", "median")


def lower_medians_of_runs(group: np.ndarray, weight: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """``lower_medians`` of rows that a task holds sorted by ``group`` (0 to ``groups`` - 1) and value.

    Returns each group's number of rows ``n``, counted by ``weight``, and the position of its median row; for
    an empty group the position means nothing.
    """
    up_to = np.append(0, np.cumsum(weight))
    bounds = np.searchsorted(group, np.arange(groups + 1))
    n = np.diff(up_to[bounds])
    return n, np.searchsorted(up_to[1:], up_to[bounds[:-1]] + (n + 1) // 2)
