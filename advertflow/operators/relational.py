"""Generic table operators: projections, filters, updates, deletes and sorts.

Each function takes a DataFrame and returns the new table state.  Updates and
deletes follow SQL semantics: a row is changed or removed only where the
predicate is TRUE, so a NULL predicate keeps the row as it is, while a
filter (``WHERE``) drops rows whose predicate is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.functions.columns import ColumnLike, col


def project(df: DataFrame, mapping: Mapping[str, ColumnLike]) -> DataFrame:
    """Select and rename: output column name -> source column or expression."""
    return df.select(*[col(src).alias(name) for name, src in mapping.items()])


def keep_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter: keeps rows whose predicate is TRUE (NULL drops the row)."""
    return df.where(predicate)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete: removes rows whose predicate is TRUE; NULL keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Rewrites columns, keeping their types; every right-hand side sees the old values.

    With ``where``, only rows whose predicate is TRUE change.
    """
    types = dict(df.dtypes)
    new = {}
    for name, value in assignments.items():
        value = value.cast(types[name]) if name in types else value
        new[name] = value if where is None else F.when(where, value).otherwise(F.col(name))
    return df.withColumns(new)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Adds a typed column that is NULL in every existing row."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def since(df: DataFrame, column: str, start: str) -> DataFrame:
    """Keeps rows whose text column is not NULL and at least ``start`` in code-point order."""
    return df.where(F.col(column) >= F.lit(start))


def minimum_by_category(
    df: DataFrame, category: ColumnLike, value: ColumnLike, floors: Iterable[tuple[str, int]]
) -> DataFrame:
    """Keeps rows whose category has a floor and whose value reaches it; others go."""
    cond = None
    for cat, floor in floors:
        c = (col(category) == F.lit(cat)) & (col(value) >= F.lit(floor))
        cond = c if cond is None else cond | c
    return df.where(cond if cond is not None else F.lit(False))


def exclude_values(df: DataFrame, column: ColumnLike, values: Sequence[str]) -> DataFrame:
    """Keeps rows whose value is not NULL and none of ``values`` (exact comparison)."""
    c = col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def keep_values(df: DataFrame, column: ColumnLike, values: Sequence[str]) -> DataFrame:
    """Keeps rows whose value equals one of ``values`` exactly."""
    return df.where(col(column).isin(list(values)))


def except_ids(df: DataFrame, key: ColumnLike, ids: Sequence[str]) -> DataFrame:
    """Removes rows whose key is in ``ids``; with no ids every row stays."""
    if not ids:
        return df
    return df.where(~col(key).isin(list(ids)))


def missing(column: ColumnLike) -> Column:
    """TRUE when the value is NULL or 0."""
    c = col(column)
    return c.isNull() | (c == 0)


def on_date(df: DataFrame, column: ColumnLike, day: str, where: Column | None = None) -> DataFrame:
    """Rows dated ``day`` (yyyy-MM-dd), optionally narrowed by ``where``."""
    cond = col(column) == F.lit(day).cast("date")
    return df.where(cond if where is None else cond & where)


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: str,
    assignments: Mapping[str, str],
    where: Column | None = None,
) -> DataFrame:
    """``UPDATE … FROM``: rows of ``df`` matching ``source`` on key ``on`` take the
    source's values; unmatched rows are unchanged.  ``source`` must be unique on
    the key.  ``assignments`` maps a target column to a source column; ``where``
    is an extra match condition that may use the target's columns and, as
    ``__src_<target column>``, the value the source would assign.
    """
    src = source.select(
        F.col(on).alias("__src_key"),
        F.lit(True).alias("__matched"),
        *[F.col(s).alias(f"__src_{t}") for t, s in assignments.items()],
    )
    joined = df.join(src, F.col(on) == F.col("__src_key"), "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    types = dict(df.dtypes)
    out = joined.withColumns(
        {t: F.when(hit, F.col(f"__src_{t}").cast(types[t])).otherwise(F.col(t)) for t in assignments}
    )
    return out.select(*df.columns)


def delete_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``DELETE … WHERE key IN (subquery)``: removes every row whose key is listed."""
    # An anti join needs no distinct keys: repeated keys remove the same rows.
    return df.join(keys.select(on), on, "left_anti")


def count_rows(df: DataFrame, where: Column | None = None, name: str = "count") -> DataFrame:
    """One row: the number of rows, or of rows where ``where`` is TRUE (partial, then final)."""
    counted = F.count(F.lit(1)) if where is None else F.count_if(F.coalesce(where, F.lit(False)))
    return df.agg(counted.alias(name))


def sort(df: DataFrame, keys: Sequence[tuple[ColumnLike, str]]) -> DataFrame:
    """Total order with NULL as the largest value: last ascending, first descending."""
    order = [col(c).asc_nulls_last() if d == "asc" else col(c).desc_nulls_first() for c, d in keys]
    return df.orderBy(*order)
