"""Region classification by ordered district and address rules.

A rule table row says: adverts whose district equals ``match_value``
(``match_kind = 'district'``, case-sensitive) or whose address contains it,
ignoring letter case (``match_kind = 'address'``), belong to ``region``.
Rows sharing a ``rule_order`` form one rule; rules are tried by ascending
``rule_order`` and the first that matches wins.  Empty match values are
ignored.

The rules are a curated lookup table, read once on the driver and turned into
one ``CASE WHEN`` expression.  Classification is then a projection inside the
scan stage, the same for tables and streams: no join, no shuffle, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertflow.config import NOT_RECOGNIZED

_KINDS = ("district", "address")


def _rule_groups(rows: list) -> list[tuple[str, list[str], list[str]]]:
    """Rules in trial order as (region, districts, address fragments)."""
    grouped: dict[tuple[int, str], dict[str, list[str]]] = {}
    for r in rows:
        slot = grouped.setdefault((r["rule_order"], r["region"]), {k: [] for k in _KINDS})
        slot[r["match_kind"]].append(r["match_value"])
    return [
        (region, sorted(set(kinds["district"])), list(dict.fromkeys(kinds["address"])))
        for (_, region), kinds in sorted(grouped.items())
    ]


def region_expression(
    groups: list[tuple[str, list[str], list[str]]],
    district: Column,
    address_lower: Column,
    default: str = NOT_RECOGNIZED,
) -> Column:
    """``CASE WHEN`` over the rule groups; ``address_lower`` is the lower-cased address."""
    expr = None
    for region, districts, fragments in groups:
        tests = []
        if districts:
            tests.append(district.isin(districts))
        tests += [address_lower.contains(F.lower(F.lit(f))) for f in fragments]
        if not tests:
            continue
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_region(
    df: DataFrame,
    rules: DataFrame,
    district: str = "District",
    address: str = "Address",
    out: str = "Region",
    default: str = NOT_RECOGNIZED,
) -> DataFrame:
    """Adds column ``out``: the region of the first matching rule, else ``default``."""
    usable = rules.where(F.col("match_kind").isin(*_KINDS) & (F.col("match_value") != ""))
    rows = usable.select("rule_order", "region", "match_kind", "match_value").collect()
    lowered = "__address_lower"
    expr = region_expression(_rule_groups(rows), F.col(district), F.col(lowered), default)
    # The lower-cased address is computed once per row and shared by all
    # rules.  The region comes out of a one-element generator: a later
    # filter on it (such as dropping unrecognised adverts) is then applied
    # to the computed value, instead of Catalyst substituting the whole
    # rule expression into a pushed-down filter and evaluating it twice.
    staged = df.withColumn(lowered, F.lower(F.col(address)))
    return staged.select("*", F.explode(F.array(expr)).alias(out)).drop(lowered)
