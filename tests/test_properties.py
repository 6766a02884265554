"""Property tests: Spark expressions and operators against brute-force Python versions.

Inputs are generated (made up) strings, numbers and small advert tables,
including skewed keys and exact copies.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from advertflow.config import DESCRIPTION_AREA_PATTERN, FIRST_AREA_PATTERN, TITLE_AREA_PATTERN
from advertflow.functions.columns import extract_number, parse_whole_number, rounded_ratio
from advertflow.operators import dedup

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def python_extract(text, pattern):
    if text is None:
        return None
    m = re.search(pattern, text.strip(" "), re.IGNORECASE | re.ASCII)
    if not m:
        return None
    # A numeric cast ignores surrounding white space, as both engines' casts do.
    captured = m.group(1).replace(" ", "").replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", captured):
        return None
    return float(captured)


area_text = st.text(alphabet=list("0123456789 ,.+m²2Mxč\t"), max_size=24)


@SETTINGS
@given(st.lists(st.one_of(st.none(), area_text), min_size=1, max_size=300))
def test_area_extraction_matches_python_regex(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    patterns = {"t": TITLE_AREA_PATTERN, "d": DESCRIPTION_AREA_PATTERN, "n": FIRST_AREA_PATTERN}
    rows = df.select("s", *[extract_number("s", p).alias(k) for k, p in patterns.items()]).collect()
    for r in rows:
        for k, p in patterns.items():
            want = python_extract(r.s, p)
            assert r[k] == want, (r.s, k, r[k], want)


def python_whole(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return value if len(value.as_tuple().digits) <= 38 else None


numeral = st.one_of(
    st.none(),
    st.from_regex(r"[+-]?[0-9]{1,12}(\.[0-9]{1,4})?", fullmatch=True),
    st.text(alphabet=list("0123456789 .,-e"), max_size=8),
)


@SETTINGS
@given(st.lists(numeral, min_size=1, max_size=300))
def test_whole_number_parsing_matches_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", parse_whole_number("s").alias("v")
    ).collect()
    for r in rows:
        assert r.v == python_whole(r.s), r.s


def python_ratio(p, a):
    if a == 0:
        return None
    q = Fraction(p, a)
    sign = 1 if q >= 0 else -1
    value = sign * int(abs(q) + Fraction(1, 2))
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**6), 10**6)), min_size=1, max_size=300
    )
)
def test_rounded_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(
        [(Decimal(p), Decimal(a)) for p, a in pairs], "p decimal(38,0), a decimal(38,0)"
    )
    rows = df.select("p", "a", rounded_ratio("p", "a").alias("q")).collect()
    for r in rows:
        assert r.q == python_ratio(int(r.p), int(r.a)), (r.p, r.a)


# Small advert tables: few keys (one of them hot), few dates and ids, many exact copies.
advert = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "k1", "k2"]),
    st.one_of(st.none(), st.sampled_from(["2021-01-01", "2021-06-30", "2022-03-03"])),
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["x", "y"]),
)


def python_ranks(rows):
    """Sorted (key, date, id, rank) tuples: rank within key, newest first, ties by id."""

    def order(r):
        return (r[1] is not None, "" if r[1] is None else "".join(chr(255 - ord(c)) for c in r[1]), r[2])

    out = []
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=order)
        out += [(r[0], r[1], r[2], i + 1) for i, r in enumerate(members)]
    return sorted(out, key=repr)


@SETTINGS
@given(st.lists(advert, min_size=1, max_size=200))
def test_ranks_and_survivors_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, d string, Id string, extra string").withColumn(
        "Date", F.col("d").cast("date")
    )
    # Several input partitions, so pieces of one key and of one copy group meet.
    df = df.repartition(4)
    ranked = dedup.rank_latest(df, "k", rest=("extra",)).collect()
    got = sorted(((r.k, r.d, r.Id, r.cc) for r in ranked), key=repr)
    assert got == python_ranks(rows)
    survivors = {r.k: (r.d, r.Id) for r in dedup.keep_latest(df, "k", rest=("extra",)).collect()}
    firsts = {k: (d, i) for k, d, i, c in python_ranks(rows) if c == 1}
    assert survivors == firsts
    out_ids = {r.Id for r in dedup.ranked_out_ids(df, "k", rest=("extra",)).collect()}
    assert out_ids == {i for k, d, i, c in python_ranks(rows) if c > 1}


def python_region(rule_rows, district, address):
    """First rule (by order, then region) whose district equals or whose fragment the address contains."""
    best = None
    for order, region, kind, value in rule_rows:
        if value == "":
            continue
        hit = (kind == "district" and district is not None and district == value) or (
            kind == "address" and address is not None and value.lower() in address.lower()
        )
        if hit and (best is None or (order, region) < best):
            best = (order, region)
    return best[1] if best else "Not recognized"


def region_inputs(rule_rows):
    districts = sorted({v for _, _, k, v in rule_rows if k == "district"})
    fragments = sorted({v for _, _, k, v in rule_rows if k == "address"})
    piece = st.one_of(
        st.sampled_from(fragments).map(lambda f: f.upper()),
        st.sampled_from(fragments),
        st.sampled_from(["Nová 1", ", okres ", " - ", "Hlavní", "plzeňská", "x"]),
    )
    address = st.one_of(st.none(), st.lists(piece, max_size=3).map(" ".join))
    district = st.one_of(st.none(), st.sampled_from(districts), st.sampled_from(["", "cheb", " Cheb", "Neznámo"]))
    return st.lists(st.tuples(district, address), min_size=1, max_size=150)


def test_region_rules_match_brute_force(spark, sf001):
    from advertflow.operators import regions
    from advertflow.sources import tables

    rules = tables.region_rules(spark, sf001)
    rule_rows = [tuple(r) for r in rules.select("rule_order", "region", "match_kind", "match_value").collect()]

    @SETTINGS
    @given(region_inputs(rule_rows))
    def check(pairs):
        df = spark.createDataFrame(
            [(str(i), d, a) for i, (d, a) in enumerate(pairs)], "id string, District string, Address string"
        )
        compiled = {r.id: r.Region for r in regions.classify_region(df, rules).collect()}
        for i, (d, a) in enumerate(pairs):
            want = python_region(rule_rows, d, a)
            assert compiled[str(i)] == want, (d, a)

    check()
