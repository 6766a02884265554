"""Column expressions for parsing and deriving advert fields.

Every function here returns a built-in Spark ``Column`` expression, so the
work stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertflow.schemas import WHOLE

ColumnLike = Column | str

NBSP = "\u00a0"

# A plain decimal numeral: optional sign, digits, optionally a point and digits.
NUMERAL_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A date written as yyyy-MM-dd.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: ColumnLike) -> Column:
    """A column given by name or as an expression."""
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c: ColumnLike) -> Column:
    """Text to ``decimal(38,0)``, rounding half away from zero; NULL if not a numeral.

    Only plain numerals are read: spaces, commas, units or exponents inside the
    text give NULL, as does a value too large for 38 digits.
    """
    c = col(c)
    return F.when(c.rlike(NUMERAL_DECIMAL), c.try_cast(WHOLE))


def whole_number_or_zero(c: ColumnLike) -> Column:
    """``parse_whole_number`` with a missing or unreadable value defaulted to 0."""
    return F.coalesce(parse_whole_number(c), F.lit(0).cast(WHOLE))


def posting_date(c: ColumnLike) -> Column:
    """Calendar date written in the first ten characters as yyyy-MM-dd.

    The time and zone suffix are ignored and no time-zone conversion happens;
    NULL when the text does not start with a valid date.
    """
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(_ISO_DATE), head.try_cast("date"))


def url_source(url: ColumnLike) -> Column:
    """Second dot-separated label of the URL's host (third '/'-field); '' when absent."""
    host = F.split_part(col(url), F.lit("/"), F.lit(3))
    return F.split_part(host, F.lit("."), F.lit(2))


def blank_to_fallback(value: ColumnLike, fallback: ColumnLike) -> Column:
    """``value`` with U+0020 spaces trimmed; ``fallback`` when that is blank or NULL."""
    return F.coalesce(F.nullif(F.trim(col(value)), F.lit("")), col(fallback))


def joined_key(parts: Iterable[ColumnLike], sep: str = "-") -> Column:
    """Text key of the parts joined by ``sep``, each NULL replaced by ''.

    ``concat_ws`` would skip NULL parts and shift the fields, so every part is
    coalesced to '' first.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.coalesce(col(p).cast("string"), F.lit("")))
    return F.concat(*pieces)


def replace_nbsp(c: ColumnLike) -> Column:
    """Every no-break space (U+00A0) replaced by an ordinary space."""
    return F.translate(col(c), NBSP, " ")


def extract_number(text: ColumnLike, pattern: str) -> Column:
    """First match of ``pattern`` (ignoring case) in the U+0020-trimmed text, group 1,
    with its spaces deleted and ',' read as '.', as a double.

    NULL when the text is NULL, nothing matches or the capture is not a number.
    """
    captured = F.regexp_extract(F.trim(col(text)), "(?i)" + pattern, 1)
    # translate maps ',' to '.' and deletes ' ' (it has no replacement).
    return F.translate(captured, ", ", ".").try_cast("double")


def round_whole(x: ColumnLike) -> Column:
    """A number rounded half away from zero, stored as ``decimal(38,0)``."""
    return F.round(col(x)).try_cast(WHOLE)


def rounded_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator`` of two whole numbers, exactly rounded half away from zero.

    Computed with the integer remainder rather than a fixed-scale decimal
    quotient, so no intermediate rounding can move a result across .5.
    NULL when the denominator is 0 or NULL, or when the result exceeds a bigint.
    """
    p = col(numerator).cast(WHOLE)
    a = F.nullif(col(denominator).cast(WHOLE), F.lit(0).cast(WHOLE))
    r = p % a
    quotient = (p - r) / a
    half_or_more = F.abs(r) >= F.abs(a) - F.abs(r)
    step = F.when(half_or_more, F.signum(p) * F.signum(a)).otherwise(F.lit(0.0))
    return (quotient + step.cast(WHOLE)).try_cast("bigint")


def contains_any(c: ColumnLike, fragments: Iterable[str], ignore_case: bool = False) -> Column:
    """TRUE when the text contains at least one fragment; NULL text gives NULL.

    With ``ignore_case`` letters are compared in lower case (accents still count).
    Fragments that contain another listed fragment are redundant for this test
    and are dropped before the expression is built.
    """
    frags = _minimal_fragments(fragments, ignore_case)
    text = F.lower(col(c)) if ignore_case else col(c)
    tests = [text.contains(f.lower() if ignore_case else f) for f in frags]
    if not tests:
        return F.when(col(c).isNotNull(), F.lit(False))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _minimal_fragments(fragments: Iterable[str], ignore_case: bool) -> list[str]:
    frags = list(dict.fromkeys(fragments))
    norm = [f.lower() if ignore_case else f for f in frags]
    keep = []
    for i, f in enumerate(norm):
        covered = any(j != i and norm[j] in f and (norm[j] != f or j < i) for j in range(len(norm)))
        if not covered:
            keep.append(frags[i])
    return keep
