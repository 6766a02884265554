"""Rule parameters of the advert cleaning job.

Every threshold, keyword list and lookup value the job applies lives here, in
one frozen object, so a rule can be changed (or an id exempted) without
touching the code that applies it.  The defaults are the values the cleaning
job is specified with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Label given to adverts that no region rule matches.
NOT_RECOGNIZED = "Not recognized"

# Area patterns, as regular expressions (matched ignoring letter case).
# Title: an area of two or more digits, optionally preceded by a thousands
# group ("1 200 m²"); the leading [^+] keeps the "1" of a layout such as
# "2+1 54 m²" from being read as a thousands digit.
TITLE_AREA_PATTERN = r"(([^+]\d+\s)?\d\d+([.,]?\d*)?)\s*m[²2]"
# Description: the first area of two or more digits.
DESCRIPTION_AREA_PATTERN = r"(\d\d+[.,]?\d*)\s*m[²2]"
# Description: the first area of any length.
FIRST_AREA_PATTERN = r"(\d+[.,]?\d*)\s*m[²2]"

# The 14 Czech regions as the wage statistics spell them ('_' for spaces).
WAGE_REGIONS = (
    "Hlavní_město_Praha",
    "Středočeský_kraj",
    "Jihočeský_kraj",
    "Plzeňský_kraj",
    "Karlovarský_kraj",
    "Ústecký_kraj",
    "Liberecký_kraj",
    "Královéhradecký_kraj",
    "Pardubický_kraj",
    "Kraj_Vysočina",
    "Jihomoravský_kraj",
    "Olomoucký_kraj",
    "Zlínský_kraj",
    "Moravskoslezský_kraj",
)

# Description fragments of room-rental adverts (matched ignoring case).
ROOM_RENTAL_PATTERNS = (
    "Pronájem pokoj",
    "Pronájem, Pokoj",
    "Pronájem,Pokoj",
    "Pronájem - Pokoj",
    "pokoj",
)

# Title fragments naming a large layout (matched case-sensitively).
LARGE_LAYOUT_MARKERS = ("4+kk", "5+kk", "6+kk", "4+1", "5+1", "6+1", "6 pokojů", "atypick")


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the advert cleaning job; defaults are the specified values."""

    since: str = "2019-01-01"
    price_floors: tuple[tuple[str, int], ...] = (("rent", 4000), ("sale", 2000000))
    excluded_offer_types: tuple[str, ...] = ("auction",)
    excluded_property_types: tuple[str, ...] = ("commercial", "land", "other")
    room_rental_patterns: tuple[str, ...] = ROOM_RENTAL_PATTERNS
    apartment: str = "apartment"
    title_area_pattern: str = TITLE_AREA_PATTERN
    description_area_pattern: str = DESCRIPTION_AREA_PATTERN
    first_area_pattern: str = FIRST_AREA_PATTERN
    huge_area_above: int = 350
    small_area_at_most: int = 15
    large_area_above: int = 200
    large_layout_min_area: int = 70
    large_layout_markers: tuple[str, ...] = LARGE_LAYOUT_MARKERS
    min_area: int = 9
    max_apartment_area: int = 370
    outlier_min_area: int = 120
    sale_price_soft_cap: int = 40_000_000
    sale_price_hard_cap: int = 85_000_000
    rent_price_soft_cap: int = 150_000
    rent_price_hard_cap: int = 250_000
    small_repair_exempt_ids: tuple[str, ...] = field(default_factory=tuple)
    large_repair_exempt_ids: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_RULES = CleaningRules()
