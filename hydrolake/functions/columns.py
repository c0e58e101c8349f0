"""Column expressions: validity of measured values, calendar helpers, labels.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value that the daily series use for "not measured".
SENTINEL = -99.99

# Day ordinal of 1970-01-01 in the proleptic Gregorian calendar where
# 0001-01-01 is day 1.
EPOCH_ORDINAL = 719163

# Soil and geology feature names, in the order that breaks ties.
LITHOLOGY = [
    "unconsoldted",
    "igneous",
    "silicsed",
    "carbnatesed",
    "othersed",
    "metamorph",
    "sedvolc",
    "oldrock",
]
SOIL_FEATURES = LITHOLOGY + ["claya", "sanda", "ksat", "solum_thickness"]

# Display labels of the soil features (the hyphens are U+2011, non-breaking).
FEATURE_LABELS = {
    "sanda": "Sand‑Rich",
    "claya": "Clay‑Rich",
    "carbnatesed": "Carbonate‑Dominated",
    "silicsed": "Siliciclastic‑Dominated",
    "igneous": "Igneous‑Rock",
    "metamorph": "Metamorphic‑Rock",
    "othersed": "Other‑Sedimentary",
    "sedvolc": "Sed‑Volcanic",
    "unconsoldted": "Unconsolidated",
    "oldrock": "Old‑Bedrock",
    "ksat": "High‑Ksat",
    "solum_thickness": "Thick‑Solum",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(c: str | Column) -> Column:
    """True when a measured value is present: not null, not NaN, not the sentinel."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(SENTINEL))


def masked(c: str | Column) -> Column:
    """The value when valid, else NULL (sentinel and NaN become missing)."""
    return F.when(is_valid(c), _col(c))


def month_end(c: str | Column) -> Column:
    """Last day of the date's calendar month."""
    return F.last_day(_col(c))


def day_ordinal(c: str | Column) -> Column:
    """Proleptic Gregorian day ordinal (0001-01-01 is 1) of a date."""
    return F.unix_date(_col(c)) + F.lit(EPOCH_ORDINAL)


def date_parts(c: str | Column) -> dict[str, Column]:
    """Year, month, month end, day ordinal and calendar-month index of a date."""
    d = _col(c)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_end": F.last_day(d),
        "ordinal": day_ordinal(d),
        "month_index": F.year(d) * 12 + F.month(d) - 1,
    }


def season_of(month: str | Column) -> Column:
    """Meteorological season of a month number: DJF, MAM, JJA or SON."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("DJF"))
        .when(m.isin(3, 4, 5), F.lit("MAM"))
        .when(m.isin(6, 7, 8), F.lit("JJA"))
        .when(m.isin(9, 10, 11), F.lit("SON"))
    )


def shifted_season_year(date: str | Column) -> Column:
    """Season year in which December counts towards the next year's DJF."""
    d = _col(date)
    return F.when(F.month(d) == 12, F.year(d) + 1).otherwise(F.year(d))


def feature_label(name: str | Column) -> Column:
    """Readable label of a feature: the fixed soil labels, else title case."""
    pairs = []
    for k, v in FEATURE_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    n = _col(name)
    return F.coalesce(F.try_element_at(lookup, n), F.initcap(F.regexp_replace(n, "_", " ")))


def fixed_decimals(c: str | Column, decimals: int) -> Column:
    """A number as text with ``decimals`` places (0 to 2), rounded as Python does.

    Python rounds the exact binary value half-to-even, while Spark's own
    formatting rounds the shortest decimal form half-up, so the two disagree
    on values such as 14.25 and 0.15.  Here the fraction is scaled by a power
    of two, which is exact, and rounded in whole numbers.  NaN gives null;
    values from 2^53 on are beyond the range.
    """
    x = _col(c)
    one, places = 1 << 53, 10**decimals
    size = F.abs(x)
    whole = F.floor(size)
    scaled = (size - whole) * float(one)
    # Numbers below 1 can have finer bits, which are scaled apart.
    finer = (scaled - F.floor(scaled)) * float(places)
    bits = F.floor(scaled) * places + F.floor(finer)
    digits = F.shiftright(bits, 53)
    rest = bits.bitwiseAND(F.lit(one - 1))
    odd = (digits if decimals else whole) % 2 == 1
    up = (rest > one // 2) | ((rest == one // 2) & ((finer > F.floor(finer)) | odd))
    digits = digits + up.cast("long")
    carry = (digits >= places).cast("long")
    text = (whole + carry).cast("string")
    if decimals:
        text = F.concat(text, F.lit("."), F.lpad((digits - carry * places).cast("string"), decimals, "0"))
    negative = x.cast("string").startswith("-")
    return F.when(~F.isnan(x), F.concat(F.when(negative, "-").otherwise(""), text))
