"""Column expressions that turn delivered text into typed values.

Every function here takes and returns a :class:`pyspark.sql.Column` built only
from Spark built-ins, so the expressions stay inside whole-stage code
generation and never leave the JVM.  None of them throws on dirty input: text
that does not have the expected shape becomes NULL.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A trading day written year-month-day with a four-digit year.
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# First number directly followed (after optional spaces) by a capacity unit.
CAPACITY = r"(?i)([0-9]+(\.[0-9]+)?) *(TB|GB)"
# First run of digits with an optional fractional part.
FIRST_NUMBER = r"([0-9]+(\.[0-9]+)?)"
# An Apple M-series processor name: M and a digit, then the end or a space.
M_SERIES = r"(?s)^[Mm][0-9]( .*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing space characters removed."""
    return F.trim(_col(c))


def plain_decimal(c: Column | str) -> Column:
    """Double from text that is a plain decimal once spaces are trimmed, else NULL.

    ``'1,299.00'``, ``'$499'``, ``'4,5'`` and ``'1.2e6'`` are not plain decimals.
    """
    s = trimmed(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def plain_integer(c: Column | str, dtype: str = "int") -> Column:
    """Integer (``dtype``) from text that is a plain signed integer once trimmed, else NULL."""
    s = trimmed(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast(dtype))


def integer_part(c: Column | str) -> Column:
    """Integer part of a plain decimal, so ``'2020.0'`` gives 2020; NULL otherwise."""
    s = trimmed(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def trading_day(c: Column | str) -> Column:
    """Date from ``yyyy-M-d`` text naming a real calendar day, else NULL.

    ``'2021-7-4'`` is 2021-07-04; ``'2019-02-30'``, ``'2020/03/05'`` and
    ``'05/03/2020'`` are NULL.
    """
    s = _col(c)
    return F.when(s.rlike(YEAR_MONTH_DAY), F.try_to_date(s, "yyyy-M-d"))


def capacity_gb(c: Column | str) -> Column:
    """Capacity in gigabytes: first number followed by TB (x1024) or GB, else NULL.

    ``'1.5 TB'`` is 1536, ``'512GB / 1TB'`` is 512, ``'512MB'`` and ``'128 Go'`` are NULL.
    """
    s = _col(c)
    number = F.regexp_extract(s, CAPACITY, 1).try_cast("double")
    unit = F.upper(F.regexp_extract(s, CAPACITY, 3))
    return F.when(unit == "TB", number * F.lit(1024.0)).when(unit == "GB", number)


def first_number(c: Column | str) -> Column:
    """First run of digits with an optional fraction, ignoring units; NULL if none.

    Used for screen sizes: ``'6.1"'`` is 6.1, ``'13-inch'`` is 13, ``'6,1'`` is 6.
    """
    return F.regexp_extract(_col(c), FIRST_NUMBER, 1).try_cast("double")


def title_words(c: Column | str) -> Column:
    """Capitalize the first letter of every space-separated word and lower-case the rest.

    Runs of spaces are kept as they are, so ``'apple  watch'`` becomes
    ``'Apple  Watch'``.  This is Spark's ``initcap``, which has generated code;
    for the few Unicode letters whose title case differs from their upper
    case (digraphs such as ``ǆ``, ``ß``, ligatures) it uses the title case.
    """
    return F.initcap(_col(c))


def standardize_category(c: Column | str, allowed: Sequence[str]) -> Column:
    """Canonical category spelling.

    The text is trimmed of spaces; when it equals an allowed category ignoring
    case it takes that spelling, otherwise every word is title-cased.  The
    allowed spellings are one constant map, whatever their number.
    """
    s = trimmed(c)
    spelling = {name.lower(): name for name in reversed(allowed)}
    known = F.from_json(F.lit(json.dumps(spelling)), "map<string,string>")
    return F.coalesce(F.try_element_at(known, F.lower(s)), title_words(s))


# Price tier bounds and labels: Budget below 500, Mid-Range below 1000,
# Premium below 2000, Luxury from 2000.
TIER_BOUNDS = (500.0, 1000.0, 2000.0)
TIER_LABELS = ("Budget", "Mid-Range", "Premium", "Luxury")
PREMIUM_FROM = 1000.0
LUXURY_FROM = 2000.0


def price_tier(c: Column | str, bounds: Sequence[float] = TIER_BOUNDS, labels: Sequence[str] = TIER_LABELS) -> Column:
    """Tier label of a price from ascending bounds; a NULL price has a NULL tier."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("price_tier needs exactly one more label than bounds")
    p = _col(c)
    expr = F.when(p < bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(p < bound, F.lit(label))
    return expr.when(p.isNotNull(), F.lit(labels[-1]))


def at_least(c: Column | str, threshold: float) -> Column:
    """0/1 flag: the value is at least ``threshold``; NULL stays NULL."""
    return (_col(c) >= F.lit(threshold)).cast("int")


def quarter_of_month(c: Column | str) -> Column:
    """Calendar quarter 1-4 of a month number 1-12, NULL for any other value."""
    m = _col(c)
    return F.when(m.between(1, 12), ((m + 2) / 3).cast("int"))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the given year and month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def run_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """Load date from the integer ``year``, ``month`` and ``day`` partition columns."""
    return F.make_date(_col(year), _col(month), _col(day))


def is_m_series(c: Column | str) -> Column:
    """True when the trimmed processor name is an M-series chip; NULL counts as false."""
    return F.coalesce(trimmed(c).rlike(M_SERIES), F.lit(False))
