"""Exact numeric helpers: integer-based rounding and lenient parsing of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A float literal as Python's float() accepts it: optional sign, digits with an
# optional fraction (or a leading-dot fraction), optional exponent, or the
# special words inf, infinity and nan in any case.  Surrounding white space is
# allowed.
DIGITS = "[0-9]+(?:_[0-9]+)*"
FLOAT_TEXT = (rf"^\s*[+-]?(?:(?:{DIGITS}(?:\.(?:{DIGITS})?)?|\.{DIGITS})"
              rf"(?:[eE][+-]?{DIGITS})?|(?i:inf|infinity|nan))\s*$")


def parse_float_text(col: Column, default: float) -> Column:
    """Float literal text (exponents, inf and nan included), else ``default``."""
    ok = col.rlike(FLOAT_TEXT)
    text = F.lower(F.regexp_replace(F.trim(col), "_", ""))
    text = F.regexp_replace(text, r"^([+-]?)inf(inity)?$", "$1Infinity")
    text = F.regexp_replace(text, r"^[+-]?nan$", "NaN")
    value = text.try_cast("double")
    return F.when(ok & value.isNotNull(), value).otherwise(F.lit(float(default)))


def ratio_half_even(num: Column, den: Column, scale_factor: int, places: int) -> Column:
    """``scale_factor * num / den`` rounded to ``places`` decimals, halves to even.

    Works on exact integers (``num`` and ``den`` are counts), so the result
    does not depend on binary floating-point rounding.  Returns 0.0 when
    ``den`` is 0.
    """
    unit = 10 ** places
    n = num.cast("decimal(38,0)") * F.lit(scale_factor * unit)
    d = den.cast("decimal(38,0)")
    r = n % d
    q = ((n - r) / d).cast("decimal(38,0)")
    rounded = (F.when(r * 2 > d, q + 1)
               .when((r * 2 == d) & (q % 2 == 1), q + 1)
               .otherwise(q))
    return F.when(d == 0, F.lit(0.0)).otherwise(rounded.cast("double") / F.lit(float(unit)))
