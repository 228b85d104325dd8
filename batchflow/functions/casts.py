"""Lenient casts used by the clean step.

All of them return NULL instead of failing, with ANSI mode on or off:

* ``to_bigint``: an integer (JSON number or text) is taken exactly; any other
  numeric value is truncated toward zero; anything else, NaN included, is NULL.
* ``to_double``: a number or numeric text; ``"NaN"`` gives NaN.
* ``to_iso_date``: a valid ``YYYY-MM-DD`` date, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint(c) -> Column:
    c = _c(c)
    # The exact integer path keeps ids above 2^53 intact; the double path
    # truncates fractions ("3.7" -> 3) and reads exponents ("1e3" -> 1000).
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))


def to_double(c) -> Column:
    return _c(c).try_cast("double")


def to_iso_date(c) -> Column:
    c = _c(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_missing(c, floating: bool = False) -> Column:
    """NULL, or NaN for a floating column: what a quality check treats as absent."""
    c = _c(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()
