"""Number and date parsing from text cells, and NumPy-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqar.functions.text import col_of

# A plain decimal literal: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A calendar date, optionally followed by a time of day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_number(c) -> Column:
    """Double value of plain decimal text, NULL otherwise."""
    s = col_of(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def is_whole(x: Column) -> Column:
    return x == F.floor(x)


def truncate_to_long(x: Column) -> Column:
    """Truncate a double toward zero, as int(float(text)) does."""
    return F.when(x.isNotNull(), F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).try_cast("long"))


def parse_date(c) -> Column:
    """Date of ``YYYY-MM-DD`` text with an optional time part; NULL when invalid."""
    s = col_of(c)
    return F.when(s.rlike(DATE_TEXT), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def round_half_even(x, digits: int) -> Column:
    """Round the scaled double half-to-even, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col_of(num), col_of(den))
